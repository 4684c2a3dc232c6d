"""Merged subjects and suggested course sites against plain versions."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from studyloom.operators import quality, suggestions
from studyloom.plans import courses, records
from studyloom.sources.tables import read_tables, read_valid

TABLES = ["study_subjects", "study_sessions", "academic_items"]


def test_merged_subjects_equal_a_plain_merge(spark, odd):
    t = read_tables(spark, odd, TABLES)
    groups = defaultdict(list)
    for r in quality.valid_subjects(t["study_subjects"]).collect():
        groups[r.user_id, r.name.lower()].append(r)
    sessions, items = (rows.collect() for rows in (quality.valid_sessions(t["study_sessions"]),
                                                   quality.valid_items(t["academic_items"])))
    carried = defaultdict(list)
    for kind, rows in (("s", sessions), ("i", items)):
        for r in rows:
            carried[kind, r.user_id, r.subject.lower()].append(r)
    plain = set()
    for (user, spelling), rows in groups.items():
        first = min(rows, key=lambda r: (r.created_at, r.id))
        last = max(rows, key=lambda r: (r.created_at, r.id))
        mine, due = carried["s", user, spelling], carried["i", user, spelling]
        plain.add((user, first.name, first.id, last.priority, last.confidence_percent, last.weekly_goal_minutes,
                   last.notes, first.created_at, len(rows), len(mine), sum(r.duration_minutes for r in mine),
                   len(due), sum(r.subject != first.name for r in mine), sum(r.subject != first.name for r in due)))
    found = [tuple(r) for r in records.subject_merge(spark, odd).collect()]
    assert len(found) == len(plain) and set(found) == plain


def test_a_second_merge_changes_nothing_and_other_rows_stay(spark, sf0001):
    t = read_tables(spark, sf0001, TABLES)
    # made-up spellings, so that every learner has something to merge
    again = t["study_subjects"].withColumn("name", F.concat(F.lit(" "), F.upper("name"))).withColumn("id", -F.col("id"))
    subjects = t["study_subjects"].unionByName(again)
    first, tables = records.merge_subject_tables(spark, subjects, t["study_sessions"], t["academic_items"])
    assert first.agg(F.min("merged_rows")).first()[0] >= 2
    assert first.agg(F.sum("sessions_renamed") + F.sum("items_renamed")).first()[0] > 0
    for name in TABLES[1:]:
        assert tables[name].columns == t[name].columns and tables[name].count() == t[name].count()
    lost = subjects.where("user_id is null").exceptAll(tables["study_subjects"].select(*subjects.columns))
    assert lost.count() == 0
    second, _ = records.merge_subject_tables(spark, *(tables[name] for name in TABLES))
    assert second.where("merged_rows > 1 or sessions_renamed > 0 or items_renamed > 0").count() == 0
    key = ["user_id", "name", "id", "sessions", "minutes", "items"]
    assert set(second.select(*key).collect()) == set(first.select(*key).collect())


def test_suggested_sites_equal_a_plain_search(spark, odd):
    t = read_valid(spark, odd, ["student_vle", "vle"])
    sites = {(r[0], r[1], r[2]) for r in t["vle"].select("code_module", "code_presentation", "id_site").collect()}
    opened, later = defaultdict(set), defaultdict(set)
    for *run, student, site, date in t["student_vle"].select(
            "code_module", "code_presentation", "id_student", "id_site", "date").collect():
        if (*run, site) in sites and date is not None:
            (opened if date <= 60 else later)[*run, student].add(site)
    users, both = Counter(), Counter()
    for (a, b, _), mine in opened.items():
        for given in [None, *mine]:
            users[a, b, given] += 1
            both.update((a, b, given, site) for site in mine)
    found = defaultdict(dict)
    for r in courses.site_suggestions(spark, odd).collect():
        found[r.code_module, r.code_presentation, r.id_student][r["rank"]] = (r.id_site, r.score)
    hits = popular_hits = 0
    for (a, b, student), mine in opened.items():
        rest = {s for x, y, given, s in both if (x, y, given) == (a, b, None)} - mine
        scores = {s: sum(both[a, b, g, s] / users[a, b, g] for g in [None, *mine]) / (len(mine) + 1) for s in rest}
        best = sorted(rest, key=lambda s: (-round(scores[s], 9), s))[:5]
        got = found.get((a, b, student), {})
        assert [got[i + 1][0] for i in range(len(got))] == best
        assert all(abs(score - scores[s]) < 1e-8 for s, score in got.values())
        popular = sorted(rest, key=lambda s: (-both[a, b, None, s], s))[:5]
        hits += len(later[a, b, student] & set(best))
        popular_hits += len(later[a, b, student] & set(popular))
    assert found.keys() <= opened.keys() and hits >= 0.9 * popular_hits > 0


def test_shared_use_sends_a_row_per_pair_of_sites_not_per_enrolment(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "PART_ROWS", 2_000)
    monkeypatch.setattr(suggestions, "BLOCK", 100)
    # made-up run of 1,000 enrolments: all open site 0, every second one site 1, every third one site 2, and so on
    opened = spark.range(1000).selectExpr(
        "'AAA' as code_module", "'2014J' as code_presentation", "id as id_student",
        "explode(filter(sequence(0L, 9L), s -> id % (s + 1) = 0)) as id_site")
    vle = opened.select("code_module", "code_presentation", "id_site").distinct().withColumn("activity_type", F.lit("quiz"))
    shared = suggestions.shared_use(opened)
    counts = {(r.given, r.id_site): r.both for r in shared.collect()}
    assert counts[1, 2] == counts[2, 1] == 167 and counts[suggestions.ANY_SITE, 3] == counts[3, 3] == 250
    found = suggestions.suggest_sites(opened, shared, vle, 3)
    assert found.where("id_student = 1").orderBy("rank").select("id_site").collect() == [(1,), (2,), (3,)]
    unopened = [sum(i % (site + 1) > 0 for site in range(10)) for i in range(1000)]
    assert found.count() == sum(min(3, n) for n in unopened)
