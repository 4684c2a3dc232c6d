"""Survival, drift and contributions of features against plain versions on the odd tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from studyloom.operators.features import CATEGORICAL_FEATURES, numeric_features
from studyloom.plans import courses, risk
from studyloom.sources.schemas import COURSE_KEYS, ENROLMENT_KEYS


@pytest.fixture(scope="module")
def small_forest():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(risk.train_and_save, "__defaults__", (60, risk.SEED, 12, 7, risk.MIN_LEAF))
        patch.setattr(risk._bundles, "__defaults__", (risk.SEED, 12, 7, risk.MIN_LEAF))
        yield


def test_survival_equals_a_loop_over_days(spark, odd):
    t = courses.course_tables(spark, odd)
    clicks, run_clicks = defaultdict(lambda: -1), defaultdict(lambda: -1)
    for *key, day in t["student_vle"].select(*ENROLMENT_KEYS, "date").distinct().collect():
        clicks[tuple(key)] = max(clicks[tuple(key)], day)
        run_clicks[tuple(key[:2])] = max(run_clicks[tuple(key[:2])], day)
    runs = defaultdict(list)
    for r in courses.enrolment_labels(spark, odd).select(*ENROLMENT_KEYS, "final_result", "date_unregistration",
                                                         "module_presentation_length").collect():
        key = tuple(r[:3])
        runs[key[:2], r[5]].append((r[4], True) if r[4] is not None else
                                   (clicks[key], False) if r[3] == "Withdrawn" else (10 ** 6, False))
    plain = {}
    for (run, length), ends in runs.items():
        still = 1.0
        for day in range((run_clicks[run] if length is None else length) + 1):
            enrolled = sum(end >= day for end, _ in ends)
            leavers = sum(end == day and leaves for end, leaves in ends)
            still *= 1 - leavers / enrolled if enrolled else 1
            plain[*run, day] = (enrolled, leavers, pytest.approx(still))
    found = {tuple(r[:3]): tuple(r[3:]) for r in courses.withdrawal_survival(spark, odd).collect()}
    assert found == plain and any(length is None for _, length in runs)


def test_drift_equals_comparing_all_values(spark, odd):
    frame = courses.feature_table(spark, odd)
    numeric = numeric_features(frame)
    rows = frame.collect()
    terms = sorted({r.code_presentation for r in rows})
    found = {(r.code_presentation, r.feature): r for r in risk.feature_drift(spark, odd).collect()}
    assert len(found) == (len(terms) - 1) * (len(numeric) + len(CATEGORICAL_FEATURES) - 1)
    for (term, feature), r in found.items():
        before, now = ([x[feature] for x in rows if side(x.code_presentation)]
                       for side in (lambda t: t < term, lambda t: t == term))
        a, b = ([round(v, 6) if r.kind == "numeric" else v for v in x if v is not None] for x in (before, now))
        assert (r.rows_before, r.rows_now) == (len(a), len(b))
        assert r.null_share_now == pytest.approx(1 - len(b) / len(now))
        if not a or not b:
            assert r.distance is None
        elif r.kind == "numeric":
            gaps = [abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b}]
            assert r.distance == pytest.approx(max(gaps))
        else:
            x, y = Counter(a), Counter(b)
            assert r.distance == pytest.approx(sum(abs(x[v] / len(a) - y[v] / len(b)) for v in {*x, *y}) / 2)


def test_contributions_add_up_to_the_probability(spark, odd, small_forest):
    rows = risk.risk_contributions(spark, odd).cache()
    sums = rows.groupBy(*ENROLMENT_KEYS).agg(
        F.sum("contribution").alias("parts"), F.first("base").alias("base"), F.count("*").alias("n"),
        F.max("position").alias("last"), F.countDistinct("feature").alias("features"))
    scores = risk.risk_scoring(spark, odd)
    both = sums.join(scores, ENROLMENT_KEYS)
    assert both.count() == scores.count() > 0
    assert both.where("abs(base + parts - risk_probability) > 1e-6 or n <> last or n <> features").count() == 0
    assert rows.select("base").distinct().count() == 1
    places = rows.alias("a").join(rows.alias("b"), ENROLMENT_KEYS).where(
        "b.position = a.position + 1 and abs(b.contribution) > abs(a.contribution)")
    assert places.count() == 0


def test_corrected_probabilities_rise_with_the_forests(spark, sf001):
    rows = sorted(risk.calibrated_risk(spark, sf001, trees=20).collect(), key=lambda r: r.raw_probability)
    assert all(a.probability <= b.probability + 1e-12 for a, b in zip(rows, rows[1:]))
    sides = defaultdict(set)
    for r in rows:
        sides[r.id_student].add(r.side)
    assert all(len(s) == 1 for s in sides.values()) and set().union(*sides.values()) == {"train", "calibrate", "test"}
    seen = [r for r in rows if r.side == "calibrate"]
    assert sum(r.probability for r in seen) / len(seen) == pytest.approx(sum(r.at_risk for r in seen) / len(seen), abs=0.02)
    assert all(0 <= r.probability <= 1 and r.risk_score == pytest.approx(100 * r.probability, abs=0.51) for r in rows)


def test_course_keys_have_one_row_a_day(spark, odd):
    days = courses.withdrawal_survival(spark, odd)
    assert days.groupBy(*COURSE_KEYS, "day").count().where("count > 1").count() == 0
