"""Small rules: Unicode squish, saved-progress overrides, dashboard shape."""

import datetime as dt

from pyspark.sql import functions as F

from studyloom.functions.text import squish, utrim
from studyloom.operators import activity, planning, scans
from studyloom.plans import activity as activity_jobs
from studyloom.plans import dashboard, rankings

AS_OF = dt.date(2024, 2, 7)


def test_squish_collapses_unicode_white_space(spark):
    raw = "　 Art  History\t\n\x1cNotes  "
    df = spark.createDataFrame([(raw,), (None,), ("   ",)], "s string")
    got = [r[0] for r in df.select(squish(F.col("s"))).collect()]
    assert got == ["Art History Notes", None, ""]
    assert df.select(utrim(F.col("s"))).first()[0] == "Art  History\t\n\x1cNotes"


def _progress(spark, rows):
    return spark.createDataFrame(rows, "id long, user_id long, chapter_id string, "
                                       "confidence_level int, progress_status string, "
                                       "is_finished boolean, past_study_minutes int, "
                                       "estimated_total_minutes int, difficulty int, "
                                       "updated_at timestamp, created_at timestamp")


def test_saved_zero_counts_as_missing_and_own_row_wins(spark):
    ts = dt.datetime(2024, 2, 1)
    items = spark.createDataFrame(
        [(7, 1, "Essay", "Art", "project", "", "Intro, Body", "high", 50,
          AS_OF + dt.timedelta(days=3), ts)],
        "id long, user_id long, title string, subject string, item_kind string, "
        "exam_type string, chapters string, importance string, confidence_percent int, "
        "due_date date, created_at timestamp")
    progress = _progress(spark, [
        # chapter 1: the learner's own row, with zeros that must not override
        (1, 1, " academic:7:chapter:1 ", 0, "Weak", False, 0, 0, 0, ts, ts),
        # chapter 1 also saved without an owner: ignored, the own row wins
        (2, None, "academic:7:chapter:1", 5, "complete", True, 99, 99, 5, ts, ts),
        # chapter 2 only has a shared row
        (3, None, "academic:7:chapter:2", 4, "in-progress", False, 10, 60, 2, ts, ts),
    ])
    upcoming = activity.upcoming_items(items, AS_OF)
    totals = spark.createDataFrame([], "user_id long, subject string, total_minutes long, "
                                       "last_date date")
    state = {r.chapter_no: r for r in
             planning.chapter_state(upcoming, totals, scans.scan_chapter_progress(progress)).collect()}
    one, two = state[1], state[2]
    # base confidence ceil(50 / 20) = 3; high importance -> difficulty 6 - 3 + 1 = 4
    assert (one.confidence_level, one.difficulty, one.estimated_total_minutes) == (1, 4, 85)
    assert (one.past_study_minutes, one.progress_status) == (0, "weak")
    # shared row: unknown status "in_progress" reads as not_started
    assert (two.confidence_level, two.difficulty, two.estimated_total_minutes,
            two.past_study_minutes, two.progress_status) == (4, 2, 60, 10, "not_started")


def test_dashboard_one_bounded_row_per_learner(spark, odd):
    doc = dashboard.build_dashboard(spark, odd)
    rows = doc.collect()
    ids = [r.user_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    for r in rows:
        assert len(r.weekly_activity) == 7
        assert len(r.recent_sessions) <= 10 and len(r.upcoming_items) <= 8
        assert len(r.top_priorities) <= 5 and len(r.forced_plan) <= 3
        assert r.totals.level >= 1


def test_dashboard_parts_equal_their_own_jobs(spark, odd):
    doc = dashboard.build_dashboard(spark, odd)
    part = lambda name: sorted(
        (r[0], *r[1]) for r in doc.select("user_id", F.explode(name)).collect())
    own = lambda df, *columns: sorted(map(tuple, df.select("user_id", *columns).collect()))
    assert part("top_priorities") == own(rankings.top_priorities(spark, odd), "source", "title", "score")
    assert part("weekly_activity") == own(activity_jobs.weekly_activity(spark, odd), "day", "weekday", "minutes")
    assert part("subject_breakdown") == own(activity_jobs.subject_breakdown(spark, odd), "subject", "total_minutes")
