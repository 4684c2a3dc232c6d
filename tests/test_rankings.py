"""Rankings: the hand-derived cases of the deadline and goal-gap rankers."""

import datetime as dt

from pyspark.sql import Row

from studyloom.operators import activity, priorities

AS_OF = dt.date(2024, 3, 5)
TS = dt.datetime(2024, 1, 1, 9, 0)


def items_df(spark, rows):
    return spark.createDataFrame([Row(id=i + 1, user_id=1, title=t, subject=s, item_kind=k,
                                      exam_type="Written" if k == "exam" else "", chapters="",
                                      importance=imp, confidence_percent=c,
                                      due_date=AS_OF + dt.timedelta(days=d), created_at=TS)
                                  for i, (t, s, k, imp, c, d) in enumerate(rows)])


def sessions_df(spark, rows):
    schema = "id long, user_id long, subject string, duration_minutes int, session_date date, created_at timestamp"
    return spark.createDataFrame(rows, schema)


def subjects_df(spark, rows):
    schema = ("id long, user_id long, name string, priority string, confidence_percent int, "
              "weekly_goal_minutes int, notes string, created_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_near_deadline_ranks_before_a_practised_one(spark):
    items = items_df(spark, [("Harbour test", "Sailing", "exam", "high", 40, 2),
                             ("Rope board", "Knots", "project", "medium", 80, 6)])
    sessions = sessions_df(spark, [(1, 1, "Knots", 60, AS_OF, TS)])
    rollup = activity.daily_subject_minutes(sessions)
    totals = activity.subject_totals(rollup)
    upcoming = activity.upcoming_items(items, AS_OF)
    deadlines = priorities.deadline_priorities(upcoming, totals)
    empty_subjects = priorities.deduplicated_subjects(subjects_df(spark, []))
    goals = priorities.subject_goal_priorities(
        empty_subjects, activity.weekly_subject_totals(rollup, AS_OF),
        activity.last_studied(rollup, AS_OF))
    chapters = spark.createDataFrame([], "user_id long, chapter_id string, title string, "
                                         "score int, item_pos int, chapter_no int")
    top = priorities.top_priorities(deadlines, goals, chapters).orderBy("rank").collect()
    # 32 + 20 + 20.4 and 10 + 12 + 6.8 - 2
    assert [(r.title, r.score, r.rank) for r in top] == [("Harbour test", 72, 1), ("Rope board", 27, 2)]


def test_goal_gap_score_rounds_half_to_even(spark):
    subjects = priorities.deduplicated_subjects(
        subjects_df(spark, [(1, 1, "Weather", "medium", 75, 90, "", TS)]))
    rollup = activity.daily_subject_minutes(sessions_df(spark, []))
    goals = priorities.subject_goal_priorities(
        subjects, activity.weekly_subject_totals(rollup, AS_OF),
        activity.last_studied(rollup, AS_OF)).collect()
    assert [(g.name, g.score, g.next_step, g.step_minutes, g.recency) for g in goals] == [
        ("Weather", 46, "study_minutes", 45, "never")]      # 12 + 7.5 + 11 + 16


def test_double_arithmetic_of_deadline_score(spark):
    # low importance, c = 25, d = 10, m = 25 -> 30.500000000000004 in doubles -> 31
    items = items_df(spark, [("Essay", "Art", "project", "low", 25, 10)])
    sessions = sessions_df(spark, [(1, 1, "Art", 25, AS_OF, TS)])
    totals = activity.subject_totals(activity.daily_subject_minutes(sessions))
    got = priorities.deadline_priorities(activity.upcoming_items(items, AS_OF), totals).collect()
    assert got[0].score == 31
