"""Deadlines that sessions prepare for, and learners over ranges of days, against plain versions."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from studyloom.operators import summaries
from studyloom.plans import activity
from studyloom.plans.inputs import learner_inputs


def test_sessions_prepare_for_the_next_deadline(spark, odd):
    li = learner_inputs(spark, odd)
    due = defaultdict(int)
    for r in li.valid_items.select("user_id", F.lower("subject"), "due_date").collect():
        due[tuple(r)] += 1
    studied = defaultdict(list)
    for user, subject, day, minutes in li.valid_sessions.select(
            "user_id", F.lower("subject"), "session_date", "duration_minutes").collect():
        ahead = [d for u, s, d in due if (u, s) == (user, subject) and d >= day]
        if ahead:
            studied[user, subject, min(ahead)].append((day, minutes))
    plain = set()
    for key, items in due.items():
        days = [d for d, _ in studied[key]]
        week = [m for d, m in studied[key] if (key[2] - d).days <= 6]
        plain.add((*key, items, sum(m for _, m in studied[key]), len(days), len(set(days)),
                   min(days, default=None), max(days, default=None), sum(week)))
    found = activity.deadline_preparation(spark, odd).collect()
    assert len(found) == len(plain) and {tuple(r) for r in found} == plain and any(studied.values())


def test_rolling_learners_are_close_to_the_exact_count(spark, odd):
    days = defaultdict(set)
    for user, day in learner_inputs(spark, odd).valid_sessions.select("user_id", "session_date").collect():
        days[day].add(user)
    found = {(r.day, r.window_days): r.learners for r in activity.rolling_learners(spark, odd).collect()}
    first, last = min(days), max(days)
    assert len(found) == 3 * ((last - first).days + 1)
    for (day, window), learners in found.items():
        exact = len(set().union(*(days.get(day - dt.timedelta(k), set()) for k in range(window))))
        assert abs(learners - exact) <= -(-exact // 20) and (learners == 0) == (exact == 0)


def test_sketches_do_not_depend_on_order_or_repeats(spark):
    users = spark.range(60_000).select(F.col("id").alias("user_id"), F.lit(dt.date(2024, 1, 1)).alias("session_date"))
    ranges = spark.createDataFrame([(dt.date(2023, 12, 1), dt.date(2024, 1, 5)), (dt.date(2024, 1, 2), dt.date(2024, 1, 5))],
                                   "first_day date, last_day date")
    counts = [sorted(r.learners for r in summaries.learners_between(summaries.daily_learner_sketches(rows), ranges).collect())
              for rows in (users.coalesce(1), users.orderBy(F.desc("user_id")).coalesce(1), users.unionByName(users).repartition(5))]
    assert counts[0] == counts[1] == counts[2] and counts[0][0] == 0 and abs(counts[0][1] - 60_000) < 1800
