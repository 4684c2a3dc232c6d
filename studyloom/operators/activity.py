"""Activity totals, streaks, levels and recent lists for every learner at once.

All totals are derived from one shared rollup, ``daily_subject_minutes``:
valid sessions summed per (learner, subject, day). The rollup is built with a
de-duplication on ``id`` (spread evenly over the cluster, whatever a learner's
share of rows) and a partial-then-final aggregation, so a learner who owns a
third of all sessions costs no more than one row per subject and day in the
shuffle. Every later total reads the small rollup instead of the sessions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, date_lit, month_start, week_start
from ..functions.text import capitalise_first
from .joins import small_side

# Level titles by experience points reached this month (threshold, title),
# highest threshold first.
LEVEL_TITLES = (
    (1800, "Master of Consistency"),
    (900, "Study Beast"),
    (300, "Focused Learner"),
    (0, "Beginner"),
)
XP_PER_LEVEL = 500


def learners(*tables: DataFrame) -> DataFrame:
    """Every distinct non-null ``user_id`` of the given tables."""
    ids = None
    for t in tables:
        part = t.select("user_id").where(F.col("user_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def daily_subject_minutes(valid_sessions: DataFrame) -> DataFrame:
    """Minutes, session count and latest ``created_at`` per learner, subject and day."""
    return (valid_sessions.groupBy("user_id", "subject", "session_date")
            .agg(F.sum("duration_minutes").cast("long").alias("minutes"),
                 F.count(F.lit(1)).alias("sessions"),
                 F.max("created_at").alias("last_created_at")))


ROLLUP_KEY = ["user_id", "subject", "session_date"]


def refresh_daily_minutes(totals: DataFrame, valid_sessions: DataFrame, touched: DataFrame) -> DataFrame:
    """``totals`` with those named by ``touched`` summed afresh from the changed sessions.

    ``touched`` holds keys of totals; one whose sessions are all gone disappears.
    """
    touched = small_side(touched.select(*ROLLUP_KEY).distinct())
    fresh = daily_subject_minutes(valid_sessions.join(touched, ROLLUP_KEY, "left_semi"))
    return totals.join(touched, ROLLUP_KEY, "left_anti").select(*fresh.columns).unionByName(fresh)


def totals_before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Minutes and sessions of every daily total on both sides, 0 where a side has none."""
    n = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    old = before.select(*ROLLUP_KEY, F.col("minutes").alias("minutes_before"),
                        F.col("sessions").alias("sessions_before"))
    new = after.select(*ROLLUP_KEY, "minutes", "sessions")
    return old.join(new, ROLLUP_KEY, "full").select(*ROLLUP_KEY, *[
        n(c).alias(c) for c in ("minutes_before", "sessions_before", "minutes", "sessions")])


def _with_learners(learner_ids: DataFrame, totals: DataFrame, zero_cols: list[str]) -> DataFrame:
    out = learner_ids.join(totals, "user_id", "left")
    return out.fillna(0, subset=zero_cols)


def today_totals(rollup: DataFrame, learner_ids: DataFrame, as_of) -> DataFrame:
    day = date_lit(as_of)
    totals = (rollup.where(F.col("session_date") == day).groupBy("user_id")
              .agg(F.sum("minutes").alias("today_minutes"),
                   F.sum("sessions").alias("today_sessions")))
    return _with_learners(learner_ids, totals, ["today_minutes", "today_sessions"])


def month_minutes(rollup: DataFrame, learner_ids: DataFrame, as_of) -> DataFrame:
    first = month_start(as_of)
    nxt = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    totals = (rollup.where((F.col("session_date") >= F.lit(first))
                           & (F.col("session_date") < F.lit(nxt)))
              .groupBy("user_id").agg(F.sum("minutes").alias("month_minutes")))
    return _with_learners(learner_ids, totals, ["month_minutes"])


def level_of(xp) -> F.Column:
    return (F.floor(xp / XP_PER_LEVEL) + 1).cast("int")


def title_of(xp) -> F.Column:
    expr = None
    for threshold, title in LEVEL_TITLES:
        cond = xp >= threshold
        expr = F.when(cond, F.lit(title)) if expr is None else expr.when(cond, F.lit(title))
    return expr.otherwise(F.lit(LEVEL_TITLES[-1][1]))


def xp_levels(month: DataFrame) -> DataFrame:
    xp = F.col("month_minutes")
    return month.select("user_id", xp.alias("xp"), level_of(xp).alias("level"),
                        title_of(xp).alias("title"))


def subject_totals(rollup: DataFrame) -> DataFrame:
    """All-time minutes and latest session key per learner and subject."""
    return (rollup.groupBy("user_id", "subject")
            .agg(F.sum("minutes").alias("total_minutes"),
                 F.max("session_date").alias("last_date")))


def subject_breakdown(valid_sessions: DataFrame) -> DataFrame:
    """All-time minutes per subject, ranked largest first.

    Ties go to the subject whose latest session is most recent by
    (session_date, created_at, id), so the latest key is kept per subject.
    """
    per_subject = (valid_sessions.groupBy("user_id", "subject")
                   .agg(F.sum("duration_minutes").cast("long").alias("total_minutes"),
                        F.max(F.struct("session_date", "created_at", "id")).alias("_latest")))
    w = Window.partitionBy("user_id").orderBy(F.col("total_minutes").desc(),
                                              F.col("_latest").desc(), F.col("subject"))
    return per_subject.select("user_id", "subject", "total_minutes",
                              F.row_number().over(w).alias("subject_rank"))


def weekly_subject_totals(rollup: DataFrame, as_of) -> DataFrame:
    start = week_start(as_of)
    return (rollup.where(F.col("session_date") >= F.lit(start))
            .groupBy("user_id", "subject").agg(F.sum("minutes").alias("week_minutes")))


def weekly_activity(rollup: DataFrame, learner_ids: DataFrame, as_of) -> DataFrame:
    """Seven zero-filled days per learner ending on ``as_of``.

    The seven days are a fixed-size ``sequence`` exploded per learner and
    joined to per-day totals on (learner, day).
    """
    end = as_of_date = as_date(as_of)
    start = end - _dt.timedelta(days=6)
    per_day = (rollup.where((F.col("session_date") >= F.lit(start))
                            & (F.col("session_date") <= F.lit(as_of_date)))
               .groupBy("user_id", F.col("session_date").alias("day"))
               .agg(F.sum("minutes").alias("minutes")))
    days = learner_ids.select(
        "user_id",
        F.posexplode(F.sequence(F.lit(start), F.lit(end))).alias("_pos", "day"))
    return (days.join(per_day, ["user_id", "day"], "left")
            .select("user_id", "day", (F.col("_pos") + 1).cast("int").alias("day_no"),
                    F.date_format("day", "EEE").alias("weekday"),
                    F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes")))


def last_studied(rollup: DataFrame, as_of) -> DataFrame:
    return (rollup.groupBy("user_id", "subject")
            .agg(F.max("session_date").alias("last_date"))
            .withColumn("days_since", F.datediff(date_lit(as_of), "last_date")))


def study_streak(rollup: DataFrame, learner_ids: DataFrame, as_of) -> DataFrame:
    """Consecutive study days ending on ``as_of`` (or the day before if it is empty).

    Gaps and islands over each learner's distinct study days: days of one run
    share ``day - row_number``. A learner has at most one row per calendar
    day here, so the window partition stays small for every learner.
    """
    day = date_lit(as_of)
    days = (rollup.where(F.col("session_date") <= day)
            .select("user_id", F.col("session_date").alias("d")).distinct())
    w = Window.partitionBy("user_id").orderBy("d")
    islands = days.withColumn("_grp", F.date_sub("d", F.row_number().over(w).cast("int")))
    runs = (islands.groupBy("user_id", "_grp")
            .agg(F.max("d").alias("run_end"), F.count(F.lit(1)).alias("run_len")))
    anchored = (runs.where((F.col("run_end") == day) | (F.col("run_end") == F.date_sub(day, 1)))
                .groupBy("user_id").agg(F.max("run_len").cast("int").alias("streak_days")))
    return learner_ids.join(anchored, "user_id", "left").fillna(0, subset=["streak_days"])


def recent_sessions(valid_sessions: DataFrame, limit: int = 10) -> DataFrame:
    """The latest ``limit`` sessions per learner (top-k with a map-side limit)."""
    w = Window.partitionBy("user_id").orderBy(F.col("session_date").desc(),
                                              F.col("created_at").desc(), F.col("id").desc())
    return (valid_sessions.withColumn("pos", F.row_number().over(w))
            .where(F.col("pos") <= limit)
            .select("user_id", F.col("pos").cast("int").alias("pos"), "id", "subject",
                    "duration_minutes", "session_date", "created_at"))


def upcoming_items(valid_items: DataFrame, as_of, limit: int = 8) -> DataFrame:
    """The ``limit`` earliest-due valid items per learner, overdue ones included."""
    w = Window.partitionBy("user_id").orderBy("due_date", "created_at", "id")
    return (valid_items.withColumn("item_pos", F.row_number().over(w))
            .where(F.col("item_pos") <= limit)
            .select("user_id", F.col("item_pos").cast("int").alias("item_pos"), "id", "title",
                    "subject", "due_date",
                    F.datediff("due_date", date_lit(as_of)).alias("days_left"),
                    capitalise_first(F.col("item_kind")).alias("kind_label"),
                    capitalise_first(F.col("importance")).alias("importance_label"),
                    "confidence_percent", "item_kind", "importance", "chapters",
                    "created_at"))


def learner_summary(rollup: DataFrame, learner_ids: DataFrame, as_of) -> DataFrame:
    """One flat row per learner with the headline totals, in one pass over the rollup.

    Today's totals, the month's minutes and the session count are conditional
    sums of a single aggregation; the streak needs its own distinct-day pass.
    """
    day = date_lit(as_of)
    first = month_start(as_of)
    nxt = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    in_month = (F.col("session_date") >= F.lit(first)) & (F.col("session_date") < F.lit(nxt))
    totals = (rollup.groupBy("user_id").agg(
        F.sum(F.when(F.col("session_date") == day, F.col("minutes"))).alias("today_minutes"),
        F.sum(F.when(F.col("session_date") == day, F.col("sessions"))).alias("today_sessions"),
        F.sum(F.when(in_month, F.col("minutes"))).alias("month_minutes"),
        F.sum("sessions").alias("sessions_total")))
    base = _with_learners(learner_ids, totals,
                          ["today_minutes", "today_sessions", "month_minutes", "sessions_total"])
    streak = study_streak(rollup, learner_ids, as_of)
    xp = F.col("month_minutes")
    return (base.join(streak, "user_id", "left")
            .select("user_id", "today_minutes", "today_sessions", "month_minutes",
                    xp.alias("xp"), level_of(xp).alias("level"), title_of(xp).alias("title"),
                    F.coalesce("streak_days", F.lit(0)).alias("streak_days"),
                    "sessions_total"))


def weekly_goal_progress(subjects: DataFrame, week: DataFrame, as_of) -> DataFrame:
    """Per learner and subject: weekly goal, minutes this week and whether it is on track.

    ``subjects`` are the de-duplicated valid subjects; ``week`` the minutes
    since Monday per (learner, subject). On track means at least the share of
    the goal that the days elapsed this week (Monday through ``as_of``) call for.
    """
    elapsed = as_date(as_of).weekday() + 1
    w = week.select("user_id", F.col("subject").alias("name"), "week_minutes")
    j = subjects.join(w, ["user_id", "name"], "left")
    done = F.coalesce(F.col("week_minutes"), F.lit(0)).cast("long")
    goal = F.col("weekly_goal_minutes")
    return j.select(
        "user_id", "name", goal.alias("weekly_goal_minutes"), done.alias("week_minutes"),
        F.greatest(goal - done, F.lit(0)).cast("long").alias("remaining_minutes"),
        F.when(goal > 0, F.least(done / goal, F.lit(1.0))).alias("goal_share"),
        (done * 7 >= goal * elapsed).alias("on_track"))


def learner_retention(valid_sessions: DataFrame, as_of) -> DataFrame:
    """Per week in which learners started, how many of them study in each later week.

    Weeks start on Monday and run up to that of ``as_of``, idle ones included.
    Rows are first summed per learner and week; what follows has a row per
    starting week and week.
    """
    week = lambda day: F.date_trunc("week", day).cast("date")
    weekly = (valid_sessions.where(F.col("session_date") <= F.lit(as_of).cast("date"))
              .groupBy("user_id", week("session_date").alias("week"))
              .agg(F.sum("duration_minutes").cast("long").alias("minutes")))
    first = weekly.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    number = lambda day: (F.datediff(day, "cohort_week") / 7).cast("int")
    active = (weekly.join(first, "user_id").withColumn("week_no", number("week"))
              .groupBy("cohort_week", "week_no")
              .agg(F.count("*").alias("active"), F.sum("minutes").alias("minutes")))
    weeks = (first.groupBy("cohort_week").agg(F.count("*").alias("learners"))
             .withColumn("week_no", F.explode(F.sequence(
                 F.lit(0), number(week(F.lit(as_of).cast("date")))))))
    return (weeks.join(active, ["cohort_week", "week_no"], "left")
            .fillna(0, ["active", "minutes"])
            .select("cohort_week", "week_no", "learners", "active",
                    (F.col("active") / F.col("learners")).alias("retention"), "minutes"))
