"""Rule-based rankings of deadlines, subjects and chapters, for every learner at once.

Inputs are small per-learner tables: the positioned upcoming items (at most
eight per learner), the deduplicated subjects, and per-subject totals from the
activity rollup. Lookups by subject are left joins on ``(user_id, subject)``;
rankings are windows per learner with a total order (positions break ties).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_lit
from ..functions.scoring import (
    ACTION_WEIGHTS,
    PRIORITY_WEIGHTS,
    TRIAGE_WEIGHTS,
    bound,
    deadline_pressure,
    lookup,
)


def deduplicated_subjects(valid_subjects: DataFrame) -> DataFrame:
    """One subject per learner and squished name (latest ``created_at``, then id, wins),
    positioned by (created_at, id)."""
    latest = Window.partitionBy("user_id", "name").orderBy(F.col("created_at").desc(),
                                                          F.col("id").desc())
    kept = valid_subjects.withColumn("_k", F.row_number().over(latest)).where("_k = 1").drop("_k")
    # A learner keeps one row per distinct subject name, so this window holds a
    # learner's subject list, not their activity.
    pos = Window.partitionBy("user_id").orderBy("created_at", "id")
    return kept.withColumn("subject_pos", F.row_number().over(pos).cast("int"))


def _item_inputs(upcoming: DataFrame, subject_totals: DataFrame) -> DataFrame:
    totals = subject_totals.select("user_id", "subject", F.col("total_minutes").alias("_m"))
    return (upcoming.join(totals, ["user_id", "subject"], "left")
            .withColumn("_m", F.coalesce("_m", F.lit(0)))
            .withColumn("_d", F.col("days_left")))


def _subject_inputs(subjects: DataFrame, week: DataFrame, last: DataFrame | None) -> DataFrame:
    w = week.select("user_id", F.col("subject").alias("name"), F.col("week_minutes").alias("_wk"))
    j = subjects.join(w, ["user_id", "name"], "left")
    if last is not None:
        s = last.select("user_id", F.col("subject").alias("name"), F.col("days_since").alias("_s"))
        j = j.join(s, ["user_id", "name"], "left")
    return (j
            .withColumn("_gap", F.greatest(F.col("weekly_goal_minutes")
                                           - F.coalesce("_wk", F.lit(0)), F.lit(0))))


# ---------------------------------------------------------------------------

def subject_priorities(subjects: DataFrame, week: DataFrame) -> DataFrame:
    j = _subject_inputs(subjects, week, None)
    score = (lookup(F.col("priority"), ACTION_WEIGHTS) + (100 - F.col("confidence_percent"))
             + F.least(F.floor(F.col("_gap") / 10), F.lit(35))).cast("int")
    scored = j.withColumn("score", score)
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "subject_pos")
    return scored.select("user_id", "name", "score", F.col("_gap").cast("int").alias("gap_minutes"),
                         F.row_number().over(w).cast("int").alias("rank"))


def next_best_action(upcoming: DataFrame, subject_totals: DataFrame,
                     learner_ids: DataFrame) -> DataFrame:
    j = _item_inputs(upcoming, subject_totals)
    d = F.col("_d")
    u = F.when(d <= 0, F.lit(40)).otherwise(F.greatest(F.lit(0), 32 - 4 * d))
    score = (lookup(F.col("importance"), ACTION_WEIGHTS) + u + (100 - F.col("confidence_percent"))
             - F.least(F.floor(F.col("_m") / 15), F.lit(18))).cast("int")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "item_pos")
    best = (j.withColumn("score", score).withColumn("_r", F.row_number().over(w))
            .where("_r = 1")
            .select("user_id", F.col("id").alias("item_id"), "title", "subject", "score",
                    F.when(F.col("item_kind") == "exam", F.lit("exam_review"))
                    .otherwise(F.lit("project_work")).alias("action"),
                    F.when(d <= 0, F.lit("now")).when(d == 1, F.lit("tomorrow"))
                    .otherwise(F.lit("later")).alias("urgency"),
                    d.cast("int").alias("days_left")))
    out = learner_ids.join(best, "user_id", "left")
    has = F.col("item_id").isNotNull()
    return out.select("user_id", "item_id", "title", "subject",
                      F.when(has, F.col("score")).otherwise(F.lit(0)).cast("int").alias("score"),
                      F.when(has, F.col("action")).otherwise(F.lit("add_item")).alias("action"),
                      F.when(has, F.col("urgency")).otherwise(F.lit("none")).alias("urgency"),
                      "days_left")


def deadline_triage(upcoming: DataFrame, subject_totals: DataFrame) -> DataFrame:
    j = _item_inputs(upcoming, subject_totals)
    d, c = F.col("_d"), F.col("confidence_percent")
    u = (F.when(d <= 0, F.lit(100)).when(d == 1, F.lit(90)).when(d == 2, F.lit(70))
         .otherwise(F.greatest(F.lit(0), 58 - 6 * d)))
    score = (u + lookup(F.col("importance"), TRIAGE_WEIGHTS) + (100 - c)
             - F.least(F.floor(F.col("_m") / 20), F.lit(20))).cast("int")
    crucial = ((d <= 1) | (F.col("importance").isin("critical", "high") & (d <= 3))
               | ((c <= 45) & (d <= 4)))
    scored = j.withColumn("score", score).withColumn("crucial", crucial)
    w = Window.partitionBy("user_id").orderBy(F.col("crucial").desc(), d, F.col("score").desc(),
                                              F.lower("title"), "item_pos")
    return scored.select("user_id", F.col("id").alias("item_id"), "title", "subject",
                         d.cast("int").alias("days_left"), "score", "crucial",
                         F.row_number().over(w).cast("int").alias("rank"), "item_pos",
                         "item_kind", "confidence_percent")


def subject_triage(subjects: DataFrame, week: DataFrame, last: DataFrame) -> DataFrame:
    j = _subject_inputs(subjects, week, last)
    s = F.col("_s")
    rec = F.when(s.isNull(), F.lit(18)).otherwise(F.least(7 * F.greatest(s, F.lit(0)), F.lit(28)))
    score = (lookup(F.col("priority"), TRIAGE_WEIGHTS) + (100 - F.col("confidence_percent"))
             + F.least(F.floor(F.col("_gap") / 10), F.lit(35)) + rec).cast("int")
    scored = j.withColumn("score", score)
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.lower("name"), "subject_pos")
    return scored.select("user_id", "name", "score", F.col("_gap").cast("int").alias("gap_minutes"),
                         s.cast("int").alias("days_since"),
                         F.row_number().over(w).cast("int").alias("rank"), "confidence_percent")


def neglected_subjects(subject_totals: DataFrame) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy("last_date", "total_minutes", F.lower("subject"),
                                              "subject")
    return subject_totals.select("user_id", "subject", "last_date", "total_minutes",
                                 F.row_number().over(w).cast("int").alias("rank"))


# Forced-plan slots: minutes and what to do in each, in order.
FORCED_SLOTS = ((50, "hardest_work"), (35, "review"), (25, "active_recall"))


def daily_forced_plan(triage: DataFrame, subjects_triage: DataFrame,
                      neglected: DataFrame, as_of) -> DataFrame:
    """Up to three forced study entries per learner, picked by tier.

    Tiers: 0 the first two crucial deadlines, 1 subjects by triage rank, 2 the
    other deadlines, 3 logged subjects from most neglected, 4 the remaining
    crucial deadlines. Tier 0 is always kept; any later candidate is kept
    only if it is the first of its lower-cased subject across all tiers.
    The first three kept entries get 50, 35 and 25 minutes.
    """
    day = date_lit(as_of)
    crucial_no = F.row_number().over(Window.partitionBy("user_id", "crucial").orderBy("rank"))
    deadlines = triage.withColumn("_cr", crucial_no).select(
        "user_id",
        F.when(F.col("crucial") & (F.col("_cr") <= 2), 0)
        .when(F.col("crucial"), 4).otherwise(2).alias("tier"),
        F.col("rank").alias("pos"),
        F.lit("deadline").alias("source"), "subject", "title",
        F.when(F.col("days_left") <= 0, F.lit("due_now"))
        .when(F.col("days_left") == 1, F.lit("due_tomorrow"))
        .otherwise(F.lit("due_soon")).alias("reason"))
    gap, conf, s = F.col("gap_minutes"), F.col("confidence_percent"), F.col("days_since")
    subj = subjects_triage.select(
        "user_id", F.lit(1).alias("tier"), F.col("rank").alias("pos"),
        F.lit("subject").alias("source"), F.col("name").alias("subject"),
        F.col("name").alias("title"),
        F.when((gap > 0) & (conf < 70), F.lit("goal_gap_low_confidence"))
        .when(gap > 0, F.lit("goal_gap"))
        .when(s.isNull(), F.lit("no_sessions_yet"))
        .when(s >= 2, F.lit("not_studied_recently"))
        .otherwise(F.lit("keep_warm")).alias("reason"))
    hist = neglected.select(
        "user_id", F.lit(3).alias("tier"), F.col("rank").alias("pos"),
        F.lit("history").alias("source"), "subject", F.col("subject").alias("title"),
        F.when(F.datediff(day, "last_date") >= 2, F.lit("not_studied_recently"))
        .otherwise(F.lit("keep_warm")).alias("reason"))
    cands = reduce(DataFrame.unionByName, [deadlines, subj, hist])
    first_of_subject = F.row_number().over(
        Window.partitionBy("user_id", F.lower("subject")).orderBy("tier", "pos"))
    kept = (cands.withColumn("_f", first_of_subject)
            .where((F.col("tier") == 0) | (F.col("_f") == 1)))
    slot = F.row_number().over(Window.partitionBy("user_id").orderBy("tier", "pos"))
    picked = kept.withColumn("slot", slot.cast("int")).where(F.col("slot") <= len(FORCED_SLOTS))
    minutes = F.element_at(F.array(*[F.lit(m) for m, _ in FORCED_SLOTS]), F.col("slot"))
    focus = F.element_at(F.array(*[F.lit(f) for _, f in FORCED_SLOTS]), F.col("slot"))
    return picked.select("user_id", "slot", "source", "subject", "title",
                         minutes.cast("int").alias("minutes"), focus.alias("focus"), "reason")


# ---------------------------------------------------------------------------
# 0..100 priorities

def deadline_priorities(upcoming: DataFrame, subject_totals: DataFrame) -> DataFrame:
    j = _item_inputs(upcoming, subject_totals)
    d, c = F.col("_d"), F.col("confidence_percent")
    raw = ((deadline_pressure(d) + lookup(F.col("importance"), PRIORITY_WEIGHTS)).cast("double")
           + (100 - c).cast("double") * F.lit(0.34)
           - F.least(F.floor(F.col("_m") / 25), F.lit(10)))
    return j.select(
        "user_id", F.col("id").alias("item_id"), "title", "item_pos",
        d.cast("int").alias("days_left"), bound(raw).alias("score"),
        F.when(d < 0, F.lit("overdue")).when(d == 0, F.lit("today"))
        .when(d == 1, F.lit("tomorrow")).otherwise(F.lit("in_days")).alias("urgency"),
        F.when(d <= 1, F.lit("timed_block")).when(c < 55, F.lit("weakest_chapter"))
        .when(F.col("item_kind") == "project", F.lit("riskiest_deliverable"))
        .otherwise(F.lit("practice")).alias("next_step"))


def subject_goal_priorities(subjects: DataFrame, week: DataFrame, last: DataFrame) -> DataFrame:
    j = _subject_inputs(subjects, week, last)
    s, gap, c = F.col("_s"), F.col("_gap"), F.col("confidence_percent")
    rec = F.when(s.isNull(), F.lit(16)).otherwise(F.least(F.greatest(s, F.lit(0)) * 5, F.lit(20)))
    raw = (lookup(F.col("priority"), PRIORITY_WEIGHTS).cast("double")
           + (100 - c).cast("double") * F.lit(0.3)
           + F.least(F.floor(gap / 8), F.lit(24)) + rec)
    step = (F.when(gap > 0, F.lit("study_minutes")).when(c < 65, F.lit("review_weak_area"))
            .otherwise(F.lit("maintenance")))
    return j.select(
        "user_id", "name", "subject_pos", bound(raw).alias("score"), step.alias("next_step"),
        F.when(gap > 0, F.least(gap, F.lit(45))).cast("int").alias("step_minutes"),
        F.when(s.isNull(), F.lit("never")).when(s <= 0, F.lit("today"))
        .otherwise(F.lit("days_ago")).alias("recency"))


def chapter_priorities(state: DataFrame, as_of) -> DataFrame:
    open_ = state.where(F.col("progress_status") != "complete")
    d = F.datediff("due_date", date_lit(as_of))
    st = lookup(F.col("progress_status"), {"weak": 22, "not_started": 18, "studying": 10}, 8)
    est = F.greatest(F.col("estimated_total_minutes"), F.lit(1))
    raw = ((deadline_pressure(d) + st + (6 - F.col("confidence_level")) * 7
            + F.col("importance_level") * 5 + F.col("difficulty") * 3).cast("double")
           + F.greatest(est - F.col("past_study_minutes"), F.lit(0)) / est * 16)
    return open_.select("user_id", "chapter_id", "title", bound(raw).alias("score"),
                        "item_pos", "chapter_no")


SOURCE_ORDER = {"chapter": 0, "deadline": 1, "subject": 2}


def top_priorities(deadlines: DataFrame, subject_goals: DataFrame, chapters: DataFrame,
                   k: int = 5) -> DataFrame:
    """The top ``k`` of all priorities per learner (a per-learner top-k)."""
    chapter_pos = F.row_number().over(Window.partitionBy("user_id")
                                      .orderBy("item_pos", "chapter_no"))
    cands = reduce(DataFrame.unionByName, [
        deadlines.select("user_id", F.lit("deadline").alias("source"), "title", "score",
                         F.col("item_pos").cast("int").alias("position")),
        subject_goals.select("user_id", F.lit("subject").alias("source"),
                             F.col("name").alias("title"), "score",
                             F.col("subject_pos").cast("int").alias("position")),
        chapters.select("user_id", F.lit("chapter").alias("source"), "title", "score",
                        chapter_pos.cast("int").alias("position")),
    ])
    w = Window.partitionBy("user_id").orderBy(
        F.col("score").desc(), lookup(F.col("source"), SOURCE_ORDER), F.lower("title"), "position")
    return (cands.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("user_id", "rank", "source", "title", "score"))
