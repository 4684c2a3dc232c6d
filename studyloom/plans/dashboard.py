"""The learner dashboard: one nested document per learner, also written as JSON.

Every part is computed for all learners at once and folded into one list
column per learner with ``collect_list`` of structs, sorted by its position.
Each list is bounded per learner: seven days, ten sessions, eight items, five
priorities, three forced entries, a week of plan days, and one entry per
subject the learner has. All parts are keyed by ``user_id`` and joined to the
learner list, so the joins share one hash partitioning of ``user_id``. What
several parts read (sessions, their daily rollup, chapters) is written first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..operators import activity, planning, priorities
from ..sources.schemas import ENROLMENT_KEYS
from ..sources.storage import new_path
from .inputs import planning_inputs
from .risk import learner_risk, prepare_learner_risk


def _nest(df: DataFrame, name: str, order: list[str], fields: list[str]) -> DataFrame:
    keys = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    items = F.array_sort(F.collect_list(F.struct(*keys, *[F.col(c) for c in fields])))
    return df.groupBy("user_id").agg(
        F.transform(items, lambda s: F.struct(*[s[c].alias(c) for c in fields])).alias(name))


def _empty_if_null(col: str) -> Column:
    return F.coalesce(F.col(col), F.array()).alias(col)


def build_dashboard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    budget: int = 120, horizon_days: int = 7) -> DataFrame:
    p = planning_inputs(spark, data_dir, as_of)
    p.store_shared()
    li = p.learner
    rollup = li.rollup
    ids = li.learner_ids
    summary = activity.learner_summary(rollup, ids, as_of)
    week = _nest(activity.weekly_activity(rollup, ids, as_of), "weekly_activity", ["day_no"],
                 ["day", "weekday", "minutes"])
    breakdown = _nest(activity.subject_breakdown(li.valid_sessions), "subject_breakdown",
                      ["subject_rank"], ["subject", "total_minutes"])
    recent = _nest(activity.recent_sessions(li.valid_sessions), "recent_sessions", ["pos"],
                   ["id", "subject", "duration_minutes", "session_date"])
    upcoming = _nest(p.upcoming, "upcoming_items", ["item_pos"],
                     ["id", "title", "subject", "due_date", "days_left", "kind_label",
                      "importance_label", "confidence_percent"])
    nba = priorities.next_best_action(p.upcoming, p.subject_totals, ids).select(
        "user_id", F.struct("item_id", "title", "subject", "score", "action", "urgency",
                            "days_left").alias("next_best_action"))
    subj = _nest(priorities.subject_priorities(p.subjects, p.week), "subject_priorities", ["rank"],
                 ["name", "score", "gap_minutes"])
    triage = priorities.deadline_triage(p.upcoming, p.subject_totals)
    forced = _nest(priorities.daily_forced_plan(
        triage, priorities.subject_triage(p.subjects, p.week, p.last),
        priorities.neglected_subjects(p.subject_totals), as_of),
        "forced_plan", ["slot"], ["source", "subject", "title", "minutes", "focus", "reason"])
    state = p.chapter_state
    plan = planning.adaptive_plan(state, as_of, budget, horizon_days)
    plan_rows = _nest(plan, "study_plan", ["day", "seq"],
                      ["day", "seq", "kind", "chapter_id", "minutes", "method", "score"])
    top = _nest(priorities.top_priorities(
        priorities.deadline_priorities(p.upcoming, p.subject_totals),
        priorities.subject_goal_priorities(p.subjects, p.week, p.last),
        priorities.chapter_priorities(state, as_of)), "top_priorities", ["rank"],
        ["source", "title", "score"])
    doc = summary
    prepare_learner_risk(spark, data_dir)
    risk = learner_risk(spark, data_dir).select(
        "user_id", F.struct("status", *ENROLMENT_KEYS, "risk_score", "risk_label", "probability",
                            "drivers").alias("risk"))
    for part in (week, breakdown, recent, upcoming, nba, subj, forced, plan_rows, top, risk):
        doc = doc.join(part, "user_id", "left")
    lists = ["weekly_activity", "subject_breakdown", "recent_sessions", "upcoming_items",
             "subject_priorities", "forced_plan", "study_plan", "top_priorities"]
    return doc.select(
        "user_id", F.lit(str(as_of)).cast("date").alias("as_of"),
        F.struct("today_minutes", "today_sessions", "month_minutes", "xp", "level", "title",
                 "streak_days", "sessions_total").alias("totals"),
        *[_empty_if_null(c) for c in lists[:4]], "next_best_action",
        *[_empty_if_null(c) for c in lists[4:]], "risk")


def dashboard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build every learner's dashboard, write it as JSON lines, and return it."""
    doc = build_dashboard(spark, data_dir, as_of)
    path = new_path(spark, "dashboards", f"as_of={as_of}")
    doc.write.json(path)
    return spark.read.schema(doc.schema).json(path)
