"""Ranking jobs: subject and deadline rankings, triage, forced plan and top priorities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_AS_OF
from ..operators import activity, priorities
from ..operators.quality import valid_sessions
from ..sources.tables import read_table
from .inputs import planning_inputs


def subject_priorities(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    p = planning_inputs(spark, data_dir, as_of)
    return priorities.subject_priorities(p.subjects, p.week)


def next_best_action(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    p = planning_inputs(spark, data_dir, as_of)
    return priorities.next_best_action(p.upcoming, p.subject_totals, p.learner.learner_ids)


def deadline_triage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    p = planning_inputs(spark, data_dir, as_of)
    return priorities.deadline_triage(p.upcoming, p.subject_totals).select(
        "user_id", "item_id", "title", "subject", "days_left", "score", "crucial", "rank")


def subject_triage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    p = planning_inputs(spark, data_dir, as_of)
    return priorities.subject_triage(p.subjects, p.week, p.last).select(
        "user_id", "name", "score", "gap_minutes", "days_since", "rank")


def neglected_subjects(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    sessions = read_table(spark, data_dir, "study_sessions")
    totals = activity.subject_totals(activity.daily_subject_minutes(valid_sessions(sessions)))
    return priorities.neglected_subjects(totals)


def daily_forced_plan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    p = planning_inputs(spark, data_dir, as_of)
    return priorities.daily_forced_plan(
        priorities.deadline_triage(p.upcoming, p.subject_totals),
        priorities.subject_triage(p.subjects, p.week, p.last),
        priorities.neglected_subjects(p.subject_totals), as_of)


def deadline_priorities(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    p = planning_inputs(spark, data_dir, as_of)
    return priorities.deadline_priorities(p.upcoming, p.subject_totals)


def subject_goal_priorities(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    p = planning_inputs(spark, data_dir, as_of)
    return priorities.subject_goal_priorities(p.subjects, p.week, p.last)


def chapter_priorities(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    p = planning_inputs(spark, data_dir, as_of)
    return priorities.chapter_priorities(p.chapter_state, as_of).select(
        "user_id", "chapter_id", "title", "score")


def top_priorities(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    p = planning_inputs(spark, data_dir, as_of)
    return priorities.top_priorities(
        priorities.deadline_priorities(p.upcoming, p.subject_totals),
        priorities.subject_goal_priorities(p.subjects, p.week, p.last),
        priorities.chapter_priorities(p.chapter_state, as_of), k)
