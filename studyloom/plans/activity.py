"""Activity jobs: totals, levels, streaks, weekly series and recent lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_AS_OF
from ..operators import activity, preparation, summaries
from ..operators.priorities import deduplicated_subjects
from ..sources.storage import new_path, write_snapshot
from ..sources.tables import read_table
from ..operators.quality import valid_items as _valid_items
from ..operators.quality import valid_sessions as _valid_sessions
from .ingest import all_sessions
from .inputs import learner_inputs


def daily_subject_minutes(spark: SparkSession, data_dir: str, with_timer: bool = False) -> DataFrame:
    """Minutes per learner, subject and day; ``with_timer`` counts ingested timer sessions too."""
    sessions = (all_sessions(spark, data_dir) if with_timer
                else read_table(spark, data_dir, "study_sessions"))
    return activity.daily_subject_minutes(_valid_sessions(sessions))


def today_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    li = learner_inputs(spark, data_dir)
    return activity.today_totals(li.rollup, li.learner_ids, as_of)


def month_minutes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    li = learner_inputs(spark, data_dir)
    return activity.month_minutes(li.rollup, li.learner_ids, as_of)


def xp_levels(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    li = learner_inputs(spark, data_dir)
    return activity.xp_levels(activity.month_minutes(li.rollup, li.learner_ids, as_of))


def subject_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = read_table(spark, data_dir, "study_sessions")
    return activity.subject_breakdown(_valid_sessions(sessions))


def weekly_subject_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    sessions = read_table(spark, data_dir, "study_sessions")
    return activity.weekly_subject_totals(
        activity.daily_subject_minutes(_valid_sessions(sessions)), as_of)


def weekly_activity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    li = learner_inputs(spark, data_dir)
    return activity.weekly_activity(li.rollup, li.learner_ids, as_of)


def last_studied(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    sessions = read_table(spark, data_dir, "study_sessions")
    return activity.last_studied(activity.daily_subject_minutes(_valid_sessions(sessions)), as_of)


def study_streak(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    li = learner_inputs(spark, data_dir)
    return activity.study_streak(li.rollup, li.learner_ids, as_of)


def recent_sessions(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    sessions = read_table(spark, data_dir, "study_sessions")
    return activity.recent_sessions(_valid_sessions(sessions), limit)


def upcoming_items(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                   limit: int = 8) -> DataFrame:
    items = read_table(spark, data_dir, "academic_items")
    return activity.upcoming_items(_valid_items(items), as_of, limit).select(
        "user_id", "item_pos", "id", "title", "subject", "due_date", "days_left",
        "kind_label", "importance_label", "confidence_percent")


def learner_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    li = learner_inputs(spark, data_dir)
    return activity.learner_summary(li.rollup, li.learner_ids, as_of)


def weekly_goal_progress(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly goal progress per learner and subject at ``as_of``."""
    li = learner_inputs(spark, data_dir)
    return activity.weekly_goal_progress(deduplicated_subjects(li.valid_subjects),
                                         activity.weekly_subject_totals(li.rollup, as_of), as_of)


def learner_retention(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    sessions = read_table(spark, data_dir, "study_sessions")
    return activity.learner_retention(_valid_sessions(sessions), as_of)


def deadline_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study time that went into each exam or project: the next deadline of its subject."""
    li = learner_inputs(spark, data_dir)
    return preparation.deadline_preparation(li.valid_sessions, li.valid_items)


def rolling_learners(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Daily, weekly and monthly active learners for every day, from stored daily summaries.

    ``summaries.learners_between`` answers any other range of days from the same
    stored table, without the sessions.
    """
    sketches = summaries.daily_learner_sketches(learner_inputs(spark, data_dir).valid_sessions)
    stored = write_snapshot(sketches, new_path(spark, "summaries", "daily_learners"))
    return summaries.rolling_learners(stored, windows)
