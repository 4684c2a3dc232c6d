"""Shared inputs of the learner jobs: cleaned tables, the learner list, the rollup."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity, planning, priorities, quality, scans
from ..sources.storage import new_path, write_snapshot
from ..sources.tables import read_table


@dataclass(eq=False)
class LearnerInputs:
    sessions: DataFrame          # raw study_sessions
    items: DataFrame             # raw academic_items
    subjects: DataFrame          # raw study_subjects

    @cached_property
    def valid_sessions(self) -> DataFrame:
        return quality.valid_sessions(self.sessions)

    @cached_property
    def valid_items(self) -> DataFrame:
        return quality.valid_items(self.items)

    @cached_property
    def valid_subjects(self) -> DataFrame:
        return quality.valid_subjects(self.subjects)

    @cached_property
    def learner_ids(self) -> DataFrame:
        return activity.learners(self.sessions, self.items, self.subjects)

    @cached_property
    def rollup(self) -> DataFrame:
        return activity.daily_subject_minutes(self.valid_sessions)


def learner_inputs(spark: SparkSession, data_dir: str) -> LearnerInputs:
    return LearnerInputs(
        sessions=read_table(spark, data_dir, "study_sessions"),
        items=read_table(spark, data_dir, "academic_items"),
        subjects=read_table(spark, data_dir, "study_subjects"),
    )


@dataclass(eq=False)
class PlanningInputs:
    """Per-learner inputs of the rankings and the planner at one reference day."""
    learner: LearnerInputs
    progress_raw: DataFrame
    as_of: object
    item_limit: int = 8

    @cached_property
    def rollup(self) -> DataFrame:
        return self.learner.rollup

    @cached_property
    def upcoming(self) -> DataFrame:
        return activity.upcoming_items(self.learner.valid_items, self.as_of, self.item_limit)

    @cached_property
    def subject_totals(self) -> DataFrame:
        return activity.subject_totals(self.rollup)

    @cached_property
    def week(self) -> DataFrame:
        return activity.weekly_subject_totals(self.rollup, self.as_of)

    @cached_property
    def last(self) -> DataFrame:
        return activity.last_studied(self.rollup, self.as_of)

    @cached_property
    def subjects(self) -> DataFrame:
        return priorities.deduplicated_subjects(self.learner.valid_subjects)

    @cached_property
    def progress(self) -> DataFrame:
        return scans.scan_chapter_progress(self.progress_raw)

    @cached_property
    def chapter_state(self) -> DataFrame:
        return planning.chapter_state(self.upcoming, self.subject_totals, self.progress)

    def store_shared(self) -> None:
        """Write the inputs that many rankings share, so that a run derives each only once."""
        for owner, name in ((self.learner, "valid_sessions"), (self.learner, "learner_ids"),
                            (self.learner, "rollup"), (self, "upcoming"), (self, "chapter_state")):
            made = getattr(owner, name)
            setattr(owner, name, write_snapshot(made, new_path(made.sparkSession, "staging", name)))


def planning_inputs(spark: SparkSession, data_dir: str, as_of, item_limit: int = 8) -> PlanningInputs:
    return PlanningInputs(learner_inputs(spark, data_dir),
                          read_table(spark, data_dir, "study_chapter_progress"), as_of, item_limit)
