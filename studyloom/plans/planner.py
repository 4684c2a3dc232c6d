"""Planner jobs: chapters, chapter state, scores, methods and multi-day study plans."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_AS_OF
from ..functions.dates import as_date
from ..operators import planning
from ..operators.quality import valid_items
from ..sources.tables import read_table
from .inputs import planning_inputs


def explode_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    items = valid_items(read_table(spark, data_dir, "academic_items"))
    return planning.explode_chapters(items).select("user_id", "item_id", "chapter_no",
                                                   "chapter_id", "title")


def chapter_state(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return planning_inputs(spark, data_dir, as_of).chapter_state


def chapter_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                   plan_day=None) -> DataFrame:
    state = planning_inputs(spark, data_dir, as_of).chapter_state
    return planning.chapter_scores(state, plan_day or as_of)


def chapter_methods(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    budget: int = 120) -> DataFrame:
    state = planning_inputs(spark, data_dir, as_of).chapter_state
    return planning.chapter_methods(state, budget)


def study_plan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, start=None, end=None,
               budget: int = 120) -> DataFrame:
    """Plan every learner's chapters from ``start`` to ``end`` (default: a week from as_of)."""
    start = start or as_of
    end = end or (as_date(start) + _dt.timedelta(days=6))
    state = planning_inputs(spark, data_dir, as_of).chapter_state
    return planning.study_plan(state, start, end, budget)


def adaptive_plan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, budget: int = 120,
                  horizon_days: int = 7) -> DataFrame:
    state = planning_inputs(spark, data_dir, as_of).chapter_state
    return planning.adaptive_plan(state, as_of, budget, horizon_days)


def plan_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, budget: int = 120,
              horizon_days: int = 7) -> DataFrame:
    state = planning_inputs(spark, data_dir, as_of).chapter_state
    plan = planning.adaptive_plan(state, as_of, budget, horizon_days)
    return planning.plan_days(state, plan, as_of, horizon_days)
