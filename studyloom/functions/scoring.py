"""Scoring helpers: weight tables, clamps and the 0..100 bound.

The weight tables look alike but differ; each ranking uses its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Importance weights of the item and subject rankings (subject_priorities,
# next_best_action).
ACTION_WEIGHTS = {"critical": 45, "high": 30, "medium": 18, "low": 8}
# Importance weights of the triage rankings (deadline_triage, subject_triage).
TRIAGE_WEIGHTS = {"critical": 45, "high": 32, "medium": 18, "low": 8}
# Importance weights of the 0..100 priority scores (deadline_priorities,
# subject_goal_priorities).
PRIORITY_WEIGHTS = {"critical": 28, "high": 20, "medium": 12, "low": 6}
# Importance level of a chapter (1..5 scale); unknown importance counts as 3.
IMPORTANCE_LEVELS = {"critical": 5, "high": 4, "medium": 3, "low": 2}


def lookup(col: Column, table: dict[str, int], default: int = 0) -> Column:
    """Map a text column through a small constant table (a CASE expression)."""
    expr = None
    for key, value in table.items():
        expr = (F.when(col == key, F.lit(value)) if expr is None
                else expr.when(col == key, F.lit(value)))
    return expr.otherwise(F.lit(default))


def clamp(col: Column, low, high) -> Column:
    return F.least(F.greatest(col, F.lit(low)), F.lit(high))


def bound(col: Column) -> Column:
    """Round half to even on the double value, then clamp to 0..100, as int."""
    return clamp(F.bround(col.cast("double"), 0), 0.0, 100.0).cast("int")


def deadline_pressure(days_left: Column) -> Column:
    """Pressure of a due date in ``days_left`` days (0 with no deadline)."""
    return (F.when(days_left.isNull(), F.lit(0))
            .when(days_left <= 0, F.lit(42))
            .when(days_left == 1, F.lit(38))
            .when(days_left == 2, F.lit(32))
            .otherwise(F.greatest(F.lit(0), F.lit(28) - days_left * 3)))
