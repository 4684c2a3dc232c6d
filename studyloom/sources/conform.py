"""Reading older versions of the learner tables.

Columns were added to the learner tables over time. An older file lacks
them; ``conform`` adds each missing column with its default and casts every
column to the declared type, so readers always see the current schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS

# Defaults of the optional columns added after a table's first version. A
# string starting with "=" copies another column of the same row.
LATER_COLUMNS: dict[str, dict[str, object]] = {
    "study_sessions": {"user_id": None},
    "academic_items": {"user_id": None, "subject_name": None, "exam_type": "", "chapters": ""},
    "study_subjects": {"user_id": None, "weekly_goal_minutes": 0, "notes": ""},
    "study_chapter_progress": {"user_id": None, "progress_status": "not_started",
                               "is_finished": False, "estimated_total_minutes": None,
                               "difficulty": None, "updated_at": "=created_at"},
}


def _default(value) -> Column:
    if isinstance(value, str) and value.startswith("="):
        return F.col(value[1:])
    return F.lit(value)


def conform(df: DataFrame, name: str) -> DataFrame:
    """``df`` in the current schema of table ``name``, later columns filled with defaults."""
    present = set(df.columns)
    later = LATER_COLUMNS.get(name, {})
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in later:
            cols.append(_default(later[field.name]).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"{name}: required column {field.name!r} is missing")
    return df.select(*cols)


def read_conformed(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Read several versions of one table and union them in the current schema."""
    frames = [conform(spark.read.parquet(p), name) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def filled_columns(df: DataFrame, name: str) -> list[str]:
    return [c for c in LATER_COLUMNS.get(name, {}) if c not in df.columns]
