"""Ordered, defaulted reads of the learner tables, per learner.

Positions (``pos``, ``item_pos``, ``subject_pos``) give every later ranking a
total order to break ties with, the way the single-learner app relied on the
order of its reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordering import keyed_running_totals
from .quality import normalise_status
from ..functions.text import utrim


def _positioned(df: DataFrame, name: str, order, limit):
    """Number each learner's rows in ``order``.

    With a limit this is a per-learner top-k (Spark limits each learner's rows
    map-side before the shuffle). Without one, every row is numbered with
    keyed running counts, which split a learner owning a large share of the
    rows over several tasks.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    if limit is not None:
        w = Window.partitionBy("user_id").orderBy(*order)
        return (df.withColumn(name, F.row_number().over(w).cast("int"))
                .where(F.col(name) <= limit))
    counted = keyed_running_totals(df.withColumn("_one", F.lit(1)), ["user_id"], order, ["_one"])
    return counted.withColumn(name, F.col("cum__one").cast("int")).drop("_one", "cum__one")


def scan_sessions(sessions: DataFrame, limit: int | None = None) -> DataFrame:
    owned = sessions.where(F.col("user_id").isNotNull()).dropDuplicates(["id"])
    df = owned.withColumn("duration_minutes", F.coalesce("duration_minutes", F.lit(0)))
    out = _positioned(df, "pos", [F.col("session_date").desc(), F.col("created_at").desc(),
                                  F.col("id").desc()], limit)
    return out.select("user_id", "pos", "id", "subject", "duration_minutes", "session_date",
                      "created_at")


def scan_items(items: DataFrame, limit: int | None = None) -> DataFrame:
    owned = items.where(F.col("user_id").isNotNull()).dropDuplicates(["id"])
    df = owned.select(
        "user_id", "id", "title",
        F.when(F.col("subject_name").isNull() | (F.col("subject_name") == ""), F.col("title"))
        .otherwise(F.col("subject_name")).alias("subject"),
        "item_kind",
        F.coalesce("exam_type", F.lit("")).alias("exam_type"),
        F.coalesce("chapters", F.lit("")).alias("chapters"),
        "importance", "confidence_percent", "due_date", "created_at")
    out = _positioned(df, "item_pos", ["due_date", "created_at", "id"], limit)
    return out.select("user_id", "item_pos", "id", "title", "subject", "item_kind", "exam_type",
                      "chapters", "importance", "confidence_percent", "due_date", "created_at")


def scan_subjects(subjects: DataFrame, limit: int | None = None) -> DataFrame:
    owned = subjects.where(F.col("user_id").isNotNull()).dropDuplicates(["id"])
    df = (owned.withColumn("weekly_goal_minutes", F.coalesce("weekly_goal_minutes", F.lit(0)))
          .withColumn("notes", F.coalesce("notes", F.lit(""))))
    out = _positioned(df, "subject_pos", ["created_at", "id"], limit)
    return out.select("user_id", "subject_pos", "id", "name", "priority", "confidence_percent",
                      "weekly_goal_minutes", "notes", "created_at")


def scan_chapter_progress(progress: DataFrame) -> DataFrame:
    """One reconciled row per (owner, chapter); ownerless rows are shared per chapter.

    The stored finished flag wins over the status: a finished chapter is
    complete. Repeated keys keep the latest ``updated_at``, then largest id.
    """
    status = normalise_status("progress_status")
    finished = F.coalesce(F.col("is_finished"), F.lit(False))
    df = (progress.select(
        "user_id", "id", "updated_at",
        utrim("chapter_id").alias("chapter_id"),
        F.when(F.col("confidence_level").isNull() | (F.col("confidence_level") == 0), F.lit(1))
        .otherwise(F.col("confidence_level")).alias("confidence_level"),
        F.when(finished, F.lit("complete")).otherwise(status).alias("progress_status"),
        (finished | (status == "complete")).alias("is_finished"),
        F.coalesce("past_study_minutes", F.lit(0)).alias("past_study_minutes"),
        "estimated_total_minutes", "difficulty")
        .where(F.col("chapter_id").isNotNull() & (F.col("chapter_id") != "")))
    fields = ["confidence_level", "progress_status", "is_finished", "past_study_minutes",
              "estimated_total_minutes", "difficulty"]
    latest = (df.groupBy("user_id", "chapter_id")
              .agg(F.max_by(F.struct(*fields), F.struct("updated_at", "id")).alias("_r")))
    return latest.select("user_id", "chapter_id", *[F.col(f"_r.{f}").alias(f) for f in fields])


def scope_to_users(tables: dict[str, DataFrame], cohort: DataFrame) -> DataFrame:
    """Rows in and rows kept per table when restricted to a cohort of owners.

    Rows are counted per owner before the join, so ownerless rows and those of a
    very active learner cost one row each in it.
    """
    ids = cohort.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    marked = ids.withColumn("_in", F.lit(True))
    parts = []
    for name, df in tables.items():
        owned = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(owned.join(marked, "user_id", "left").agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_in"),
            F.coalesce(F.sum(F.when(F.col("_in"), F.col("_n"))), F.lit(0)).alias("rows_kept")))
    return reduce(DataFrame.unionByName, parts)


def restrict_to_users(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """The rows of ``df`` whose owner is in the cohort (null owners never match)."""
    ids = cohort.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return df.join(ids, "user_id", "left_semi")
