"""Merge subjects of a learner that are spelt alike, and rename what refers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import small_side

KEY = ["user_id", "spelling"]       # a learner and a subject name in lower case
SETTINGS = ["priority", "confidence_percent", "weekly_goal_minutes", "notes"]


def merged_subjects(valid_subjects: DataFrame) -> DataFrame:
    """One row for each learner and name in lower case.

    The oldest row gives the name, id and creation time, the latest one the settings.
    """
    oldest = F.min(F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "id", "name"))
    latest = F.max(F.struct("created_at", "id", *SETTINGS))
    return (valid_subjects.groupBy("user_id", F.lower("name").alias("spelling"))
            .agg(oldest.alias("oldest"), latest.alias("latest"), F.count("*").alias("merged_rows"))
            .select(*KEY, "oldest.name", "oldest.id", *[f"latest.{c}" for c in SETTINGS],
                    "oldest.created_at", "merged_rows"))


def replace_subjects(judged: DataFrame, merged: DataFrame) -> DataFrame:
    """The table of subjects with its valid rows merged and all others as they are.

    ``judged`` is the cleaned table with the stored row in the column ``row``.
    """
    names = judged.schema["row"].dataType.names
    others = judged.where("user_id is null or reject_reason is not null").select("row.*")
    return others.unionByName(merged.select(*[c for c in names if c in merged.columns]),
                              allowMissingColumns=True)


def rename_subjects(judged: DataFrame, merged: DataFrame, column: str) -> DataFrame:
    """The stored rows of ``judged``, with ``column`` set to the merged subject's name.

    Rows that are invalid, have no owner or belong to no subject stay as they are.
    """
    spelling = F.when(F.col("reject_reason").isNull(), F.lower("subject"))
    names = small_side(merged.select(*KEY, F.col("name").alias("new_name")))
    row = F.col("row").withField(column, F.coalesce("new_name", F.col("row")[column]))
    return (judged.select("row", "user_id", spelling.alias("spelling")).join(names, KEY, "left")
            .select(row.alias("row")).select("row.*"))


def count_renamed(merged: DataFrame, valid_sessions: DataFrame, valid_items: DataFrame) -> DataFrame:
    """Add to each merged subject what carries its name, and how much of it was spelt otherwise.

    Sessions and items are first reduced to a row for each spelling.
    """
    counts = None
    for rows, name, minutes in [(valid_sessions, "sessions", F.sum("duration_minutes")),
                                (valid_items, "items", F.lit(None))]:
        spelt = (rows.groupBy("user_id", "subject").agg(F.count("*").alias(name), minutes.cast("long").alias("minutes"))
                 .withColumn("spelling", F.lower("subject")))
        counts = spelt if counts is None else counts.unionByName(spelt, allowMissingColumns=True)
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    other = F.col("subject") != F.col("name")
    found = (merged.select(*KEY, "name").join(counts, KEY).groupBy(*KEY).agg(
        total("sessions").alias("sessions"), total("minutes").alias("minutes"), total("items").alias("items"),
        total(F.when(other, F.col("sessions"))).alias("sessions_renamed"),
        total(F.when(other, F.col("items"))).alias("items_renamed")))
    return (merged.join(found, KEY, "left").drop("spelling")
            .fillna(0, ["sessions", "minutes", "items", "sessions_renamed", "items_renamed"]))
