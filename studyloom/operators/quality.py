"""Validation and normalisation of the learner tables.

Each cleaner returns the whole table with the normalised values and a
``reject_reason`` column naming the first broken rule (null when the row is
valid), so a caller can split valid rows from a quarantine in one pass.
All rules are column expressions evaluated inside one projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalise_token, squish_or_empty, utrim

ITEM_KINDS = ("exam", "project")
IMPORTANCE = ("critical", "high", "medium", "low")
PROGRESS_STATUSES = ("not_started", "studying", "weak", "complete")


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Code of the first rule whose failure condition holds, else null.

    A null condition counts as passing; callers guard nulls explicitly.
    """
    expr = None
    for code, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(None).cast("string"))


def one_row_per_id(df: DataFrame) -> DataFrame:
    """Collapse re-delivered rows: rows sharing an id are identical copies.

    Comparing whole rows lets Spark apply later filters, such as a range of
    dates, in the scan already.
    """
    return df.distinct()


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions, each id once, with a squished subject and the first broken rule."""
    return judge_sessions(one_row_per_id(sessions))


def judge_sessions(sessions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every session row with a squished subject, the first broken rule and the columns ``keep``."""
    df = sessions.withColumn("subject", squish_or_empty("subject"))
    reason = first_failure([
        ("empty_subject", F.col("subject") == ""),
        ("bad_minutes", F.col("duration_minutes").isNull() | (F.col("duration_minutes") <= 0)),
        ("bad_date", F.col("session_date").isNull()),
    ])
    return df.select("id", "user_id", "subject", "duration_minutes", "session_date",
                     "created_at", reason.alias("reject_reason"), *keep)


def valid_sessions(sessions: DataFrame) -> DataFrame:
    """Owned, valid sessions, one row per id, with the squished subject."""
    return (clean_sessions(sessions)
            .where(F.col("user_id").isNotNull() & F.col("reject_reason").isNull())
            .drop("reject_reason"))


def clean_items(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Exams and projects with squished text, lower-cased enums and the first broken rule.

    The columns ``keep`` are passed on as they are.
    """
    title = squish_or_empty("title")
    subject_name = squish_or_empty("subject_name")
    df = items.select(
        "id", "user_id",
        title.alias("title"),
        F.when(subject_name == "", title).otherwise(subject_name).alias("subject"),
        normalise_token("item_kind").alias("item_kind"),
        squish_or_empty("exam_type").alias("exam_type"),
        squish_or_empty("chapters").alias("chapters"),
        normalise_token("importance").alias("importance"),
        "confidence_percent", "due_date", "created_at", *keep,
    )
    conf = F.col("confidence_percent")
    reason = first_failure([
        ("empty_title", F.col("title") == ""),
        ("bad_kind", ~F.col("item_kind").isin(*ITEM_KINDS) | F.col("item_kind").isNull()),
        ("bad_importance", ~F.col("importance").isin(*IMPORTANCE) | F.col("importance").isNull()),
        ("bad_confidence", conf.isNull() | (conf < 0) | (conf > 100)),
        ("bad_date", F.col("due_date").isNull()),
        ("missing_exam_type", (F.col("item_kind") == "exam") & (F.col("exam_type") == "")),
    ])
    return (df.withColumn("reject_reason", reason)
            .withColumn("exam_type", F.when(F.col("item_kind") == "project", F.lit(""))
                        .otherwise(F.col("exam_type"))))


def valid_items(items: DataFrame) -> DataFrame:
    return (clean_items(items)
            .where(F.col("user_id").isNotNull() & F.col("reject_reason").isNull())
            .drop("reject_reason"))


def clean_subjects(subjects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Subjects with squished names, lower-cased priority and the first broken rule.

    The columns ``keep`` are passed on as they are.
    """
    df = subjects.select(
        "id", "user_id",
        squish_or_empty("name").alias("name"),
        normalise_token("priority").alias("priority"),
        "confidence_percent",
        F.coalesce("weekly_goal_minutes", F.lit(0)).alias("weekly_goal_minutes"),
        squish_or_empty("notes").alias("notes"),
        "created_at", *keep,
    )
    conf = F.col("confidence_percent")
    reason = first_failure([
        ("empty_name", F.col("name") == ""),
        ("bad_priority", ~F.col("priority").isin(*IMPORTANCE) | F.col("priority").isNull()),
        ("bad_confidence", conf.isNull() | (conf < 0) | (conf > 100)),
        ("negative_goal", F.col("weekly_goal_minutes") < 0),
    ])
    return df.withColumn("reject_reason", reason)


def valid_subjects(subjects: DataFrame) -> DataFrame:
    return (clean_subjects(subjects)
            .where(F.col("user_id").isNotNull() & F.col("reject_reason").isNull())
            .drop("reject_reason"))


def normalise_status(col: Column | str) -> Column:
    """Trim, lower-case, hyphen and space to underscore; unknown or null -> not_started."""
    raw = F.translate(normalise_token(col), "- ", "__")
    return F.when(raw.isin(*PROGRESS_STATUSES), raw).otherwise(F.lit("not_started"))


def clean_chapter_progress(progress: DataFrame) -> DataFrame:
    """Saved chapter progress with a normalised status; finished iff complete."""
    status = normalise_status("progress_status")
    df = progress.select(
        "id", "user_id",
        utrim("chapter_id").alias("chapter_id"),
        "confidence_level",
        status.alias("progress_status"),
        (status == "complete").alias("is_finished"),
        "past_study_minutes", "estimated_total_minutes", "difficulty", "updated_at",
        "created_at",
    )
    conf = F.col("confidence_level")
    reason = first_failure([
        ("empty_chapter_id", F.col("chapter_id").isNull() | (F.col("chapter_id") == "")),
        ("bad_confidence", conf.isNull() | (conf < 1) | (conf > 5)),
    ])
    return df.withColumn("reject_reason", reason)


# ---------------------------------------------------------------------------
# Stored-table constraints that Parquet does not enforce.

def audit_constraints(sessions: DataFrame, items: DataFrame, subjects: DataFrame,
                      progress: DataFrame) -> DataFrame:
    """Count, per table and rule, the rows that break a stored-table constraint.

    Uniqueness rules count every row of a repeated key, from one count per key.
    """

    def repeated(name: str, df: DataFrame, rule: str, keys: list[str]) -> DataFrame:
        counts = df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return counts.where("_n > 1").agg(
            F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))

    def out_of(col: str, values) -> Column:
        return ~F.col(col).isin(*values) | F.col(col).isNull()

    def table_counts(name: str, df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
        aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(rule) for rule, cond in rules]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{rule}', `{rule}`" for rule, _ in rules)
        return wide.selectExpr(f"'{name}' AS table_name",
                               f"stack({len(rules)}, {stack}) AS (rule, violations)")

    parts = [repeated(name, df, "id_unique", ["id"]) for name, df in (
        ("study_sessions", sessions), ("academic_items", items), ("study_subjects", subjects),
        ("study_chapter_progress", progress))]
    parts.append(repeated("study_subjects", subjects, "user_name_unique", ["user_id", "name"]))
    parts.append(repeated("study_chapter_progress", progress, "user_chapter_unique",
                          ["user_id", "chapter_id"]))
    parts.append(table_counts("study_sessions", sessions, [
        ("user_id_not_null", F.col("user_id").isNull()),
        ("subject_not_null", F.col("subject").isNull()),
        ("duration_positive", F.col("duration_minutes") <= 0),
    ]))
    parts.append(table_counts("academic_items", items, [
        ("user_id_not_null", F.col("user_id").isNull()),
        ("kind_check", out_of("item_kind", ITEM_KINDS)),
        ("importance_check", out_of("importance", IMPORTANCE)),
        ("confidence_range", (F.col("confidence_percent") < 0) | (F.col("confidence_percent") > 100)),
    ]))
    parts.append(table_counts("study_subjects", subjects, [
        ("user_id_not_null", F.col("user_id").isNull()),
        ("priority_check", out_of("priority", IMPORTANCE)),
        ("confidence_range", (F.col("confidence_percent") < 0) | (F.col("confidence_percent") > 100)),
        ("goal_not_null", F.col("weekly_goal_minutes").isNull()),
        ("goal_nonnegative", F.col("weekly_goal_minutes") < 0),
    ]))
    parts.append(table_counts("study_chapter_progress", progress, [
        ("user_id_not_null", F.col("user_id").isNull()),
        ("confidence_range", (F.col("confidence_level") < 1) | (F.col("confidence_level") > 5)),
        ("status_check", out_of("progress_status", PROGRESS_STATUSES)),
        ("difficulty_range", F.col("difficulty").isNotNull()
         & ((F.col("difficulty") < 1) | (F.col("difficulty") > 5))),
    ]))
    return reduce(DataFrame.unionByName, parts)
