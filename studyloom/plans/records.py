"""Record-keeping jobs: validation, constraint audit, snapshots, ordered reads, upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, maintenance, merging, quality, scans
from ..sources.schemas import LEARNER_TABLES
from ..sources.storage import new_path, write_snapshot
from ..sources.tables import read_table, read_tables

CLEANERS = {
    "study_sessions": quality.clean_sessions,
    "academic_items": quality.clean_items,
    "study_subjects": quality.clean_subjects,
    "study_chapter_progress": quality.clean_chapter_progress,
}


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_sessions(read_table(spark, data_dir, "study_sessions"))


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_items(read_table(spark, data_dir, "academic_items"))


def clean_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_subjects(read_table(spark, data_dir, "study_subjects"))


def clean_chapter_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_chapter_progress(read_table(spark, data_dir, "study_chapter_progress")) \
        .drop("created_at")


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, LEARNER_TABLES)
    return quality.audit_constraints(t["study_sessions"], t["academic_items"],
                                     t["study_subjects"], t["study_chapter_progress"])


def study_records_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the four learner tables into new snapshots plus a quarantine; count outcomes.

    Each table is cleaned once and written once, with an ``outcome`` column,
    partitioned by outcome (valid rows and each rejection code in their own
    folder); the counts are then read from the written files.
    """
    run = new_path(spark, "snapshots", "study_records")
    parts = []
    for name in LEARNER_TABLES:
        cleaned = CLEANERS[name](read_table(spark, data_dir, name))
        shared_ok = name == "study_chapter_progress"
        outcome = F.when(F.col("user_id").isNull() & F.lit(not shared_ok), F.lit("out_of_scope")) \
            .otherwise(F.coalesce(F.col("reject_reason"), F.lit("valid")))
        written = write_snapshot(cleaned.withColumn("outcome", outcome), f"{run}/{name}",
                                 partition_by=["outcome"])
        parts.append(written.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "outcome", "rows"))
    return reduce(DataFrame.unionByName, parts)


def scan_sessions(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    return scans.scan_sessions(read_table(spark, data_dir, "study_sessions"), limit)


def scan_items(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    return scans.scan_items(read_table(spark, data_dir, "academic_items"), limit)


def scan_subjects(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    return scans.scan_subjects(read_table(spark, data_dir, "study_subjects"), limit)


def scan_chapter_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_chapter_progress(read_table(spark, data_dir, "study_chapter_progress"))


def scope_to_users(spark: SparkSession, data_dir: str, cohort: DataFrame | None = None) -> DataFrame:
    """Rows in and kept per learner table for a cohort (default: owners of academic items)."""
    t = read_tables(spark, data_dir, LEARNER_TABLES)
    ids = cohort if cohort is not None else t["academic_items"].select("user_id")
    return scans.scope_to_users(t, ids)


def upsert_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects upserted by (owner, squished name) in creation order; written as a snapshot."""
    changes = quality.valid_subjects(read_table(spark, data_dir, "study_subjects"))
    cols = ["user_id", "name", "id", "priority", "confidence_percent", "weekly_goal_minutes",
            "notes", "created_at"]
    table = maintenance.upsert(None, changes, ["user_id", "name"], ["created_at", "id"],
                               ["priority", "confidence_percent", "weekly_goal_minutes", "notes"],
                               cols)
    return write_snapshot(table, new_path(spark, "tables", "study_subjects"))


def upsert_chapter_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved progress upserted by (owner, chapter) in save order; written as a snapshot."""
    cleaned = quality.clean_chapter_progress(read_table(spark, data_dir, "study_chapter_progress"))
    changes = cleaned.where(F.col("reject_reason").isNull())
    table = maintenance.apply_progress_saves(None, changes)
    return write_snapshot(table, new_path(spark, "tables", "study_chapter_progress"))


SESSION_KEY = ["user_id", "id"]
SESSION_EDITS = ["subject", "duration_minutes", "session_date"]


def refresh_activity(spark: SparkSession, sessions: DataFrame, edits: DataFrame, deleted: DataFrame,
                     totals: DataFrame | None = None) -> DataFrame:
    """Apply edits and deletions of sessions and bring the daily totals up to date.

    ``edits`` holds ``user_id, id``, the final values of the edited columns (null
    keeps a value) and ``change_seq``; ``deleted`` holds ``user_id, id``.
    ``totals`` are the stored totals of ``sessions``, summed here if absent. The
    changed sessions and the refreshed totals are written to new snapshots; only
    totals that a change touches are summed again. Returns every total before
    and after.
    """
    if totals is None:
        totals = write_snapshot(activity.daily_subject_minutes(quality.valid_sessions(sessions)),
                                new_path(spark, "tables", "daily_subject_minutes"))
    kept = maintenance.delete_keys(sessions, deleted, SESSION_KEY)
    changed = write_snapshot(maintenance.apply_changes(kept, edits, SESSION_KEY, SESSION_EDITS),
                             new_path(spark, "tables", "study_sessions"))
    before, after = quality.valid_sessions(sessions), quality.valid_sessions(changed)
    ids = edits.select(*SESSION_KEY).unionByName(deleted.select(*SESSION_KEY)).distinct()
    touched = (before.join(ids, SESSION_KEY, "left_semi").select(*activity.ROLLUP_KEY)
               .unionByName(after.join(ids, SESSION_KEY, "left_semi").select(*activity.ROLLUP_KEY)))
    refreshed = write_snapshot(activity.refresh_daily_minutes(totals, after, touched),
                               new_path(spark, "tables", "daily_subject_minutes"))
    return activity.totals_before_and_after(totals, refreshed)


def merge_subject_tables(spark: SparkSession, subjects: DataFrame, sessions: DataFrame,
                         items: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge subjects that differ only in case or white space, and rename their sessions and items.

    Returns a row for each resulting subject, and the new snapshots of the three
    tables. Merging these again changes nothing.
    """
    run = new_path(spark, "tables", "merged_subjects")
    stored = lambda df: df.withColumn("row", F.struct("*"))
    merged = write_snapshot(merging.merged_subjects(quality.valid_subjects(subjects)), f"{run}/names")
    tables = {
        "study_subjects": merging.replace_subjects(
            quality.clean_subjects(stored(subjects), keep=("row",)), merged),
        "study_sessions": merging.rename_subjects(
            quality.judge_sessions(stored(sessions), keep=("row",)), merged, "subject"),
        "academic_items": merging.rename_subjects(
            quality.clean_items(stored(items), keep=("row",)), merged, "subject_name"),
    }
    tables = {name: write_snapshot(table, f"{run}/{name}") for name, table in tables.items()}
    return merging.count_renamed(merged, quality.valid_sessions(sessions), quality.valid_items(items)), tables


def subject_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every learner's subjects after merging those spelt alike, with what was renamed."""
    t = read_tables(spark, data_dir, ["study_subjects", "study_sessions", "academic_items"])
    return merge_subject_tables(spark, t["study_subjects"], t["study_sessions"], t["academic_items"])[0]
