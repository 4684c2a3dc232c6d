import datetime

import pytest
from pyspark.sql import functions as F

from studyloom.plans import check_sql, records

from .compare import assert_same

JOBS = {
    "clean_sessions": records.clean_sessions,
    "clean_items": records.clean_items,
    "clean_subjects": records.clean_subjects,
    "clean_chapter_progress": records.clean_chapter_progress,
    "audit_constraints": records.audit_constraints,
    "scan_sessions": records.scan_sessions,
    "scan_items": records.scan_items,
    "scan_subjects": records.scan_subjects,
    "scan_chapter_progress": records.scan_chapter_progress,
    "scope_to_users": records.scope_to_users,
    "upsert_subjects": records.upsert_subjects,
    "upsert_chapter_progress": records.upsert_chapter_progress,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_check_sql(spark, request, name, where):
    data = request.getfixturevalue(where)
    assert_same(JOBS[name](spark, data), data, check_sql(name))


def test_snapshot_counts_cover_every_row(spark, odd):
    import duckdb, os
    rows = records.study_records_snapshot(spark, odd).collect()
    per_table = {}
    for r in rows:
        per_table[r.table_name] = per_table.get(r.table_name, 0) + r.rows
    con = duckdb.connect()
    n = con.execute(f"SELECT count(DISTINCT id) FROM '{os.path.join(odd, 'study_sessions.parquet')}'").fetchone()[0]
    assert per_table["study_sessions"] == n
    assert {r.outcome for r in rows if r.table_name == "academic_items"} >= {"valid"}


def test_refreshed_totals_equal_those_of_the_changed_table(spark):
    day = lambda n: datetime.date(2024, 1, n)
    rows = [(1, 7, "Art", 20, day(1)), (2, 7, "Art", 30, day(1)), (3, 7, "Law", 0, day(1)),
            (4, 8, "Art", 15, day(2)), (4, 8, "Art", 15, day(2)), (5, 8, "Law", 10, day(2)),
            (6, None, "Art", 10, day(2))]
    sessions = spark.createDataFrame(
        rows, "id long, user_id long, subject string, duration_minutes int, session_date date"
    ).withColumn("created_at", F.lit(datetime.datetime(2024, 1, 3)))
    edits = spark.createDataFrame(
        [(7, 2, None, None, day(2), 1), (7, 3, None, 5, None, 1), (8, 4, None, 30, None, 1)],
        "user_id long, id long, subject string, duration_minutes int, session_date date, change_seq int")
    deleted = spark.createDataFrame([(8, 5), (7, 5)], "user_id long, id long")
    found = records.refresh_activity(spark, sessions, edits, deleted)
    assert {tuple(r) for r in found.collect()} == {
        (7, "Art", day(1), 50, 2, 20, 1), (7, "Art", day(2), 0, 0, 30, 1), (7, "Law", day(1), 0, 0, 5, 1),
        (8, "Art", day(2), 15, 1, 30, 1), (8, "Law", day(2), 10, 1, 0, 0)}
