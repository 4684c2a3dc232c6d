import pytest
from pyspark.sql import functions as F

from studyloom.operators import features
from studyloom.plans import courses
from studyloom.sources.schemas import COURSE_TABLES

JOBS = {
    "enrolment_labels": courses.enrolment_labels,
    "submission_facts": courses.submission_facts,
    "assessment_features": courses.assessment_features,
    "assessment_completion": courses.assessment_completion,
    "click_facts": courses.click_facts,
    "click_windows": courses.click_windows,
    "daily_engagement": courses.daily_engagement,
    "activity_pivot": courses.activity_pivot,
    "risk_training_frame": courses.risk_training_frame,
}


def test_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        courses.read_course_tables(spark, str(tmp_path))


def test_read_course_tables_counts(spark, odd):
    import duckdb, os
    rows = {r["table_name"]: r for r in courses.read_course_tables(spark, odd).collect()}
    assert len(rows) == 7
    con = duckdb.connect()
    for name, r in rows.items():
        path = os.path.join(odd, f"{name}.parquet")
        n, d = con.execute(
            f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}')) FROM '{path}'"
        ).fetchone()
        assert r["rows_read"] == n and r["distinct_rows"] == d
        assert r["rows_bad"] >= 0


def test_approx_medians_within_rank_error(spark, sf001):
    import numpy as np
    frame = courses.build_training_frame(spark, sf001).toPandas()
    for r in courses.approx_feature_medians(spark, sf001).collect():
        vals = np.sort(frame[r["feature"]].dropna().astype(float).values)
        assert r["n"] == len(vals)
        lo = np.searchsorted(vals, r["median_approx"], "left")
        hi = np.searchsorted(vals, r["median_approx"], "right")
        assert hi > lo, r
        target = len(vals) / 2
        assert lo - 0.001 * len(vals) - 1 <= target <= hi + 0.001 * len(vals) + 1, r


def test_score_statistics_ignore_input_order(spark, sf001):
    facts = courses.submission_facts(spark, sf001)
    one = features.assessment_features(facts)
    other = features.assessment_features(facts.orderBy(F.rand(3)).repartition(7))
    assert {tuple(r) for r in one.collect()} == {tuple(r) for r in other.collect()}
    assert one.where("assessment_weighted_score_mean > assessment_score_max").count() == 0


def test_values_of_a_wrong_type_are_counted(spark, odd, tmp_path):
    for name in COURSE_TABLES:
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        if name == "courses":      # lengths stored as longs, one of them too large for an int
            big = F.when(F.monotonically_increasing_id() == 0, F.lit(2 ** 40))
            table = table.coalesce(1).withColumn("module_presentation_length", F.coalesce(
                big, F.col("module_presentation_length").cast("long")))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = {r.table_name: r.rows_bad for r in courses.read_course_tables(spark, str(tmp_path)).collect()}
    assert rows["courses"] == 1
