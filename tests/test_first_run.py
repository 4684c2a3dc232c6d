"""Jobs on tables with badly typed values, and on a work folder without earlier results."""

import datetime as dt

from pyspark.sql import functions as F
from studyloom.plans import courses, dashboard, risk
from studyloom.sources.schemas import COURSE_TABLES, ENROLMENT_KEYS
from studyloom.sources.tables import read_table


def test_rows_with_a_badly_typed_value_are_left_out(spark, odd, tmp_path):
    for name in COURSE_TABLES:
        df = read_table(spark, odd, name)
        if name == "courses":       # one course length is too large for its column
            largest = df.agg(F.max(F.struct("code_module", "code_presentation"))).first()[0]
            wrong = (F.col("code_module") == largest[0]) & (F.col("code_presentation") == largest[1])
            df = df.withColumn("module_presentation_length", F.when(wrong, F.lit(2 ** 40)).otherwise(
                F.col("module_presentation_length").cast("long")))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {r.table_name: r.rows_bad for r in courses.read_course_tables(spark, str(tmp_path)).collect()}
    before = {r.table_name: r.rows_bad for r in courses.read_course_tables(spark, odd).collect()}
    assert counts == before | {"courses": before["courses"] + 1}
    frame = courses.risk_training_frame(spark, str(tmp_path))
    assert frame.count() == courses.risk_training_frame(spark, odd).count()
    assert frame.where(wrong & F.col("module_presentation_length").isNotNull()).count() == 0


def test_filters_reach_the_scan_of_course_tables(spark, odd):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = courses.click_windows(spark, odd)._jdf.queryExecution().toString()
    assert "LessThanOrEqual(date,60)" in plan


def test_the_first_dashboard_has_every_learners_risk(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(risk, "TREES", 8)
    monkeypatch.setattr(risk.train_and_save, "__defaults__", (60, risk.SEED, 8, 6, risk.MIN_LEAF))
    monkeypatch.setattr(risk._bundles, "__defaults__", (risk.SEED, 8, 6, risk.MIN_LEAF))
    data = f"{odd}/../odd"          # another path, so nothing is stored for it yet
    first = {r.user_id: r.risk for r in dashboard.dashboard(spark, data).collect()}
    fields = ["status", *ENROLMENT_KEYS, "risk_score", "risk_label", "probability", "drivers"]
    later = {r.user_id: tuple(r[f] for f in fields) for r in risk.dashboard_risk(spark, data).collect()}
    assert {u: tuple(r[f] for f in fields) for u, r in first.items()} == {u: later[u] for u in first}
    assert any(r.status == "ready" for r in first.values())
