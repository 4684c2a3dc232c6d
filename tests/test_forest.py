"""Scores of a stored forest held as arrays against those of the model itself."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from studyloom.plans import courses
from studyloom.plans import risk as risk_jobs
from studyloom.sources.schemas import ENROLMENT_KEYS


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return risk_jobs.train_and_save(spark, sf001, trees=30, depth=9)[0]


def test_scores_equal_those_of_the_model(spark, sf001, stored):
    frame = courses.feature_table(spark, sf001)
    # values that training never saw, and missing ones
    rows = frame.unionByName(frame.withColumns({"region": F.lit("elsewhere"), "studied_credits": F.lit(None).cast("int")}))
    rows = rows.withColumn("row", F.hash(*rows.columns))
    plain = PipelineModel.load(f"{stored}/pipeline").transform(rows).select("row", vector_to_array("probability")[1])
    found = risk_jobs.predict_probability(spark, stored, rows, ["row"])
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect()))
    assert found.distinct().count() > 100


def test_scoring_never_loads_the_forest_as_objects(spark, sf001, stored, monkeypatch):
    """Every task that scores with the loaded model would hold all its nodes as objects."""
    monkeypatch.setattr(risk_jobs, "current_bundle", lambda *a: stored)
    monkeypatch.setattr(PipelineModel, "load", lambda *a: pytest.fail("loaded the whole model"))
    enrolments = courses.feature_table(spark, sf001).select(*ENROLMENT_KEYS).count()
    for job in (risk_jobs.score_risk, risk_jobs.risk_report, risk_jobs.risk_scoring):
        assert job(spark, sf001).count() == enrolments


def test_a_model_without_its_metadata_is_not_read(spark, tmp_path, stored):
    model = PipelineModel.load(f"{stored}/pipeline")
    path = risk_jobs.save_model(str(tmp_path), model)
    assert risk_jobs.latest_bundle(spark, str(tmp_path)) is None
    empty = spark.range(0)
    risk_jobs.complete_bundle(spark, path, empty, empty, {})
    assert risk_jobs.latest_bundle(spark, str(tmp_path)).endswith(path.rpartition("/")[2])
