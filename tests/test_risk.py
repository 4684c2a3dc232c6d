"""Risk model laws: hold-out by student, quality, banding, reload, metrics from counts."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from studyloom.operators import  risk
from studyloom.plans import courses
from studyloom.plans import risk as risk_jobs


def test_group_split_keeps_students_together(spark, sf001):
    split = risk_jobs.group_split(spark, sf001)
    per_student = split.groupBy("id_student").agg(F.countDistinct("split").alias("n"))
    assert per_student.where("n > 1").count() == 0
    again = risk_jobs.group_split(spark, sf001).repartition(3)
    assert split.exceptAll(again).count() == 0


def test_group_split_share_near_a_fifth(spark):
    rows = [("M", "2014J", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "code_module string, code_presentation string, id_student long")
    share = risk.group_split(df, 42).agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.02


def test_training_quality_and_reload(spark, sf001):
    metrics = risk_jobs.risk_model_training(spark, sf001).first()
    assert metrics["roc_auc"] >= 0.75
    assert metrics["train_rows"] + metrics["test_rows"] == metrics["rows"]
    assert metrics["tn"] + metrics["fp"] + metrics["fn"] + metrics["tp"] == metrics["test_rows"]
    meta = risk_jobs.model_bundle(spark, sf001).first()
    assert meta["cutoff"] == 60 and len(meta["numeric_features"]) == 40
    assert meta["categorical_features"][0] == "code_module"


def test_scores_follow_bands(spark, sf001):
    scored = risk_jobs.risk_scoring(spark, sf001)
    bad = scored.where(
        ~(((F.col("risk_score") >= 70) & (F.col("risk_label") == "high"))
          | ((F.col("risk_score") >= 40) & (F.col("risk_score") < 70) & (F.col("risk_label") == "medium"))
          | ((F.col("risk_score") < 40) & (F.col("risk_label") == "low"))))
    assert bad.count() == 0
    frame = courses.feature_table(spark, sf001)
    auc = risk.ranking_metrics(scored.join(frame, ["code_module", "code_presentation", "id_student"])
                               .withColumnRenamed("risk_probability", "probability")).first()
    assert auc["roc_auc"] >= 0.75


def test_class_report_from_published_counts(spark):
    counts = spark.createDataFrame([(2733, 340, 855, 2543)], "tn long, fp long, fn long, tp long")
    rows = {r.label: r for r in risk.class_report(counts).collect()}
    assert rows["1"].precision == pytest.approx(0.8821, abs=1e-4)
    assert rows["1"].recall == pytest.approx(0.7484, abs=1e-4)
    assert rows["1"].f1 == pytest.approx(0.8097, abs=1e-4)
    assert rows["0"].precision == pytest.approx(0.7617, abs=1e-4)
    assert rows["0"].recall == pytest.approx(0.8894, abs=1e-4)
    assert rows["macro avg"].f1 == pytest.approx(0.8152, abs=1e-4)
    assert rows["weighted avg"].f1 == pytest.approx(0.8149, abs=1e-4)


def test_upserted_profiles_keep_latest_batch(spark, sf001):
    table = risk_jobs.upsert_risk_profiles(spark, sf001)
    keys = ["code_module", "code_presentation", "id_student"]
    assert table.groupBy(*keys).count().where("count > 1").count() == 0
    assert {r.batch_cutoff for r in table.select("batch_cutoff").distinct().collect()} <= {30, 60}


def test_node_statistics_leave_room_for_other_tasks(spark):
    """An executor with four cores holds them four times while the forest is trained."""
    numeric = spark.createDataFrame([("x", 0.0, 0.0, 1.0)], "feature string, median double, mean double, scale double")
    modes = spark.createDataFrame([("c", "a", 1, True)], "feature string, value string, rows long, is_mode boolean")
    forest = risk.risk_pipeline(numeric, modes, ["x"], ["c"]).getStages()[-1]
    assert forest.getMaxMemoryInMB() <= 256
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getMinInstancesPerNode()) == (320, 14, 8)


def test_forest_grown_in_parts_is_one_forest(spark, tmp_path, monkeypatch):
    """Its parts hold different trees, and it scores alike after it was saved."""
    rows = spark.range(600).select((F.col("id") % 3 == 0).cast("int").alias("at_risk"), F.lit(1.0).alias("_weight"),
                                   array_to_vector(F.array(F.col("id") % 3 + F.rand(1), F.rand(2), F.rand(3))).alias("features"))
    forest = RandomForestClassifier(labelCol="at_risk", weightCol="_weight", numTrees=7, maxDepth=4, seed=5)
    monkeypatch.setattr(risk, "PART_TREES", 3)
    monkeypatch.setattr(risk, "ROW_TREES", 1000)
    fitted = []
    fit = RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, *a: fitted.append(fit(self, *a)) or fitted[-1])
    whole = risk.fit_forest(forest, rows)
    assert [part.getNumTrees for part in fitted] == [3, 3, 1] and whole.getNumTrees == 7
    assert len({tree.toDebugString.partition("\n")[2] for tree in whole.trees}) > 3
    PipelineModel([whole]).save(f"{tmp_path}/forest")
    again = PipelineModel.load(f"{tmp_path}/forest")
    p = lambda model: [r[0][1] for r in model.transform(rows).select("probability").collect()]
    mean = [sum(n * x for n, x in zip((3, 3, 1), each)) / 7 for each in zip(*map(p, fitted))]
    assert p(whole) == pytest.approx(mean) and p(again) == p(whole)


def test_held_out_scores_are_read_back_without_the_model(spark, odd, monkeypatch):
    seen = []
    evaluate = risk_jobs._evaluate
    monkeypatch.setattr(risk_jobs, "_evaluate", lambda *a: seen.append(a[2]) or evaluate(*a))
    meta = risk_jobs.train_and_save(spark, odd, trees=5, depth=3)[1]
    assert "UDF" not in seen[0]._jdf.queryExecution().logical().toString()
    assert seen[0].count() == meta["test_rows"] > 0
