"""Risk jobs: split, statistics, training with evaluation, bundles, scoring, profiles."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_CUTOFF
from ..operators import attribution, drift
from ..operators import profiles as prof
from ..operators import risk
from ..operators.activity import learners
from ..operators.features import CATEGORICAL_FEATURES, numeric_features
from ..operators.forest import forest_probability, read_forest
from ..sources.bundles import (
    bundle_root,
    complete_bundle,
    data_key,
    forest_nodes,
    latest_bundle,
    load_bundle,
    load_metadata,
    load_preparation,
    save_bundle,
    save_model,
)
from ..sources.schemas import COURSE_TABLES, ENROLMENT_KEYS
from ..sources.tables import fingerprint, read_table
from ..sources.storage import (
    latest_version,
    new_path,
    stable_path,
    version_path,
    write_snapshot,
)
from .courses import feature_table, store_feature_tables

MODEL_NAME = "academic_risk"
SEED, TREES, DEPTH, MIN_LEAF = 42, 320, 14, 8


def _bundles(spark: SparkSession, data_dir: str, cutoff: int, seed: int = SEED, trees: int = TREES,
             depth: int = DEPTH, min_leaf: int = MIN_LEAF) -> str:
    """Where models are kept: apart by inputs, cutoff, seed and forest settings."""
    return bundle_root(spark, _inputs_key(spark, data_dir), MODEL_NAME, cutoff, seed, trees, depth,
                       min_leaf)


def _inputs_key(spark: SparkSession, data_dir: str) -> str:
    """Models are kept per set of input files, so changed inputs never reuse a model."""
    return fingerprint(spark, data_dir, COURSE_TABLES)


def predict_probability(spark: SparkSession, path: str, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of ``at_risk = 1`` by the model stored at ``path`` for each row, with the ``keep`` columns."""
    return forest_probability(load_preparation(spark, path), read_forest(forest_nodes(spark, path)), rows, keep)


def group_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    frame = feature_table(spark, data_dir)
    return risk.group_split(frame, seed).select(*ENROLMENT_KEYS, "split")


def prepare_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = feature_table(spark, data_dir)
    return risk.numeric_statistics(frame, numeric_features(frame))


def prepare_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = feature_table(spark, data_dir)
    return risk.categorical_statistics(frame, CATEGORICAL_FEATURES)


def _evaluate(frame: DataFrame, split: DataFrame, scored_test: DataFrame) -> dict:
    counts = split.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("split") == "train").alias("train_rows"),
                       F.count_if(F.col("split") == "test").alias("test_rows"),
                       F.avg(F.col("at_risk").cast("double")).alias("positive_rate")).first()
    cls = risk.classification_metrics(scored_test).first()
    rank = risk.ranking_metrics(scored_test).first()
    return {
        "rows": counts["rows"], "train_rows": counts["train_rows"],
        "test_rows": counts["test_rows"], "positive_rate": counts["positive_rate"],
        "roc_auc": rank["roc_auc"], "average_precision": rank["average_precision"],
        "accuracy": cls["accuracy"], "precision": cls["precision"], "recall": cls["recall"],
        "f1": cls["f1"], "tn": cls["tn"], "fp": cls["fp"], "fn": cls["fn"], "tp": cls["tp"],
    }


def train_and_save(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF,
                   seed: int = SEED, trees: int = TREES, depth: int = DEPTH, min_leaf: int = MIN_LEAF):
    """Build the features, hold out students, fit, evaluate and save a bundle.

    Returns the bundle's path and its metadata (cutoff, feature lists, metrics).
    """
    frame = feature_table(spark, data_dir, cutoff)
    split = risk.group_split(frame, seed)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    numeric = numeric_features(frame)
    model, num_stats, cat_stats = risk.fit_risk_model(train, numeric, CATEGORICAL_FEATURES,
                                                      trees, depth, min_leaf, seed)
    path = save_model(_bundles(spark, data_dir, cutoff, seed, trees, depth, min_leaf), model)
    # Score the held-out rows once: the metrics read the scores several times.
    scored = write_snapshot(predict_probability(spark, path, test, [*ENROLMENT_KEYS, "at_risk"]),
                            new_path(spark, "scores", "held_out"))
    metrics = _evaluate(frame, split, scored)
    metadata = {"cutoff": int(cutoff), "seed": seed, "numeric_features": numeric,
                "categorical_features": list(CATEGORICAL_FEATURES), "trees": trees,
                "depth": depth, "min_leaf": min_leaf, **metrics}
    complete_bundle(spark, path, num_stats, cat_stats, metadata)
    return path, metadata


def current_bundle(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF,
                   seed: int = SEED) -> str:
    """The newest saved bundle for these tables and cutoff, training one if there is none."""
    path = latest_bundle(spark, _bundles(spark, data_dir, cutoff, seed))
    return path or train_and_save(spark, data_dir, cutoff, seed)[0]


METRIC_COLUMNS = ["rows", "train_rows", "test_rows", "positive_rate", "roc_auc",
                  "average_precision", "accuracy", "precision", "recall", "f1",
                  "tn", "fp", "fn", "tp"]
METRIC_SCHEMA = ("rows long, train_rows long, test_rows long, positive_rate double, roc_auc double, "
                 "average_precision double, accuracy double, precision double, recall double, "
                 "f1 double, tn long, fp long, fn long, tp long")


def risk_model_training(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF,
                        seed: int = 42) -> DataFrame:
    """Train, evaluate on held-out students, save the bundle; one row of hold-out results."""
    meta = train_and_save(spark, data_dir, cutoff, seed)[1]
    return spark.createDataFrame([tuple(meta[c] for c in METRIC_COLUMNS)], METRIC_SCHEMA)


def risk_backtest(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF, seed: int = SEED,
                  trees: int = TREES) -> DataFrame:
    """How well the model foresees each term when trained on the terms before it.

    Students of the tested term are left out of its training. The metrics are
    null where the earlier terms lack one of the two classes.
    """
    frame = feature_table(spark, data_dir, cutoff)
    numeric = numeric_features(frame)
    term = F.col("code_presentation")
    terms = sorted((r[0] for r in frame.select(term).distinct().collect()), key=str.encode)
    rows = []
    for name in terms[1:]:
        test = frame.where(term == name)
        train = (frame.where(term < name)
                 .join(test.select("id_student").distinct(), "id_student", "left_anti"))
        sides = [side.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("at_risk") == 1).alias("positives"))
                 .first() for side in (train, test)]
        found = dict.fromkeys(METRIC_COLUMNS)
        if 0 < sides[0]["positives"] < sides[0]["rows"]:
            model = risk.fit_risk_model(train, numeric, CATEGORICAL_FEATURES, trees, DEPTH, MIN_LEAF, seed)[0]
            path = save_model(stable_path(spark, "models", "risk_backtest"), model)
            scored = write_snapshot(predict_probability(spark, path, test, [*ENROLMENT_KEYS, "at_risk"]),
                                    new_path(spark, "scores", "backtest"))
            found |= (risk.classification_metrics(scored).first().asDict()
                      | risk.ranking_metrics(scored).first().asDict())
        found |= {"train_rows": sides[0]["rows"], "test_rows": sides[1]["rows"],
                  "positive_rate": sides[1]["positives"] / sides[1]["rows"]}
        rows.append((name, *[found[c] for c in METRIC_COLUMNS[1:]]))
    return spark.createDataFrame(rows, "code_presentation string, " + METRIC_SCHEMA.partition(", ")[2])


def train_risk_model(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF,
                     seed: int = 42) -> DataFrame:
    """Held-out probabilities of the saved model (trained on the other students)."""
    path = current_bundle(spark, data_dir, cutoff, seed)
    frame = feature_table(spark, data_dir, cutoff)
    test = (risk.group_split(frame, load_metadata(spark, path).get("seed", seed))
            .where(F.col("split") == "test"))
    return predict_probability(spark, path, test, [*ENROLMENT_KEYS, "at_risk"])


def risk_scoring(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Score every enrolment with the saved model, band it and write the scores."""
    path = current_bundle(spark, data_dir, cutoff)
    p = predict_probability(spark, path, feature_table(spark, data_dir, cutoff), ENROLMENT_KEYS)
    score, label = risk.risk_band(F.col("probability"))
    scored = p.select(*ENROLMENT_KEYS, F.col("probability").alias("risk_probability"),
                      score.alias("risk_score"), label.alias("risk_label"))
    return write_snapshot(scored, new_path(spark, "scores", MODEL_NAME))


def risk_contributions(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """How much each feature raised or lowered the probability that the saved model gives an enrolment."""
    path = current_bundle(spark, data_dir, cutoff)
    meta = load_metadata(spark, path)
    return attribution.risk_contributions(load_preparation(spark, path), forest_nodes(spark, path),
                                          feature_table(spark, data_dir, cutoff), ENROLMENT_KEYS,
                                          meta["numeric_features"], meta["categorical_features"])


def feature_drift(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """How far each feature of each term has moved from the terms that a model could have learned from."""
    frame = feature_table(spark, data_dir, cutoff)
    return drift.feature_drift(frame, numeric_features(frame), CATEGORICAL_FEATURES)


def calibrated_risk(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF, seed: int = SEED,
                    trees: int = TREES) -> DataFrame:
    """Risk probabilities that match what happened: of enrolments given 30%, about 30% fail or withdraw.

    Students outside the test side are split again: the forest learns from three
    quarters of them, and its correction from how the others fared. Both are
    saved as one model.
    """
    frame = feature_table(spark, data_dir, cutoff)
    held = risk.group_split(frame, seed).withColumnRenamed("split", "held")
    side = F.when(F.col("held") == "test", "test").when(F.col("split") == "test", "calibrate").otherwise("train")
    sided = risk.group_split(held, seed + 1, 0.25).withColumn("side", side)
    numeric = numeric_features(frame)
    model, num_stats, cat_stats = risk.fit_risk_model(sided.where("side = 'train'"), numeric, CATEGORICAL_FEATURES,
                                                      trees, DEPTH, MIN_LEAF, seed)
    forest = save_model(stable_path(spark, "models", "uncorrected_risk"), model)
    raw = write_snapshot(predict_probability(spark, forest, sided, [*ENROLMENT_KEYS, "side", "at_risk"]),
                         new_path(spark, "scores", "uncorrected_risk"))
    correction = risk.fit_correction(raw.where("side = 'calibrate'"))
    whole = PipelineModel([*model.stages, correction])
    root = bundle_root(spark, _inputs_key(spark, data_dir), "calibrated_risk", cutoff, seed, trees)
    save_bundle(spark, root, whole, num_stats, cat_stats,
                {"cutoff": int(cutoff), "seed": seed, "numeric_features": numeric,
                 "categorical_features": list(CATEGORICAL_FEATURES), "trees": trees})
    score, label = risk.risk_band(F.col("corrected"))
    both = array_to_vector(F.array(1 - F.col("probability"), "probability"))
    raw = raw.withColumn("raw_probability", F.col("probability")).withColumn("probability", both)
    scored = correction.transform(raw).select(
        *ENROLMENT_KEYS, "side", "at_risk", "raw_probability",
        F.col("corrected").alias("probability"), score.alias("risk_score"), label.alias("risk_label"))
    return write_snapshot(scored, new_path(spark, "scores", "calibrated_risk"))


def model_bundle(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Reload the saved bundle, save it again, reload that copy, and check every score agrees."""
    src = current_bundle(spark, data_dir, cutoff)
    model, num_stats, cat_stats, meta = load_bundle(spark, src)
    copy = save_bundle(spark, _bundles(spark, data_dir, cutoff), model,
                       num_stats, cat_stats, meta)
    frame = feature_table(spark, data_dir, cutoff)
    a = predict_probability(spark, src, frame, ENROLMENT_KEYS).withColumnRenamed("probability", "a")
    b = predict_probability(spark, copy, frame, ENROLMENT_KEYS).withColumnRenamed("probability", "b")
    diff = a.join(b, ENROLMENT_KEYS, "full").agg(
        F.count_if(~F.col("a").eqNullSafe(F.col("b"))).alias("bad")).first()["bad"]
    if diff:
        raise AssertionError(f"reloaded model differs on {diff} rows")
    schema = ("cutoff int, numeric_features array<string>, categorical_features array<string>, "
              "rows long, roc_auc double")
    return spark.createDataFrame([(meta["cutoff"], meta["numeric_features"],
                                   meta["categorical_features"], meta["rows"], meta["roc_auc"])],
                                 schema)


# ---------------------------------------------------------------------------
# Stored profiles

PROFILE_TABLE = "academic_risk_profiles"


def built_profiles(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    return prof.clean_risk_profiles(prof.build_profiles(feature_table(spark, data_dir, cutoff)))


def clean_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return built_profiles(spark, data_dir).select(*ENROLMENT_KEYS, "has_unregistered_by_cutoff",
                                                  "reject_reason")


def risk_profile_refresh(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Validate profiles, upsert valid ones into a new profile table snapshot, quarantine the rest."""
    checked = write_snapshot(built_profiles(spark, data_dir, cutoff),
                             new_path(spark, "staging", PROFILE_TABLE))
    valid = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = checked.where(F.col("reject_reason").isNotNull())
    table_root = _profile_root(spark, data_dir)
    current_path = latest_version(spark, table_root)
    current = spark.read.parquet(current_path) if current_path else None
    write_snapshot(prof.upsert_profiles(current, valid, cutoff), version_path(table_root))
    rejected.write.parquet(new_path(spark, "quarantine", PROFILE_TABLE))
    return checked.select(*ENROLMENT_KEYS, F.col("reject_reason").isNull().alias("valid"),
                          "reject_reason")


def upsert_risk_profiles(spark: SparkSession, data_dir: str, cutoffs=(30, 60)) -> DataFrame:
    """Profile table after refreshing at each cutoff in turn (valid profiles only)."""
    store_feature_tables(spark, data_dir, cutoffs)
    table = None
    for cutoff in cutoffs:
        checked = write_snapshot(built_profiles(spark, data_dir, cutoff),
                                 new_path(spark, "staging", PROFILE_TABLE))
        batch = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
        table = prof.upsert_profiles(table, batch, cutoff)
    return write_snapshot(table, new_path(spark, "tables", PROFILE_TABLE + "_history"))


def risk_profile_history(spark: SparkSession, data_dir: str, cutoffs=(30, 60, 90, 120)) -> DataFrame:
    """Refresh the profiles at each cutoff in turn; how often each stored profile changed.

    The table is written after every refresh, and rejected profiles are put
    aside with their reason and cutoff. A rejected profile leaves the stored
    one as it was.
    """
    store_feature_tables(spark, data_dir, cutoffs)
    root, run, table = new_path(spark, "tables", PROFILE_TABLE + "_history"), new_path(spark, "staging"), None
    for cutoff in cutoffs:
        checked = write_snapshot(built_profiles(spark, data_dir, cutoff), f"{run}/cutoff={int(cutoff)}")
        valid = checked.where(F.col("reject_reason").isNull())
        table = write_snapshot(prof.upsert_with_history(table, valid, cutoff), version_path(root))
        (checked.where(F.col("reject_reason").isNotNull()).withColumn("cutoff", F.lit(int(cutoff)))
         .write.parquet(new_path(spark, "quarantine", PROFILE_TABLE)))
    return table


def all_profiles(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Every profile, valid or not, written once and read back, so later steps start
    from a short plan instead of re-deriving every feature."""
    built = built_profiles(spark, data_dir, cutoff).drop("reject_reason")
    return write_snapshot(built, new_path(spark, "staging", PROFILE_TABLE))


def _profile_feature_order(frame_numeric: list[str]) -> list[str]:
    tail = ["registration_days_before_start", "has_unregistered_by_cutoff"]
    return [c for c in frame_numeric if c not in tail] + tail


def profile_features(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    frame = feature_table(spark, data_dir, cutoff)
    order = _profile_feature_order(numeric_features(frame))
    return prof.profile_features(all_profiles(spark, data_dir, cutoff), order)


def _score_profiles(spark: SparkSession, data_dir: str, profiles: DataFrame,
                    cutoff: int) -> DataFrame:
    path = current_bundle(spark, data_dir, cutoff)
    numeric = load_metadata(spark, path)["numeric_features"]
    rows = prof.profile_features(profiles, _profile_feature_order(numeric))
    p = predict_probability(spark, path, rows, ENROLMENT_KEYS)
    score, label = risk.risk_band(F.col("probability"))
    return p.select(*ENROLMENT_KEYS, "probability", score.alias("risk_score"),
                    label.alias("risk_label"))


def score_risk(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    return _score_profiles(spark, data_dir, all_profiles(spark, data_dir, cutoff), cutoff)


def risk_report(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF,
                model: str | None = MODEL_NAME) -> DataFrame:
    """Status, probability and drivers of every profile; without a model only the drivers."""
    profiles = all_profiles(spark, data_dir, cutoff)
    if model is None:
        return prof.risk_report(profiles, model_available=False)
    scored = _score_profiles(spark, data_dir, profiles, cutoff)
    return prof.risk_report(scored.join(profiles, ENROLMENT_KEYS), model_available=True)


def _profile_root(spark: SparkSession, data_dir: str) -> str:
    return stable_path(spark, "tables", PROFILE_TABLE, data_key(data_dir))


def learner_risk(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF,
                 model: str | None = MODEL_NAME) -> DataFrame:
    """The risk part of every learner, from the profile table and model as they are stored.

    Nothing is built here: without a table every learner has ``missing_profile``,
    and without a saved model those with a profile have ``missing_model``.
    """
    links = read_table(spark, data_dir, "learner_enrolments")
    linked = links.where("user_id is not null").select(*ENROLMENT_KEYS).distinct()
    owners = [read_table(spark, data_dir, t) for t in
              ("study_sessions", "academic_items", "study_subjects")]
    table = latest_version(spark, _profile_root(spark, data_dir))
    report = None
    if table is None:
        stored = links.limit(0).select(*ENROLMENT_KEYS)
    else:
        stored = (spark.read.parquet(table).where(F.col("batch_cutoff") == cutoff)
                  .join(linked, ENROLMENT_KEYS, "left_semi"))
        if model is not None and latest_bundle(spark, _bundles(spark, data_dir, cutoff)):
            scored = write_snapshot(_score_profiles(spark, data_dir, stored, cutoff),
                                    new_path(spark, "scores", "linked"))
            report = (prof.risk_report(scored.drop("risk_score").join(stored, ENROLMENT_KEYS))
                      .join(scored.select(*ENROLMENT_KEYS, "risk_score"), ENROLMENT_KEYS))
    return prof.learner_risk(learners(links, *owners), links, stored.select(*ENROLMENT_KEYS), report)


def prepare_learner_risk(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> None:
    """Store the profile table and the model that ``learner_risk`` reads, where there are none yet."""
    if latest_version(spark, _profile_root(spark, data_dir)) is None:
        risk_profile_refresh(spark, data_dir, cutoff)
    current_bundle(spark, data_dir, cutoff)


def dashboard_risk(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF,
                   model: str | None = MODEL_NAME) -> DataFrame:
    """The risk part of every learner's dashboard, after a refresh of the profile table."""
    risk_profile_refresh(spark, data_dir, cutoff)
    if model is not None:
        current_bundle(spark, data_dir, cutoff)
    return learner_risk(spark, data_dir, cutoff, model)
