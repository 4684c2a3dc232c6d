"""Model bundles: the fitted pipeline, its training statistics and its metadata, together.

A bundle is a folder::

    pipeline/      MLlib PipelineModel (preprocessing statistics are inside it)
    numeric/       Parquet: feature, median, mean, scale
    categorical/   Parquet: feature, value, rows, is_mode
    metadata/      one JSON row: cutoff, feature lists in frame order, rows, metrics

Bundles are written once, to a new folder named so that names sort by
creation time; readers take the newest complete one.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoderModel, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from .storage import latest_version, list_dirs, stable_path, version_path


def data_key(data_dir: str) -> str:
    """A short stable name for a data folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def bundle_root(spark: SparkSession, inputs_key: str, name: str, cutoff: int,
                *settings: int) -> str:
    """Folder of the bundles trained from the inputs named by ``inputs_key`` at ``cutoff``
    with the same seed and forest ``settings``."""
    return stable_path(spark, "models", name,
                       "-".join([inputs_key, f"cutoff{int(cutoff)}", *map(str, settings)]))


def save_bundle(spark: SparkSession, root: str, model: PipelineModel, numeric: DataFrame,
                categorical: DataFrame, metadata: dict) -> str:
    path = save_model(root, model)
    complete_bundle(spark, path, numeric, categorical, metadata)
    return path


def save_model(root: str, model: PipelineModel) -> str:
    """Begin a bundle with its model; readers skip it until ``complete_bundle`` adds the rest."""
    path = version_path(root)
    model.save(f"{path}/pipeline")
    return path


def complete_bundle(spark: SparkSession, path: str, numeric: DataFrame, categorical: DataFrame,
                    metadata: dict) -> None:
    numeric.coalesce(1).write.parquet(f"{path}/numeric")
    categorical.coalesce(1).write.parquet(f"{path}/categorical")
    spark.createDataFrame([(json.dumps(metadata),)], "metadata string") \
        .coalesce(1).write.text(f"{path}/metadata")


def latest_bundle(spark: SparkSession, root: str) -> str | None:
    return latest_version(spark, root, "metadata/_SUCCESS")


def load_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/metadata").first()[0])


def forest_nodes(spark: SparkSession, path: str) -> DataFrame:
    """The nodes of the bundle's forest as they are stored."""
    return spark.read.parquet(f"{path}/pipeline/stages/*_RandomForestClassifier_*/data")


def load_preparation(spark: SparkSession, path: str) -> PipelineModel:
    """The stages before the forest, which is not loaded."""
    kinds = SQLTransformer, StringIndexerModel, OneHotEncoderModel, VectorAssembler
    return PipelineModel([kind.load(stage) for kind, stage in zip(kinds, list_dirs(spark, f"{path}/pipeline/stages"))])


def load_bundle(spark: SparkSession, path: str):
    """(model, numeric statistics, categorical statistics, metadata dict)."""
    model = PipelineModel.load(f"{path}/pipeline")
    numeric = spark.read.parquet(f"{path}/numeric")
    categorical = spark.read.parquet(f"{path}/categorical")
    return model, numeric, categorical, load_metadata(spark, path)
