"""From raw documents to a training mix: filter, de-duplicate, decontaminate and mix.

Each stage takes ``(spark, docs, data_dir)`` and returns the rows it keeps. The
stages learn from the labelled documents in ``data_dir``, since those kept so
far no longer hold poor examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm import (
    decontaminate,
    mixing,
    quality_neighbours,
    quality_rules,
    simhash,
)
from studyloom.llm.queries import LANGUAGE_WEIGHTS, MAX_BITS, SHINGLE_WORDS, mix_levels, table
from studyloom.sources.storage import new_path, write_snapshot


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so that added columns never clash with the row's."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules; null and empty texts go."""
    model = quality_rules.train_line_model(table(spark, data_dir, "documents"),
                                           table(spark, data_dir, "labels"))
    judged = quality_rules.quality_rules(_whole_rows(docs), model, keep=("row",))
    return judged.where("kept").select("row.*")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled as good."""
    model = quality_neighbours.train_quality_model(table(spark, data_dir, "documents"),
                                                   table(spark, data_dir, "labels"))
    judged = quality_neighbours.quality_scores(_whole_rows(docs), model, keep=("row",))
    return judged.where("predicted = 1").select("row.*")


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each whole row with a number of its own, since ids may be missing or shared.

    The rows are stored, so that they have the same numbers each time they are read.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row"))
    return write_snapshot(rows, new_path(spark, "numbered"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group: the one with the smallest id, if any has one."""
    rows = _numbered(spark, docs)
    groups = simhash.simhash_groups(rows.select("number", "row.text"), SHINGLE_WORDS, MAX_BITS,
                                    id_column="number")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
    kept = (groups.select(F.col("doc_id").alias("number"), "component_id")
            .join(rows.select("number", "row.doc_id"), "number")
            .groupBy("component_id").agg(first.alias("first")).select("first.number"))
    return rows.join(kept, "number", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    judged = decontaminate.contamination(_whole_rows(docs), table(spark, data_dir, "benchmark"), keep=("row",))
    return judged.where("not contaminated").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Select documents for each epoch so that languages reach their target weights."""
    return mixing.mix_sources(docs, mix_levels(), {"language": LANGUAGE_WEIGHTS})


STAGES = [
    ("quality rules", drop_rule_breakers),
    ("quality classifier", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each is stored before the next."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, data_dir), new_path(spark, "corpus"))
    return docs
