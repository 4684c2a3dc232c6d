"""Jobs of ``(spark, data_dir)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontaminate,
    html_text,
    language_id,
    mixing,
    ngram_join,
    quality_neighbours,
    quality_rules,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from .samples import held_out

SHINGLE_WORDS = 3
MAX_BITS = 3
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
             "org/fr/": "allow"}
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 1.0}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and fingerprint of every document."""
    return simhash.simhash_groups(table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontaminate.contamination(table(spark, data_dir, "documents"),
                                       table(spark, data_dir, "benchmark"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out of training."""
    docs, test = table(spark, data_dir, "documents"), held_out(3, 1)
    model = toxicity.train_toxicity_model(docs, table(spark, data_dir, "labels"), ~test)
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", test.alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    model = quality_rules.train_line_model(docs, table(spark, data_dir, "labels"))
    return quality_rules.quality_rules(docs, model)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of training."""
    docs, test = table(spark, data_dir, "documents"), held_out(4, 2)
    model = language_id.train_language_model(docs, ~test)
    return language_id.identify_languages(docs, model).select(
        "doc_id", test.alias("held_out"), "lang_pred", "score", "fits")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    path = warc.write_archives(table(spark, data_dir, "pages"))
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of training."""
    docs, test = table(spark, data_dir, "documents"), held_out(5, 0)
    model = quality_neighbours.train_quality_model(docs, table(spark, data_dir, "labels"), ~test)
    return quality_neighbours.quality_scores(docs, model).select(
        "doc_id", test.alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(table(spark, data_dir, "pages"))


def mix_levels() -> dict[str, Column]:
    """The tree of the corpus: families of sources, languages, single sources.

    A source is named after its family and a number, such as ``src7``.
    """
    return {"domain": F.regexp_extract("source", r"^[^0-9]*", 0), "language": F.col("lang"),
            "source": F.col("source")}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix: documents by epoch, with languages at their target weights."""
    return mixing.mix_sources(table(spark, data_dir, "documents"), mix_levels(),
                              {"language": LANGUAGE_WEIGHTS})


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return ngram_join.jaccard_groups(table(spark, data_dir, "documents"))
