"""Stages of the corpus pipeline on rows whose ids are missing or shared."""

import corpus_pipeline

from .test_corpus_operators import prose


def test_one_document_of_each_group_stays(spark):
    rows = [(1, prose(1), "a"), (1, prose(1), "b"), (2, prose(1), "c"), (None, prose(1), "d"),
            (3, prose(3), "e"), (3, prose(4), "f"), (None, prose(5), "g"), (None, prose(5), "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    kept = sorted((r.doc_id or 0, r.text) for r in found.collect())
    assert kept == sorted([(1, prose(1)), (3, prose(3)), (3, prose(4)), (0, prose(5))])


def test_only_documents_with_a_benchmark_item_go(spark, tmp_path):
    item = prose(9, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{prose(1)} {item}"), (1, prose(1)), (None, f"{prose(2)} {item}"), (None, prose(2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, prose(2)), (1, prose(1))]
