"""Index, archives and language models do and hold no more than they need."""

import random

import numpy as np
from pyspark.sql import functions as F

from studyloom.llm import language_id, simhash, warc


def test_upper_nodes_prune_most_pairs(monkeypatch):
    pick = np.random.default_rng(3)
    codes = pick.integers(0, 2 ** 48, 4000, dtype=np.uint64)      # one bucket: the first 16 bits are equal
    near = codes[:300] ^ (np.uint64(1) << pick.integers(0, 48, 300, dtype=np.uint64))
    codes = np.unique(np.r_[codes, near])
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    codes = codes[np.argsort(rank)]
    made = []
    children = simhash._children

    def counted(p, q, first, end):
        a, b = children(p, q, first, end)
        made.append(len(a))
        return a, b

    monkeypatch.setattr(simhash, "_children", counted)
    root = simhash.group_roots(codes, np.zeros(len(codes), int), 3)
    assert sum(made) < len(codes) ** 2 / 2 / 2
    far = np.bitwise_count(codes[:, None] ^ codes) > 3
    assert ((root[:, None] == root) | far).all() and (root != np.arange(len(root))).sum() >= 290


def test_both_ways_to_deal_fingerprints_find_the_same_pairs(spark):
    pick = random.Random(5)
    codes = [pick.getrandbits(63) for _ in range(200)]
    pairs = {frozenset((c, c ^ sum(1 << b for b in pick.sample(range(63), 3)))) for c in codes}
    rows = spark.createDataFrame([(c,) for pair in pairs for c in pair], "code long")
    for shared in (1, 2):
        found = simhash.near_links(rows, 3, shared_blocks=shared).collect()
        assert {frozenset((r.a, r.b)) for r in found} == pairs


def test_a_partition_fills_several_archives(spark, monkeypatch):
    monkeypatch.setattr(warc, "SECTION_BYTES", 3000)
    monkeypatch.setattr(warc, "SECTIONS_PER_ARCHIVE", 2)
    noise = random.Random(1)
    rows = [(i, f"http://x.org/{i}", noise.randbytes(500).hex()) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    path = warc.write_archives(pages)
    files = spark.read.format("binaryFile").load(path).select("length").collect()
    assert len(files) > 3 and max(r.length for r in files) < 2 * (64 * 1024 + 5000)    # the dictionary and its records
    found = warc.read_archives(spark, path)
    assert found.count() == 60 == found.select("page_id").distinct().count()
    assert found.agg(F.sum("payload_bytes")).first()[0] == 60_000


def test_fifty_languages_fit_in_memory(spark):
    """Fifty made-up languages, each with words of its own."""
    def words(name, n, seed):
        own = random.Random(name)
        known = ["".join(own.choices("abcdefghijklmnopqrstuvwxyz", k=own.randint(2, 9))) for _ in range(400)]
        return " ".join(random.Random(seed).choices(known, k=n))

    rows = [(i, words(i % 50, 300, i), f"l{i % 50:02}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs, F.col("doc_id") < 300)
    held = sum(x.nbytes for x in (model.codes, model.known, model.back, model.shorter))
    assert len(model.languages) == 50 and held < 250e6
    test = docs.where("doc_id >= 300")
    found = language_id.identify_languages(test, model, keep=("doc_id", "lang"))
    assert found.where("lang = lang_pred").count() == 100
