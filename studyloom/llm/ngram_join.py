"""Documents linked by the Jaccard similarity of their sets of word n-grams.

The overlaps of all documents are the product of the document by n-gram matrix
with its transpose. That product is sparse, and the sizes of two sets bound how
little they may share, so most of it is never computed:

* Only the n-grams of a set with the smallest hashes are compared at first, just
  so many that two similar sets have some of them in common. Ordered from rare
  to common, even the first few of these must hold a common one. Documents that
  have none with any other are done.
* Pairs that share such an n-gram with few others are multiplied one by one.
* Where many documents share one, as near copies do, they form a family. Its rows
  are cut into pieces, and each pair of pieces is one block of the product.

So every pair that is similar enough ends up linked, directly or through others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..sources.storage import new_path, work_dir, write_snapshot
from .batches import map_texts
from .components import connected_components

BASE = np.uint64(0x9E3779B97F4A7C15)
FEW = 32            # documents that share an n-gram and are compared pair by pair
PIECE = 256         # rows of a piece; a block has those of two
COLUMNS = 8192      # columns multiplied at a time
WORDS_KNOWN = 500_000


class WordHashes(dict):
    """Hashes of words, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KNOWN:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


def ngram_set(text: str | None, size: int, known: dict[bytes, int]) -> np.ndarray:
    """The distinct n-grams of a text as sorted 48-bit hashes.

    ASCII letters count as lower-case. A text of fewer words is one n-gram as a
    whole; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    runs = np.zeros(max(len(codes) - size + 1, 1), np.uint64)
    for i in range(min(size, len(codes))):
        runs = (runs + codes[i:i + len(runs)]) * BASE
    return np.unique((runs ^ runs >> np.uint64(32)) >> np.uint64(16)).view(np.int64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets has in common: the rows' product with its transpose."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    value = np.concatenate(sets)
    order = np.argsort(value, kind="stable")
    row, value = row[order], value[order]
    first = np.r_[True, value[1:] != value[:-1]]
    column, sizes = np.cumsum(first) - 1, np.diff(np.r_[np.flatnonzero(first), len(value)])
    shared = sizes > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    total = np.diag([float(len(s)) for s in sets])
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += np.triu(part @ part.T, 1) + np.tril(part @ part.T, -1)
    return total


def block_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of the block that it is linked to, directly or through others."""
    size = np.array([len(s) for s in sets], float)
    both = overlaps(sets)
    near = 100 * both >= percent * (size[:, None] + size - both)
    root = np.arange(len(sets))
    while True:
        new = np.where(near, root, len(sets)).min(axis=1)
        if (new == root).all():
            return root
        root = new


def _candidates(rows: DataFrame, percent: int) -> DataFrame:
    """Return ``number, n, gram``: the n-grams by which each set meets those similar to it.

    Of two similar sets of ``n`` and ``m`` n-grams, either shares ``percent`` of its own. So
    of the ``n - least + more`` smallest hashes of both, ``more`` or more are the same ones,
    and this holds again for the same number less ``more``, in order of frequency.
    """
    sizes = rows.select("number", "n", F.expr(f"({percent} * n + 99) div 100").alias("least"))
    head = F.expr(f"n - ({percent} * n + 99) div 100 + greatest(1, n div 10)").cast("int")
    heads = rows.select("number", F.explode(F.slice("grams", 1, head)).alias("gram"))
    often = heads.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1")
    met = (heads.join(often, "gram").groupBy("number")
           .agg(F.sort_array(F.collect_list(F.struct("texts", "gram"))).alias("met")).join(sizes, "number"))
    # the smallest partner has ``least`` n-grams; n-grams of no other text come first
    first = F.expr("size(met) - greatest(1, least div 10) + 1").cast("int")
    return (met.withColumn("first", first).where("first > 0")
            .select("number", "n", F.explode(F.slice("met", 1, F.col("first"))).alias("m"))
            .select("number", "n", "m.gram"))


def _sparse_links(cells: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between sets that meet in an n-gram, compared pair by pair."""
    x, y = (cells.select("gram", F.col("number").alias(c), F.col("n").alias(f"n_{c}")) for c in "ab")
    pairs = (x.join(y, "gram").where(f"a < b and 100 * n_a >= {percent} * n_b and 100 * n_b >= {percent} * n_a")
             .select("a", "b").distinct())
    x, y = (rows.select(F.col("number").alias(c), F.col("grams").alias(f"set_{c}")) for c in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(x, "a").join(y, "b").withColumn("both", both)
            .where(f"100 * both >= {percent} * (size(set_a) + size(set_b) - both)").select("a", "b"))


def _dense_links(cells: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets of each family, multiplied in blocks."""
    first = cells.groupBy("gram").agg(F.min("number").alias("b"))
    family = connected_components(cells.join(first, "gram").select(F.col("number").alias("a"), "b"))
    family = family.withColumnRenamed("node", "number").checkpoint()
    pieces = family.groupBy("root").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("number"), F.col("pieces")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1),
                        lambda k: F.struct(F.least(k, "own").alias("i"), F.greatest(k, "own").alias("j")))
    dealt = (family.join(pieces, "root").withColumn("own", own)
             .select("number", "root", F.explode(pairs).alias("block")).join(rows, "number")
             .select("root", "block", "number", "grams"))

    def links(block: pa.Table) -> pa.Table:
        names = block["number"].to_numpy()
        root = block_links([s.values.to_numpy() for s in block["grams"]], percent)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": names[linked], "b": names[root[linked]]})

    return dealt.groupBy("root", "block").applyInArrow(links, "a long, b long")


def jaccard_groups(docs: DataFrame, words: int = 4, percent: int = 85, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two texts are linked if at least ``percent`` of all n-grams that either has
    are in both. ``component_id`` is the smallest id that can be reached over
    links, ``n_shingles`` the number of distinct n-grams. Texts that are null or
    have no word have none and are linked with nothing. Rows with a null id get a
    group but never name one; repeated rows are returned as often as they came.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    work_dir(spark)
    known = WordHashes()

    def sets_of(texts):
        sets = [ngram_set(t, words, known) for t in texts]
        return {"n": [len(s) for s in sets], "grams": sets,
                "key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]}

    marked = map_texts(docs, [id_column], text_column, "n long, key binary, grams array<long>", sets_of)
    path = new_path(spark, "ngrams")
    (marked.toDF("id", "n", "key", "grams").withColumn("number", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    marked = spark.read.parquet(path)
    # equal sets are one row of the matrix
    same = marked.where("n > 0").groupBy("key").agg(F.min("number").alias("first"), F.min("id").alias("first_id"),
                                                    F.count("*").alias("copies"))
    same = write_snapshot(same, new_path(spark, "ngrams"))
    copies = (marked.select("key", "number").join(same.where("copies > 1"), "key")
              .where("number <> first").select("number"))
    copies = write_snapshot(copies, new_path(spark, "ngrams"))
    rows = marked.where("n > 0").join(small_side(copies), "number", "left_anti").select("number", "n", "grams")
    cells = write_snapshot(_candidates(rows, percent), new_path(spark, "ngrams"))
    met = small_side(write_snapshot(cells.select("number").distinct(), new_path(spark, "ngrams")))
    rows = rows.join(met, "number", "left_semi").select("number", "grams")
    often = cells.groupBy("gram").count().where(F.col("count") > FEW)
    links = (_sparse_links(cells.join(often, "gram", "left_anti"), rows, percent)
             .unionByName(_dense_links(cells.join(often, "gram", "left_semi"), rows, percent)))
    roots = connected_components(links).checkpoint()

    named = same.join(roots.withColumnRenamed("node", "first"), "first", "left").withColumn(
        "root", F.coalesce("root", "first"))
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(groups, "root").select("key", "component_id")
    empty = marked.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return (marked.where("n > 0").select("id", "n", "key").join(named, "key").select("id", "n", "component_id")
            .unionByName(empty).toDF("doc_id", "n_shingles", "component_id"))
