"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has a bit for each bit that is set in over half of the hashes of
a text's word shingles, so texts that share most shingles differ in few bits.

Fingerprints that differ in at most ``max_bits`` bits are found exactly: cut
into ``max_bits + 1`` blocks of bits, such a pair agrees on one whole block at
least. Each fingerprint is therefore dealt to one bucket for each block, and
every bucket is searched with an index: its fingerprints are sorted by Gray
rank, which puts those with common bits side by side; each run of neighbours
becomes a node that holds the bits they share, and runs of nodes become upper
nodes. A search compares two nodes by the bits that both share and drops all
pairs below them once more than ``max_bits`` of these differ.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import new_path, write_snapshot
from .batches import map_texts
from .components import connected_components

FAN_OUT = 8
# A bucket of more fingerprints is cut into pieces; each pair of pieces is searched on its own.
PIECE = 8192
MOST_PIECES = 64
# Large buckets are listed to every executor up to this number, else joined.
BROADCAST_ROWS = 500_000
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text; 0 for one without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def gray_rank(code: Column) -> Column:
    """The position of a 64-bit code in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _levels(codes: np.ndarray, group: np.ndarray) -> list[tuple]:
    """The index over codes sorted by group and Gray rank: from the codes up to one
    node a group, each level as (value, mask of the shared bits, first child, end)."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), None, None)]
    while True:
        value, mask, *_ = levels[-1]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[starts, len(group)])
        if len(levels) > 1 and len(starts) == len(group):
            return levels
        place = np.arange(len(group)) - np.repeat(starts, sizes)
        first = np.flatnonzero(place % FAN_OUT == 0)
        every = np.bitwise_and.reduceat(value & mask, first)
        some = np.bitwise_or.reduceat(value | ~mask, first)
        levels.append((every, ~(every ^ some), first, np.r_[first[1:], len(group)]))
        group = group[first]


def _children(p, q, first, end):
    """All pairs of a child of p[i] and a child of q[i]; each once where p[i] is q[i]."""
    m, n = end[p] - first[p], end[q] - first[q]
    size = m * n
    pair = np.repeat(np.arange(len(p)), size)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
    a, b = first[p][pair] + k // n[pair], first[q][pair] + k % n[pair]
    once = a <= b
    return a[once], b[once]


def group_roots(codes: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code, the position of a code of its group that it is linked to, directly
    or through others; the same for all linked ones. Sorted by group and Gray rank."""
    root = np.arange(len(codes))
    if not len(codes):
        return root
    levels = _levels(codes, group)
    tops = np.arange(len(levels[-1][0]))
    work = [(len(levels) - 1, tops, tops)]
    while work:
        level, p, q = work.pop()
        if len(p) > 4096:
            half = len(p) // 2
            work += [(level, p[:half], q[:half]), (level, p[half:], q[half:])]
            continue
        a, b = _children(p, q, *levels[level][2:])
        value, mask, *_ = levels[level - 1]
        near = np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b]) <= max_bits
        a, b = a[near], b[near]
        if level > 1:
            work.append((level - 1, a, b))
            continue
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
    return root


def _search(max_bits: int):
    """A function over batches sorted by bucket and Gray rank that yields links."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(codes, bucket):
        _, counts = np.unique(bucket, return_counts=True)
        many = np.repeat(counts > 1, counts)
        codes, bucket = codes[many], bucket[many]
        root = group_roots(codes.view(np.uint64), bucket, max_bits)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays(
            [pa.array(codes[linked]), pa.array(codes[root[linked]])], schema=schema)

    def run(parts):
        held, last = [], None
        for part in parts:
            codes = part.column(0).to_numpy()
            names = np.stack([part.column(i).to_numpy() for i in range(1, part.num_columns)])
            if not len(codes):
                continue
            new = np.r_[last is None or bool((names[:, 0] != last).any()),
                        (names[:, 1:] != names[:, :-1]).any(axis=0)]
            starts, last = np.flatnonzero(new), names[:, -1]
            if not len(starts):     # the open bucket goes on
                held.append((codes, np.zeros(len(codes), np.int64)))
                continue
            number = np.cumsum(new)
            cut = starts[-1]
            held.append((codes[:cut], number[:cut]))
            yield links(*map(np.concatenate, zip(*held)))
            held = [(codes[cut:], np.zeros(len(codes) - cut, np.int64))]
        if held:
            yield links(*map(np.concatenate, zip(*held)))

    return run


def near_links(codes: DataFrame, max_bits: int = 3, shared_blocks: int = 1) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct fingerprints ``code`` (long) that
    differ in at most ``max_bits`` bits; not every such pair, but all their groups.

    A bucket with many fingerprints is cut into pieces, and each pair of pieces
    is searched by itself, so that no task gets a whole large bucket.

    ``shared_blocks`` is the number of blocks that a bucket has in common. With
    2 instead of 1 there are more but far smaller buckets (10 instead of 4 rows
    for each fingerprint at 3 bits), which pays from about a billion
    fingerprints on. The groups are the same.
    """
    ends = np.linspace(0, 64, max_bits + shared_blocks + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(ends, ends[1:])]
    masks = [int(np.uint64(sum(some)).astype(np.int64)) for some in combinations(blocks, shared_blocks)]
    dealt = codes.select("code", F.explode(F.array(*[
        F.struct(F.lit(i).alias("tab"), F.col("code").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("k")).select("code", "k.tab", "k.bits")
    large = (dealt.groupBy("tab", "bits").count().where(F.col("count") > PIECE)
             .select("tab", "bits", F.least(F.ceil(F.col("count") / PIECE), F.lit(MOST_PIECES))
                     .cast("int").alias("pieces")).checkpoint())
    if large.count() <= BROADCAST_ROWS:
        large = F.broadcast(large)
    own = F.pmod(F.xxhash64("code"), F.coalesce("pieces", F.lit(1))).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1),
                        lambda x: F.struct(F.least(x, "own").alias("i"),
                                           F.greatest(x, "own").alias("j")))
    bucket = ["tab", "bits", "i", "j"]
    dealt = (dealt.join(large, ["tab", "bits"], "left").withColumn("own", own)
             .select("code", "tab", "bits", F.explode(pairs).alias("p"))
             .select("code", "tab", "bits", "p.i", "p.j"))
    return (dealt.repartition(*bucket).sortWithinPartitions(*bucket, gray_rank(F.col("code")))
            .mapInArrow(_search(max_bits), "a long, b long"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest id that
    can be reached over fingerprints at most ``max_bits`` bits apart. Texts that
    are null or have no word have fingerprint zero and are linked like others.
    Rows with a null id get a group but never name one; repeated rows are
    returned as often as they came. Other columns are ignored.
    """
    spark = docs.sparkSession
    marked = map_texts(
        docs, [id_column], text_column, "code long",
        lambda texts: {"code": np.fromiter((fingerprint(t, shingle_words) for t in texts),
                                           np.uint64, len(texts)).view(np.int64)})
    marked = write_snapshot(marked.toDF("doc_id", "code"), new_path(spark, "simhash"))
    first = marked.groupBy("code").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(first.select("code"), max_bits)).checkpoint()
    named = (first.join(roots.withColumnRenamed("node", "code"), "code", "left")
             .withColumn("root", F.coalesce("root", "code")))
    groups = (named.where(F.col("root").isNotNull()).groupBy("root")
              .agg(F.min("first_id").alias("component_id")))
    named = named.join(groups, "root").select("code", "component_id")
    return (marked.join(named, "code")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                    "component_id"))
