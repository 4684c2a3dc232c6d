"""Find documents that hold passages of a benchmark, by greedy string tiling.

Runs of five words that a document shares with a benchmark item are the seeds.
Seeds side by side form matches; the longest match is marked first, then the
longest among the words still unmarked, and so on, so each word counts once and
passages are found in any order. An item is leaked if the marked words cover
enough of it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_texts

SEED_WORDS = 5
MIN_COVERAGE = 0.8
# Characters of benchmark text searched for in one pass over the documents.
PASS_CHARS = 16_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
LEAKS = "array<struct<item_id: bigint, coverage: double>>"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(None, PUNCTUATION).split()


def rolling(ids: np.ndarray, k: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``k`` word numbers."""
    out = np.zeros(max(len(ids) - k + 1, 0), np.uint64)
    for i in range(k):
        out = out * BASE + (ids[i:i + len(out)].astype(np.uint64) + np.uint64(1)) * BASE
    return out


def tile(i: np.ndarray, j: np.ndarray, k: int, size: int) -> int:
    """How many of an item's ``size`` words tiles cover, given the seeds: runs of ``k``
    words at ``i`` in the document and at ``j`` in the item."""
    marked_item = np.zeros(size, bool)
    start = i.min()
    marked_doc = np.zeros(i.max() - start + k, bool)
    i = i - start
    while len(i):
        order = np.lexsort((i, i - j))
        i, j = i[order], j[order]
        first = np.flatnonzero(np.r_[True, (np.diff(i) != 1) | (np.diff(j) != 1)])
        length = np.diff(np.r_[first, len(i)]) + k - 1
        longest = length.max()
        for f in first[length == longest]:
            a, b = slice(i[f], i[f] + longest), slice(j[f], j[f] + longest)
            if not marked_doc[a].any() and not marked_item[b].any():
                marked_doc[a] = marked_item[b] = True
        doc, item = (np.r_[0, np.cumsum(m)] for m in (marked_doc, marked_item))
        free = (doc[i + k] == doc[i]) & (item[j + k] == item[j])
        i, j = i[free], j[free]
    return int(marked_item.sum())


class Seeds:
    """The runs of words of a set of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], min_words: int = SEED_WORDS):
        texts = [(item, words) for item, text in items if (words := words_of(text))]
        self.numbers: dict[bytes, int] = {}
        coded = [np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words])
                 for _, words in texts]
        self.ids = [item for item, _ in texts]
        self.sizes = np.array([len(c) for c in coded], np.int64)
        self.tables = []      # items shorter than a seed must match as a whole
        for k in sorted({min(min_words, len(c)) for c in coded}):
            mine = [(n, rolling(c, k)) for n, c in enumerate(coded) if min(min_words, len(c)) == k]
            hashes = np.concatenate([h for _, h in mine])
            item = np.concatenate([np.full(len(h), n) for n, h in mine])
            place = np.concatenate([np.arange(len(h)) for _, h in mine])
            order = np.argsort(hashes, kind="stable")
            self.tables.append((k, hashes[order], item[order], place[order]))

    def leaks(self, text: str | None, min_coverage: float) -> list[tuple[int, float]]:
        """The items that a text leaks, and how much of each it covers."""
        get = self.numbers.get
        ids = np.array([get(w, -1) for w in words_of(text)], np.int64)
        known = np.r_[0, np.cumsum(ids >= 0)]
        found = []
        for k, hashes, item, place in self.tables:
            if len(ids) < k:
                continue
            at = np.flatnonzero(known[k:] - known[:-k] == k)
            if not len(at):
                continue
            rolled = rolling(ids, k)[at]
            low, high = (np.searchsorted(hashes, rolled, side) for side in ("left", "right"))
            n = high - low
            if not n.any():
                continue
            i = np.repeat(at, n)
            hit = np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
            mine = np.lexsort((place[hit], item[hit]))      # hits of an item side by side
            i, j, one = i[mine], place[hit][mine], item[hit][mine]
            first = np.flatnonzero(np.r_[True, one[1:] != one[:-1]])
            places = np.add.reduceat(np.r_[True, (j[1:] != j[:-1]) | (one[1:] != one[:-1])].astype(int), first)
            # seeds cover too little of the item in most texts: no tiling needed
            for at in np.flatnonzero(places * k >= min_coverage * self.sizes[one[first]]):
                end = first[at + 1] if at + 1 < len(first) else len(one)
                size = int(self.sizes[one[first[at]]])
                share = tile(i[first[at]:end], j[first[at]:end], k, size) / size
                if share >= min_coverage:
                    found.append((self.ids[one[first[at]]], share))
        return found


def _judged(docs: DataFrame, benchmark: DataFrame, min_words: int, min_coverage: float, keep) -> DataFrame:
    """Each row's columns ``keep`` as the struct ``row``, beside the leaks of its text."""
    items = benchmark.where("item_id is not null and length(text) > 0").select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(chars / PASS_CHARS))
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    found = []
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        seeds = docs.sparkSession.sparkContext.broadcast(
            Seeds([tuple(r) for r in mine.orderBy("item_id").toLocalIterator()], min_words))

        def search(texts, seeds=seeds, name=f"leaks_{part}"):
            leaks = (seeds.value.leaks(text, min_coverage) for text in texts)
            return {name: [[{"item_id": item, "coverage": share} for item, share in one] for one in leaks]}

        text = ["text"] if part + 1 < parts else []
        rows = map_texts(rows, ["row", *text, *found], "text", f"leaks_{part} {LEAKS}", search)
        found.append(f"leaks_{part}")
    return rows.select("row", F.concat(*found).alias("leaks"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = SEED_WORDS,
               min_coverage: float = MIN_COVERAGE, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the columns ``keep`` and ``leaks`` for every row of ``docs``.

    ``leaks`` lists the benchmark items that a text leaks and the share of each that
    it covers. The benchmark goes to all executors; a large one is cut into parts
    of about 16 million characters, each with its own pass over the documents.
    Null and empty texts leak nothing and are not leaked. Each row is judged by
    its own text, also where ids are null or shared.
    """
    return _judged(docs, benchmark, min_words, min_coverage, keep).select("row.*", "leaks")


def contamination(docs: DataFrame, benchmark: DataFrame, min_words: int = SEED_WORDS,
                  min_coverage: float = MIN_COVERAGE, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return ``keep``, ``contaminated``, ``items`` and ``coverage`` for every row of ``docs``.

    ``items`` lists the leaked benchmark items in order, ``coverage`` is the
    highest share of an item that was found (0 if none is leaked). See
    ``find_leaks`` for odd rows.
    """
    return _judged(docs, benchmark, min_words, min_coverage, keep).select(
        "row.*", (F.size("leaks") > 0).alias("contaminated"),
        F.array_sort(F.array_distinct("leaks.item_id")).alias("items"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"))
