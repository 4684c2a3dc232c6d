"""Stretches of a text that repeat a few words over and over, each found once.

A run is a stretch of words with a period: words that many places apart are the
same. Its start and the place one period later begin with the same words, as
many as the run is longer than its period. So runs show in the order of common
beginnings: all suffixes of the text are sorted and joined into classes, those
with the longest common beginning first, like the edges of a spanning tree by
Kruskal. Each class holds its places in order. Two places that become
neighbours, no further apart than their common beginning is long, start a run
unless the word before them is the same too.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from .batches import map_texts

BASE = np.uint64(0x9E3779B97F4A7C15)
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of the next 1, 2, 4 ... words at each place, until no two are alike.

    What the end of the text cuts off is like nothing else.
    """
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() + 1 < len(codes):
        rank, step = ranks[-1], 1 << len(ranks) - 1
        after = np.zeros(len(codes), np.int64)
        after[:len(codes) - step] = rank[step:] + 1
        ranks.append(np.unique(rank * np.int64(len(codes) + 1) + after, return_inverse=True)[1].astype(np.int32))
    return ranks


def common_beginnings(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of words that the suffixes at ``a`` and ``b`` have in common."""
    n, size = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + size, b + size
        inside = np.maximum(x, y) < n
        same = ranks[level][np.minimum(x, n - 1)] == ranks[level][np.minimum(y, n - 1)]
        size += np.where(inside & same, 1 << level, 0)
    return size


def find_runs(codes: np.ndarray, min_length: int = 12) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of at least ``min_length`` numbers and two periods, in order."""
    least = (min_length + 1) // 2       # a run is this much longer than its period, or more
    if len(codes) < min_length:
        return []
    ranks = suffix_ranks(codes)
    order = np.argsort(ranks[-1])
    shared = common_beginnings(ranks, order[:-1], order[1:])
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    word = codes.tolist()
    lefts, rights = order[edges].tolist(), order[edges + 1].tolist()
    places = {place: [place] for place in {*lefts, *rights}}
    group = dict(zip(places, places))       # the class of a place before the present length
    top: dict[int, int] = {}                # the class that a class was joined to

    runs = set()
    for size, same in groupby(zip(shared[edges].tolist(), lefts, rights), key=itemgetter(0)):
        moved = []
        for _, small, large in same:
            while small in top:
                small = top[small]
            while large in top:
                large = top[large]
            if len(places[small]) > len(places[large]):
                small, large = large, small
            top[small] = large
            few, many = places.pop(small), places[large]
            moved += few
            if len(few) < 8:
                for place in few:
                    insort(many, place)
            else:
                many += few
                many.sort()             # merges two sorted lists
        name = {}
        for place in moved:
            last = group[place]
            while last in top:
                last = top[last]
            name[place] = last
        for place in moved:
            all_places = places[name[place]]
            at = bisect_left(all_places, place)
            near = all_places[max(at - 1, 0):at + 2]
            for a, b in zip(near, near[1:]):
                if (b - a <= size and b - a + size >= min_length and group[a] != group[b]
                        and (a == 0 or word[a - 1] != word[b - 1])):
                    runs.add((a, b - a + size, b - a))
        group.update(name)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def text_runs(text: str | None, min_length: int = 12) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text's words, and the text without the words that only repeat a run's first period."""
    words = (text or "").encode().split()
    number = {word: i for i, word in enumerate(dict.fromkeys(words), 1)}
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    least = (min_length + 1) // 2
    blocks = np.zeros(max(len(codes) - least + 1, 0), np.uint64)
    for i in range(least):
        blocks = (blocks + codes[i:i + len(blocks)].view(np.uint64)) * BASE
    blocks.sort()
    # most texts repeat nothing, so they have no runs
    runs = find_runs(codes, min_length) if (blocks[1:] == blocks[:-1]).any() else []
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = compress(words, (np.cumsum(change) == 0).tolist())
    return runs, b" ".join(words).decode()


def periodic_runs(docs: DataFrame, min_length: int = 12, keep: tuple[str, ...] = ("doc_id",),
                  text_column: str = "text") -> DataFrame:
    """Return ``keep``, ``runs`` and ``collapsed`` for every row of ``docs``.

    ``runs`` lists each run of at least ``min_length`` words and two periods as
    start (a word's number, from 0), length and smallest period, by start and
    period. No run can be made longer by a word at either side. ``collapsed`` is the
    text with the first period of each run only, its words joined by one blank.

    Whole texts are read. Null, empty and blank texts have no runs and an empty
    ``collapsed``; rows with null or repeated ids are treated like all others.
    """
    def search(texts):
        found = [text_runs(t, min_length) for t in texts]
        return {"runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs, _ in found],
                "collapsed": [text for _, text in found]}

    return map_texts(docs, list(keep), text_column, f"runs array<{RUN}>, collapsed string", search)
