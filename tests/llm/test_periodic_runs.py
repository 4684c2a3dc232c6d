"""Runs of repeated words against a search of every period, on made-up sequences."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from studyloom.llm import periodic_runs


def plain_runs(words, min_length):
    found = []
    for q in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                run = words[start:i + q]
                if len(run) >= max(min_length, 2 * q) and i > start and not any(
                        run[p:] == run[:-p] for p in range(1, q)):
                    found.append((start, len(run), q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(5))
def test_runs_are_those_of_every_period(seed):
    pick = random.Random(seed)
    for _ in range(150):
        letters, n = pick.choice([1, 2, 2, 3, 4]), pick.randint(0, 70)
        words = [pick.randrange(letters) for _ in range(n)]
        if n and pick.random() < 0.5:
            a, p = pick.randrange(n), pick.randint(1, 8)
            words[a:] = ((words[a:a + p] or [0]) * n)[:n - a]
        least = pick.choice([2, 4, 7, 12, 12])
        assert periodic_runs.find_runs(np.array(words, np.int64), least) == plain_runs(words, least), words


def test_texts_keep_the_first_period_of_each_run(spark):
    rows = [(1, "so it goes " * 4 + "on", "a"), (1, "so it goes " * 4 + "on", "a"), (2, None, "a"), (3, "", None),
            (4, " \t\n", "a"), (None, "x " * 30_000, "a"), (5, "a b c d e f " * 2, "a"), (6, "one two three", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()}
    assert found == {1: ([(0, 12, 3)], "so it goes on"), 2: ([], ""), 3: ([], ""), 4: ([], ""),
                     None: ([(0, 30_000, 1)], "x"), 5: ([(0, 12, 6)], "a b c d e f"), 6: ([], "one two three")}
    assert periodic_runs.periodic_runs(docs.where(F.lit(False))).count() == 0
