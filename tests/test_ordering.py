"""Running totals over a global order and within keys, against plain Python."""

import random

from pyspark.sql import functions as F

from studyloom.operators.ordering import keyed_running_totals, running_totals


def test_keyed_running_totals_with_a_hot_key(spark):
    rng = random.Random(3)
    # a hot key holding about a third of the rows, and many small keys (made-up values)
    rows = [(0 if rng.random() < 0.35 else rng.randint(1, 60), i, rng.randint(1, 9))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = {(r.k, r.t): r.cum_v for r in
           keyed_running_totals(df, ["k"], [F.col("t")], ["v"], partitions=7).collect()}
    want, run = {}, {}
    for k, t, v in sorted(rows):
        run[k] = run.get(k, 0) + v
        want[(k, t)] = run[k]
    assert got == want


def test_running_totals_descending(spark):
    rows = [(i, i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "p long, v long")
    got = {r.p: r.cum_v for r in running_totals(df, [F.col("p").desc()], ["v"], 6).collect()}
    acc, want = 0, {}
    for p, v in sorted(rows, reverse=True):
        acc += v
        want[p] = acc
    assert got == want


def test_keyed_running_maxima(spark):
    rng = random.Random(5)
    rows = [(0 if rng.random() < 0.4 else rng.randint(1, 30), i,
             None if rng.random() < 0.3 else rng.randint(1, 1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, t long, m long")
    got = {(r.k, r.t): r.max_m for r in
           keyed_running_totals(df, ["k"], [F.col("t")], [], partitions=9,
                                maxima=["m"]).collect()}
    want, run = {}, {}
    for k, t, m in sorted(rows):
        if m is not None:
            run[k] = max(run.get(k, m), m)
        want[(k, t)] = run.get(k)
    assert got == want
