"""Running totals over a global order, without funnelling the data through one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` runs in a single task.
``running_totals`` instead range-partitions the rows by the order, totals each
partition (one row per partition reaches the driver), turns those totals into
per-partition offsets, and finishes with a window inside each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import work_dir


def running_totals(df: DataFrame, order: list[Column], values: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over all rows up to and including this one.

    ``order`` must be a total order of the rows (ties would make the running
    total depend on the partitioning). The range partitioning is materialised
    with a reliable checkpoint, so the partition a row belongs to is fixed
    before its offsets are computed.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    staged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    staged = staged.checkpoint(eager=True)
    totals = staged.groupBy("_pid").agg(*[F.sum(v).alias(v) for v in values]).collect()
    running = {v: 0 for v in values}
    offsets = []
    for row in sorted(totals, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], *[running[v] for v in values]))
        for v in values:
            running[v] += row[v] or 0
    value_types = staged.select(*values).schema.fields
    offset_df = spark.createDataFrame(
        offsets, ", ".join(["_pid int"] + [f"`_off_{v}` {t.dataType.simpleString()}"
                                          for v, t in zip(values, value_types)]))
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = staged.select("*", *[F.sum(v).over(w).alias(f"_in_{v}") for v in values])
    out = within.join(F.broadcast(offset_df), "_pid")
    return out.select(*df.columns, *[(F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"cum_{v}")
                                     for v in values])


def keyed_running_totals(df: DataFrame, key: list[str], order: list[Column], values: list[str],
                         partitions: int | None = None, maxima: list[str] | None = None
                         ) -> DataFrame:
    """Add ``cum_<v>`` for each of ``values`` (running sum) and ``max_<m>`` for each of
    ``maxima`` (running maximum, nulls skipped), within each key, in ``order``.

    A window partitioned by the key would put a key's rows in one task, so a
    key holding a third of the rows becomes one long task. Here rows are
    range-partitioned by (key, order), which splits a hot key over several
    partitions; each partition computes its running values, and what a key
    carries in from earlier partitions is added back. Only the first and last
    key of each partition can span partitions, so one summary row per
    partition reaches the driver. Keys must not be null.
    """
    maxima = list(maxima or [])
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sort_cols = [F.col(k) for k in key] + list(order)
    staged = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)
    kstruct = F.struct(*[F.col(k) for k in key])
    edges = staged.groupBy("_pid").agg(F.min(kstruct).alias("first"), F.max(kstruct).alias("last"))
    last_totals = (staged.groupBy("_pid", *key)
                   .agg(*[F.sum(v).alias(v) for v in values], *[F.max(m).alias(m) for m in maxima])
                   .join(edges, "_pid")
                   .where(F.struct(*[F.col(k) for k in key]) == F.col("last"))
                   .select("_pid", *values, *maxima))
    totals = {r["_pid"]: r for r in last_totals.collect()}

    def combine(own, carry):
        sums = [a + b for a, b in zip(own[:len(values)], carry[:len(values)])]
        maxs = [b if a is None else a if b is None else max(a, b)
                for a, b in zip(own[len(values):], carry[len(values):])]
        return sums + maxs

    carries = []
    prev = None   # (last key, carried values) of the previous non-empty partition
    for e in sorted(edges.collect(), key=lambda r: r["_pid"]):
        first, last = tuple(e["first"]), tuple(e["last"])
        carry_in = prev[1] if prev is not None and prev[0] == first else None
        if carry_in is not None:
            carries.append((e["_pid"], *first, *carry_in))
        row = totals[e["_pid"]]
        own = [row[v] if row[v] is not None else 0 for v in values] + [row[m] for m in maxima]
        out = combine(own, carry_in) if first == last and carry_in is not None else own
        prev = (last, out)
    w = (Window.partitionBy("_pid", *key).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, 0))
    within = staged.select("*", *[F.sum(v).over(w).alias(f"_in_{v}") for v in values],
                           *[F.max(m).over(w).alias(f"_inm_{m}") for m in maxima])
    carry_cols = [f"_c_{v}" for v in values] + [f"_cm_{m}" for m in maxima]
    if carries:
        key_fields = staged.select("_pid", *key).schema.fields
        value_fields = last_totals.select(*values, *maxima).schema.fields
        types = [f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields]
        types += [f"`{c}` {f.dataType.simpleString()}" for c, f in zip(carry_cols, value_fields)]
        carry_df = spark.createDataFrame(carries, ", ".join(types))
        within = within.join(F.broadcast(carry_df), ["_pid", *key], "left")
    else:
        within = within.select("*", *[F.lit(None).alias(c) for c in carry_cols])
    return within.select(
        *df.columns,
        *[(F.coalesce(F.col(f"_c_{v}"), F.lit(0)) + F.col(f"_in_{v}")).alias(f"cum_{v}")
          for v in values],
        *[F.greatest(F.col(f"_cm_{m}"), F.col(f"_inm_{m}")).alias(f"max_{m}") for m in maxima])
