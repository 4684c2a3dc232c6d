"""Small daily summaries that count different learners over any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 14 registers: counts are off by 0.8 % on average, whatever their size, and exact when small.
REGISTERS = 14


def daily_learner_sketches(valid_sessions: DataFrame) -> DataFrame:
    """One sketch of the day's learners for each day with a session."""
    days = valid_sessions.groupBy(F.col("session_date").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(REGISTERS)).alias("learners"))
    # a merged sketch no longer depends on the order in which learners came
    return days.withColumn("learners", F.hll_union("learners", "learners"))


def learners_between(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``learners`` to ``ranges`` (with ``first_day`` and ``last_day``), read from the sketches alone."""
    days = ranges.select("first_day", "last_day").distinct().withColumn(
        "day", F.explode(F.sequence("first_day", "last_day")))
    counted = (days.join(sketches, "day").groupBy("first_day", "last_day")
               .agg(F.hll_sketch_estimate(F.hll_union_agg("learners")).alias("learners")))
    return ranges.join(counted, ["first_day", "last_day"], "left").fillna(0, ["learners"])


def rolling_learners(sketches: DataFrame, windows: tuple[int, ...]) -> DataFrame:
    """Different learners in the last days up to each day, for windows of several lengths."""
    days = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    ranges = days.select("day", F.explode(F.array(*map(F.lit, windows))).alias("window_days")).select(
        "*", F.expr("date_sub(day, window_days - 1)").alias("first_day"), F.col("day").alias("last_day"))
    return learners_between(sketches, ranges).select("day", "window_days", "learners")
