"""How far the features of a term have moved from those of earlier terms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import keyed_running_totals

TERM = "code_presentation"


def _counts(frame: DataFrame, features: list[str], value, terms: list[str]) -> DataFrame:
    """Enrolments by feature and value, with a column ``t0, t1 ...`` for each term."""
    pairs = frame.select(TERM, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), value(f).alias("value")) for f in features])).alias("p"))
    return pairs.groupBy("p.feature", "p.value").agg(*[
        F.count_if(F.col(TERM) == term).alias(f"t{i}") for i, term in enumerate(terms)])


def _sum(prefix: str, n: int) -> Column:
    return reduce(lambda a, b: a + b, [F.col(f"{prefix}{i}") for i in range(n)])


def feature_drift(frame: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Compare every term but the first with all terms before it, feature by feature.

    ``distance`` is 0 where both have the same shares of every value and at most 1:
    for numbers the largest gap between the two cumulative distributions, for text
    half the sum of all differences in share. All terms are compared in one pass
    over counts by value; the cumulative counts run over several tasks.
    """
    terms = sorted((r[0] for r in frame.select(TERM).distinct().collect()), key=str.encode)
    names = [f"t{i}" for i in range(len(terms))]
    parts = []
    for kind, features, value in (
            ("numeric", numeric, lambda f: F.round(F.col(f).cast("double"), 6) + 0.0),
            ("categorical", [f for f in categorical if f != TERM], lambda f: F.col(f).cast("string"))):
        counts = _counts(frame, features, value, terms).checkpoint()
        known = counts.where("value is not null")
        sizes = counts.groupBy("feature").agg(
            *[F.sum(t).alias(f"all_{t}") for t in names],
            *[F.sum(F.when(F.col("value").isNotNull(), F.col(t)).otherwise(0)).alias(f"known_{t}") for t in names])
        if kind == "numeric":
            known = keyed_running_totals(known, ["feature"], [F.col("value")], names)
        shares = known.join(F.broadcast(sizes), "feature")     # a row for each feature
        prefix = "cum_t" if kind == "numeric" else "t"
        gaps = [F.abs(F.try_divide(_sum(prefix, i), _sum("known_t", i))
                      - F.try_divide(F.col(f"{prefix}{i}"), F.col(f"known_t{i}"))) for i in range(1, len(terms))]
        fold = F.max if kind == "numeric" else lambda gap: F.sum(gap) / 2
        if not gaps:
            continue
        found = shares.groupBy("feature").agg(*[fold(gap).alias(f"gap{i}") for i, gap in enumerate(gaps, 1)])
        rows = [F.struct(
            F.lit(terms[i]).alias(TERM), _sum("known_t", i).alias("rows_before"), F.col(f"known_t{i}").alias("rows_now"),
            (1 - _sum("known_t", i) / _sum("all_t", i)).alias("null_share_before"),
            (1 - F.col(f"known_t{i}") / F.col(f"all_t{i}")).alias("null_share_now"),
            F.col(f"gap{i}").alias("distance")) for i in range(1, len(terms))]
        parts.append(sizes.join(found, "feature", "left").select("feature", F.lit(kind).alias("kind"), F.explode(F.array(*rows)).alias("r"))
                     .select(f"r.{TERM}", "feature", "kind", "r.rows_before", "r.rows_now", "r.null_share_before",
                             "r.null_share_now", "r.distance"))
    schema = (f"{TERM} string, feature string, kind string, rows_before long, rows_now long, "
              "null_share_before double, null_share_now double, distance double")
    return reduce(DataFrame.unionByName, parts) if parts else frame.sparkSession.createDataFrame([], schema)
