"""Mix sources to target weights by budgeting down a tree of domains, languages and sources.

A token budget is split at each node among its children by weight. A child that
has too little text, even when all of it is repeated as often as allowed, leaves
the rest to its siblings; only what the whole family cannot use goes to the
family's own siblings. Each leaf then supplies its documents in a seeded order:
whole epochs first, and of the last epoch the prefix that fits the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import new_path, write_snapshot

WORD = r"[^\x20\x09-\x0D]+"
# The order of an epoch is cut into 4096 slices by the leading bits of its hashes.
SLICE_SHIFT = 52


def _share_out(nodes: DataFrame, family: list[str]) -> DataFrame:
    """Add ``budget``: the family's ``given`` tokens, split by ``weight`` up to each ``room``."""
    by_need = Window.partitionBy(*family).orderBy(F.col("room") / F.col("weight"), "name")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    nodes = nodes.withColumn("level", level)
    full = F.col("room") <= F.col("level") * F.col("weight")
    rest = F.max(F.when(~full, F.col("level"))).over(Window.partitionBy(*family))
    return nodes.withColumn("budget", F.when(full, F.col("room").cast("double"))
                            .otherwise(F.greatest(rest, F.lit(0.0)) * F.col("weight")))


def plan_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 budget: float, epochs: int) -> DataFrame:
    """Return ``levels, tokens, budget`` for every leaf.

    ``leaves`` has the columns ``levels`` and ``tokens``. ``weights`` maps a
    level to the weights of its values; values that it doesn't list weigh 1.
    Nothing below a value of weight 0 is used, so it leaves its share to others.
    """
    def weight_of(level):
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
        return weight

    used = F.least(F.lit(1.0), *map(weight_of, levels)) > 0
    plan = leaves.withColumns({"room": F.when(used, F.col("tokens") * epochs).otherwise(0),
                               "given": F.lit(float(budget)), "all": F.lit(0)})
    for i, level in enumerate(levels):
        node, family, weight = levels[:i + 1], ["all", *levels[:i]], weight_of(level)
        nodes = (plan.groupBy("all", *node).agg(F.sum("room").alias("room"), F.first("given").alias("given"))
                 .withColumns({"weight": weight, "name": F.col(level)}).where("weight > 0"))
        shares = _share_out(nodes, family).select(*node, "budget")
        plan = (plan.join(shares, node, "left").withColumn("given", F.coalesce("budget", F.lit(0.0)))
                .drop("budget"))
    return plan.select(*levels, "tokens", F.col("given").alias("budget"))


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
                share: float = 0.8, epochs: int = 4, seed: int = 17) -> DataFrame:
    """Return the selected rows of ``docs`` with ``epoch`` (from 0) and ``n_tokens``.

    ``levels`` names the tree's levels from the top and says how each is derived
    from a row; a null value is a node of its own. The budget is ``share`` of
    all tokens (words). A document occurs once for each epoch that takes it, at
    most ``epochs`` times. Texts without words belong to every epoch that is
    not cut before them. Rows with the same ``doc_id`` are taken together.
    Columns of ``docs`` are kept; one that is named like an added column goes.
    """
    spark = docs.sparkSession
    names = [f"_mix_{name}" for name in levels]
    marked = docs.drop("epoch", "n_tokens").withColumns(
        {n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values())}
        | {"n_tokens": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")})
    sizes = write_snapshot(marked.select("doc_id", *names, "n_tokens"), new_path(spark, "mix"))
    leaves = sizes.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
    total = sizes.agg(F.sum("n_tokens")).first()[0] or 0
    plan = plan_budgets(leaves, names, {f"_mix_{k}": v for k, v in weights.items()}, total * share, epochs)
    turns = F.least(F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9), F.lit(epochs))
    plan = plan.withColumn("whole", turns.cast("int")).withColumn(
        "part", F.col("budget") - F.col("whole") * F.col("tokens"))
    plan = write_snapshot(plan, new_path(spark, "mix"))

    place = F.xxhash64("doc_id", F.col("whole") + F.lit(seed * 1000))
    placed = (sizes.join(plan.select(*names, "whole", "part"), names)
              .select(*names, "part", "n_tokens", place.alias("place"))
              .withColumn("slice", F.shiftright("place", SLICE_SHIFT)))
    slices = placed.groupBy(*names, "part", "slice").agg(F.sum("n_tokens").alias("n"))
    order = Window.partitionBy(*names).orderBy("slice")
    slices = slices.withColumn("before", F.sum("n").over(order) - F.col("n"))
    cut = (slices.where("before <= part and before + n > part")
           .select(*names, "slice", "before"))
    # within the slice where the budget ends, the first document that no longer fits
    inside = (placed.join(cut, [*names, "slice"]).groupBy(*names, "part", "before", "place")
              .agg(F.sum("n_tokens").alias("n")))
    order = Window.partitionBy(*names).orderBy("place")
    ends = (inside.withColumn("upto", F.col("before") + F.sum("n").over(order)).where("upto > part")
            .groupBy(*names).agg(F.min("place").alias("end")))
    plan = write_snapshot(plan.join(ends, names, "left").select(
        *names, F.struct("whole", "end").alias("_mix")), new_path(spark, "mix"))

    place = F.xxhash64("doc_id", F.col("_mix.whole") + F.lit(seed * 1000))
    last = F.when(F.col("_mix.end").isNull() | (place < F.col("_mix.end")), 1).otherwise(0)
    taken = F.least(F.col("_mix.whole") + last, F.lit(epochs))
    turns = F.when(taken > 0, F.sequence(F.lit(0), taken - 1))
    return marked.join(plan, names).withColumn("epoch", F.explode(turns)).drop(*names, "_mix")
