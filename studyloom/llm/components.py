"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import work_dir


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of ``links`` (columns ``a, b``).

    ``root`` is the smallest node that can be reached. Each round links the
    larger neighbours of every node to its smallest neighbour, then the smaller
    ones likewise, until only stars remain (a number of rounds that grows with
    the logarithm of the longest path). Rounds work on rows of two numbers,
    never gather a node's neighbours in one place, and end in a reliable
    checkpoint, so lost executors cost one round at most.
    """
    work_dir(links.sparkSession)
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = _signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b")))
                 .distinct().checkpoint())
        after = _signature(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root"))
                             .distinct())
