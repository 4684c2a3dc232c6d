"""An idempotent upsert sink for ``foreachBatch``.

Each micro-batch of an update-mode aggregation carries the full current
value of every key it changed. The sink writes the batch, tagged with its
batch id, to its own folder; a batch that is replayed after a failure finds
its folder already complete and is skipped, so nothing is counted twice.
Readers resolve the table by taking, per key, the row of the highest batch.

``merge`` writes the resolved table to one folder once many batches have piled
up; readers then start from it. Folders that it replaces are no longer read but
stay in place, for a retention rule of the storage to delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import list_dirs, path_exists

MERGE_FROM = 50     # batches


class UpsertSink:
    def __init__(self, root: str, key: list[str]):
        self.root = root.rstrip("/")
        self.key = list(key)

    def _complete(self, spark: SparkSession) -> list[str]:
        return [p for p in list_dirs(spark, self.root) if path_exists(spark, f"{p}/_SUCCESS")]

    def parts(self, spark: SparkSession) -> list[tuple[int, str]]:
        """Number and path of the batches that make up the table, the last merged one first."""
        found = []
        for path in self._complete(spark):
            kind, _, name = path.rsplit("/", 1)[-1].partition("=")
            found.append((int(name.partition("-")[0]), kind == "merged", path))
        merged = max(((n, path) for n, whole, path in found if whole), default=None)
        later = sorted((n, path) for n, whole, path in found
                       if not whole and (merged is None or n > merged[0]))
        return ([merged] if merged else []) + later

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        prefix = f"batch={int(batch_id):012d}-"
        if any(p.rsplit("/", 1)[-1].startswith(prefix) for p in self._complete(spark)):
            return
        (df.withColumn("_batch", F.lit(int(batch_id)).cast("long"))
         .write.parquet(f"{self.root}/{prefix}{uuid.uuid4().hex[:8]}"))

    def read(self, spark: SparkSession, schema=None) -> DataFrame | None:
        parts = self.parts(spark)
        if not parts:
            return None
        reader = spark.read.schema(schema) if schema is not None else spark.read
        rows = reader.parquet(*[path for _, path in parts])
        value_cols = [c for c in rows.columns if c not in self.key and c != "_batch"]
        return rows.groupBy(*self.key).agg(
            *[F.max_by(F.col(c), F.col("_batch")).alias(c) for c in value_cols])

    def merge(self, spark: SparkSession, least: int = MERGE_FROM) -> None:
        """Write the table as one part if it consists of ``least`` or more."""
        parts = self.parts(spark)
        if len(parts) >= least:
            last = parts[-1][0]
            (self.read(spark).withColumn("_batch", F.lit(last).cast("long"))
             .write.parquet(f"{self.root}/merged={last:012d}-{uuid.uuid4().hex[:8]}"))
