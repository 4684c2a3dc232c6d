"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, n: int, *key: str, of: int | None = None) -> DataFrame:
    """At most ``n`` rows, those whose hashed key comes first: the same ones on every run.

    A first cut by hash leaves about ``2 n`` rows in all, so that what reaches
    the driver does not grow with the number of partitions. ``of`` is the number
    of rows, if it is known.
    """
    total = rows.count() if of is None else of
    place = F.xxhash64(*key)
    if total > 2 * n:
        rows = rows.where(place < int(-2 ** 63 + 2 ** 64 * (2 * n / total)))
    return rows.orderBy(place, *key).limit(n)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    learn: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return ``doc_id, text, label`` and the columns ``keep`` for at most ``rows`` labelled documents.

    ``learn`` (a condition on ``doc_id``) names the rows that may be learned
    from. The sample is the same on every run: the rows whose hashed ids come
    first. It is at most ``rows`` ids long, so it is broadcast to the documents.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if learn is not None:
        chosen = chosen.where(learn)
    chosen = chosen.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    chosen = hashed_sample(chosen, rows, "doc_id")
    return docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label", *keep)


def held_out(parts: int, part: int, id_column: str = "doc_id") -> Column:
    """Whether the row belongs to the part of the ids that is kept for testing."""
    number = F.crc32(F.col(id_column).cast("string").cast("binary")) % parts
    return F.coalesce(number == part, F.lit(False))
