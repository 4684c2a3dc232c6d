"""Join helpers: broadcast a side only when its planned size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes as estimated by the optimizer, that is ever broadcast
# explicitly. Larger sides fall back to a shuffled join (AQE may still switch
# it to a broadcast at run time once it has measured the real size).
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (no job is run)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def small_side(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if its estimated size is at most ``limit``.

    Reference tables (courses, assessments, sites) are a fixed size at every
    scale; broadcasting them keeps the skewed fact tables (one course's
    homepage holds about a tenth of all clicks) from being shuffled on the
    join key at all. A side over the limit is returned unchanged.
    """
    try:
        size = estimated_bytes(df)
    except Exception:
        return df
    return F.broadcast(df) if size <= limit else df
