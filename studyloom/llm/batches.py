"""Run a Python function over Arrow batches of a few columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts handed to one call of a function: long texts come a few at a time.
CHARS_PER_CALL = 16_000_000


def slices(sizes: list[int], limit: int = CHARS_PER_CALL) -> Iterator[tuple[int, int]]:
    """Cut ``range(len(sizes))`` into runs whose sizes add up to about ``limit``."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(df: DataFrame, keep: list[str], text: str, add: str,
              function: Callable[[list], dict]) -> DataFrame:
    """Select the columns ``keep`` and add the columns that ``function`` makes of ``text``.

    ``add`` is the schema of the added columns as a DDL string; ``function``
    takes a list of texts (null as None) and returns a list or array for each
    added column. Rows stay in their partitions, so a task lost with its
    executor is simply run again.
    """
    added = StructType.fromDDL(add)
    rows = df.select(*[df[c].alias(f"c{i}") for i, c in enumerate(keep)], df[text].alias("t"))
    schema = StructType([df.schema[c] for c in keep] + added.fields)
    arrow = to_arrow_schema(schema)

    def run(parts):
        for part in parts:
            texts = part.column(part.num_columns - 1).to_pylist()
            for a, b in slices([len(t or "") for t in texts]):
                made = function(texts[a:b])
                columns = [part.column(i).slice(a, b - a) for i in range(len(keep))]
                columns += [pa.array(made[f.name], type=arrow.field(len(keep) + i).type,
                                     from_pandas=False)
                            for i, f in enumerate(added.fields)]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(arrow.field(i).type) for i, c in enumerate(columns)], schema=arrow)

    return rows.mapInArrow(run, schema)
