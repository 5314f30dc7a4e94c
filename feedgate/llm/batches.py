"""Adding a column that plain Python computes, row by row, while Spark deals out the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_column(df: DataFrame, source: str, into: str, kind: str, arrow: pa.DataType, start: Callable[[], Callable], rows_at_once: int = 250) -> DataFrame:
    """``df`` with column ``into`` of type ``kind`` (``arrow`` in Arrow's terms), made from column ``source``.

    ``start`` is called once in every task and returns the function that turns a
    value into its result; nulls are passed to it too. Rows are handed on
    ``rows_at_once`` at a time, so that a worker never holds the results of a
    whole batch. A column that has the name ``into`` already, in whatever
    case, is replaced; all others stay.
    """
    source = next(c for c in df.columns if c.lower() == source.lower())
    kept = [c for c in df.columns if c.lower() != into.lower()]
    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{source}`").alias("__source"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = start()
        for b in (batch.slice(i, rows_at_once) for batch in batches for i in range(0, batch.num_rows, rows_at_once)):
            made = pa.array([result(v.as_py()) for v in b.column(len(kept))], arrow)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], made], [*kept, into])

    return rows.mapInArrow(of_batches, rows.select(*[F.col(f"`{c}`") for c in kept], F.lit(None).cast(kind).alias(into)).schema)
