"""Ordering helpers.

Spark orders nulls first in ascending struct comparisons. The import rules
want nulls last, so each key is preceded by its null flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_struct(cols: list[str]) -> Column:
    """A struct whose natural order is the columns ascending, nulls last."""
    parts = []
    for i, c in enumerate(cols):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)


def asc_nulls_last(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]
