"""Finding column types from values, with counts that add up over files.

Counts of values, integers and numbers can be summed over tasks, files and
runs, so types are found in one partially aggregated pass, and a new file only
adds its own counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.typing import parse_integer

NUMBER_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
COUNTS = ("n_values", "n_small", "n_integers", "n_numbers")


def value_counts(value: Column) -> Column:
    """Aggregate of a text column: how many values are set, 32-bit integers, 64-bit integers, and numbers."""
    kinds = (value, parse_integer(value, "int"), parse_integer(value, "long"), F.when(value.rlike(NUMBER_TEXT), value))
    return F.struct(*[F.count(k).alias(n) for k, n in zip(kinds, COUNTS, strict=True)])


def narrowest_type(counts: Column) -> Column:
    """The first of int, bigint, double and string that suits all counted values; null without values."""
    all_are = lambda n: counts[n] == counts["n_values"]
    return F.when(counts["n_values"] > 0, F.when(all_are("n_small"), "int").when(all_are("n_integers"), "bigint").when(all_are("n_numbers"), "double").otherwise("string"))
