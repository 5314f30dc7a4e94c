"""File sinks for quarantines and reports.

Quarantines are headered CSV so an operator can open them; a null field is
written as an empty field. Three modes cover a run's life cycle: the first
write refuses an existing folder, a rerun replaces the previous run's
quarantine, and later stages of the same run append their rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _csv(df: DataFrame, path: str, mode: str) -> None:
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)


def csv_sink_create(df: DataFrame, path: str) -> None:
    """Write a new quarantine; fails if the folder already exists."""
    _csv(df, path, "errorifexists")


def csv_sink_overwrite(df: DataFrame, path: str) -> None:
    """Replace the previous run's quarantine."""
    _csv(df, path, "overwrite")


def csv_sink_append(df: DataFrame, path: str) -> None:
    """Add a later stage's rejects to the quarantine."""
    _csv(df, path, "append")
