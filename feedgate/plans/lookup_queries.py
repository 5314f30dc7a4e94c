"""Lookup key sets, snapshots and reads of the party master."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK
from feedgate.operators.numbering import number_rows
from feedgate.plans.lookups import existing_lead_keys, party_keys, product_group_keys
from feedgate.sources.jdbc import key_ranges
from feedgate.sources.snapshot import lookup_snapshot
from feedgate.sources.staging import table_state
from feedgate.sources.tables import read_table, table_path


def snapshot_folder(spark: SparkSession, base: str, name: str) -> str:
    """Where snapshots derived from the tables under ``base`` are kept.

    They lie under ``spark.feedgate.snapshots.dir``, by default in the
    warehouse, so that later sessions find them. The name changes with the size
    and time of the source tables: changed tables get a new snapshot.
    """
    root = spark.conf.get("spark.feedgate.snapshots.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/feedgate-snapshots"
    state = [table_state(spark, table_path(base, t)) for t in ("parties", "product_groups", "existing_leads")]
    tag = hashlib.sha1(f"{base.rstrip('/')}|{DEFAULT_CLOCK}|{state}".encode()).hexdigest()[:16]
    return f"{root}/{name}-{tag}"


def _snapshot_path(spark: SparkSession, base: str, name: str) -> str:
    return snapshot_folder(spark, base, name)


def party_key_lookup(spark: SparkSession, base: str, refresh: bool = False) -> DataFrame:
    """Active parties created inside the window, kept as a reusable snapshot."""
    parties = read_table(spark, base, "parties")
    return lookup_snapshot(spark, _snapshot_path(spark, base, "party_keys"),
                           lambda: party_keys(parties, DEFAULT_CLOCK), refresh)


def product_group_key_lookup(spark, base, refresh: bool = False):
    """Product groups with a US-language row, kept as a reusable snapshot."""
    groups = read_table(spark, base, "product_groups")
    return lookup_snapshot(spark, _snapshot_path(spark, base, "product_group_keys"),
                           lambda: product_group_keys(groups), refresh)


def existing_lead_key_lookup(spark, base, refresh: bool = False):
    """Lead numbers created inside the window, kept as a reusable snapshot."""
    existing = read_table(spark, base, "existing_leads")
    return lookup_snapshot(spark, _snapshot_path(spark, base, "existing_lead_keys"),
                           lambda: existing_lead_keys(existing, DEFAULT_CLOCK), refresh)


def parties_by_creation(spark, base):
    """Active recent parties in creation order with their 1-based position."""
    parties = read_table(spark, base, "parties")
    recent = parties.filter((F.col("status") == "A") & DEFAULT_CLOCK.recent("creation_date")).select(
        "party_id", "creation_date")
    return number_rows(recent, [F.col("creation_date").asc(), F.col("party_id").asc()], "seq").select(
        "party_id", "creation_date", "seq")


def active_parties_read(spark, base):
    """Key and creation date of active parties; the filter and the column
    choice reach the Parquet scan."""
    return read_table(spark, base, "parties").filter(F.col("status") == "A").select("party_id", "creation_date")


def parties_range_read(spark, base, num_ranges: int = 10):
    """The whole party master read as ``num_ranges`` ranges of party_id
    bounded by its real minimum and maximum; each range is its own pushed
    filter, so the scans run in parallel and skip row groups by statistics."""
    parties = read_table(spark, base, "parties")
    ranges = key_ranges(parties, "party_id", num_ranges)
    if not ranges:
        return parties
    parts = [parties.filter((F.col("party_id") >= lo) & (F.col("party_id") < hi)) for lo, hi in ranges]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
