"""Lookup snapshots: written once, reused, refreshed on request."""

import os
import re

from feedgate.plans.lookup_queries import party_key_lookup
from feedgate.plans.lookups import party_keys
from feedgate.sources.snapshot import lookup_snapshot


def test_snapshot_is_reused_until_refreshed(spark, tmp_path):
    path = str(tmp_path / "keys")
    first = lookup_snapshot(spark, path, lambda: spark.createDataFrame([(1,), (2,)], "party_id bigint"))
    assert sorted(r.party_id for r in first.collect()) == [1, 2]

    def must_not_run():
        raise AssertionError("snapshot should have been reused")

    again = lookup_snapshot(spark, path, must_not_run)
    assert again.schema == first.schema and again.count() == 2
    fresh = lookup_snapshot(spark, path, lambda: spark.createDataFrame([(3,)], "party_id bigint"), refresh=True)
    assert [r.party_id for r in fresh.collect()] == [3]


def test_party_key_snapshot_matches_fresh_computation(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    snap = party_key_lookup(spark, base)
    fresh = party_keys(spark.read.parquet(f"{base}/parties.parquet"))
    assert snap.schema == fresh.schema
    assert sorted(r.party_id for r in snap.collect()) == sorted(r.party_id for r in fresh.collect())
    assert sorted(r.party_id for r in party_key_lookup(spark, base).collect()) == sorted(r.party_id for r in fresh.collect())


def test_bucketed_snapshot_is_joined_in_place(spark, data_dir, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    from feedgate.operators import lookup
    from feedgate.operators.lookup import KeySet, flag_member
    from feedgate.sources.snapshot import bucketed_snapshot

    base = os.path.join(data_dir, "sf0.001")
    parties, feed = spark.read.parquet(f"{base}/parties.parquet"), spark.read.parquet(f"{base}/lead_feed.parquet")
    bucketed_snapshot(spark, str(tmp_path / "keys"), lambda: party_keys(parties))
    key = F.col("customerId").try_cast("long")
    want = sorted(map(tuple, flag_member(feed, key, party_keys(parties), "ok").select("feed_file", "line_no", "ok").collect()))
    for table in spark.catalog.listTables(pattern="snapshot_*"):
        spark.sql(f"DROP TABLE {table.name}")  # as a new session, which knows the folder but no table

    def must_not_run():
        raise AssertionError("snapshot should have been reused")

    again = bucketed_snapshot(spark, str(tmp_path / "keys"), must_not_run)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = flag_member(feed, key, KeySet(again, again.count()), "ok", hot=[feed.first().customerId or 0])
        got = sorted(map(tuple, flagged.select("feed_file", "line_no", "ok").collect()))
        plan = flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == want
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert "SortMergeJoin" in plan and set(shuffles) == {"__shuffle"}
