"""Versions of tables that share files, and merges that write only the files they touch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK
from feedgate.plans.upsert import TARGET_COLUMNS, merge_leads
from feedgate.sources.store import TableStore, extend, files_of, split_touched, with_file


def test_tables_change_together_and_old_versions_stay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a store"))
    assert store.versions() == [] and store.read("a") is None
    a, b = store.write(spark.range(3), "a"), store.write(spark.range(5), "b")
    assert store.versions() == []
    store.publish({"a": a, "b": b}, {"last": 7})
    store.publish({"a": extend(a, store.write(spark.range(10, 12), "a"))})
    assert store.versions() == [1, 2] and store.version().notes == {"last": 7}
    assert store.read("a").count() == 5 and store.read("a", 1).count() == 3 and store.read("b").count() == 5


def test_a_version_is_published_once(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    store.publish({"a": store.write(spark.range(1), "a")})
    monkeypatch.setattr(store, "version", lambda number=None: TableStore.version(store, 0))
    with pytest.raises(RuntimeError):
        store.publish({})
    assert TableStore(spark, store.root).versions() == [1]


def test_touched_files_are_found_in_any_folder(spark, tmp_path):
    path = str(tmp_path / "leads of today")
    spark.range(0, 400, 1, 8).write.parquet(path)
    files = files_of(spark.read.parquet(path))
    store = TableStore(spark, str(tmp_path))
    changed, same = split_touched(files, with_file(store.open(files)).where("id in (3, 399)"))
    assert (len(changed.paths), len(same.paths)) == (2, 6)
    assert store.open(changed).where("id in (3, 399)").count() == 2 and store.open(same).count() == 300


@pytest.mark.parametrize("number, updated", [("N795", 1), ("new", 0)])
def test_a_small_import_leaves_most_files_untouched(spark, tmp_path, number, updated):
    """Made-up leads in eight files by id; the import names one of them, or none."""
    created = F.timestamp_seconds(F.lit(int(dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc).timestamp())))
    values = {"lead_id": F.col("id"), "lead_number": F.concat(F.lit("N"), "id"), "deal_size": F.lit(1), "budget_amount": F.lit(1)}
    kinds = {"customer_id": "bigint", "primary_contact_id": "bigint"}
    leads = spark.range(0, 800, 1, 8).select(*[
        values.get(c, created if c.endswith("date") else F.lit(None).cast(kinds.get(c, "string"))).alias(c) for c in TARGET_COLUMNS])
    leads.write.parquet(str(tmp_path / "leads"))
    held, store = files_of(spark.read.parquet(str(tmp_path / "leads"))), TableStore(spark, str(tmp_path / "store"))
    row = ("f", 2, number, 5, 6, "name", 7, "c", "s", "US", "U", "R", 8, "USD", 9, "update" if updated else "insert", bool(updated), not updated, None if updated else 1)
    classified = spark.createDataFrame([row], "feed_file string, line_no bigint, leadNumber string, customerId bigint, primaryContactId bigint, leadName string, dealSize int, city string, state string, Country string, "
                                       "PartyUsageCode string, PartyRole string, productGroupId bigint, currCode string, BudgetAmount int, outcome string, is_existing boolean, is_survivor boolean, lead_id bigint")
    merged = merge_leads(store, held, classified, DEFAULT_CLOCK.recent("creation_date"))
    assert len(set(merged.paths) & set(held.paths)) == 8 - updated
    store.publish({"leads": merged})
    got = store.read("leads")
    assert got.count() == 801 - updated and got.where(F.col("lead_number") == number).first()["customer_id"] == 5
    assert got.where("customer_id is null").count() == 800 - updated
