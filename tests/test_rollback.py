"""Taking failed files out of the target: children follow, and a repeated rollback changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from feedgate.plans.rollback import import_into, roll_back
from feedgate.sources.store import TableStore


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return [spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{n}.parquet")) for n in ("lead_feed", "parties", "product_groups", "existing_leads")]


def test_rollback_of_some_files(spark, tables, tmp_path):
    feed, existing = tables[0], tables[3]
    names = sorted(r[0] for r in feed.select("feed_file").distinct().collect())
    failed = spark.createDataFrame([(n,) for n in names[::2]] * 2, "feed_file string")
    store = TableStore(spark, str(tmp_path / "target"))
    rows = import_into(store, *tables)
    before = {r.lead_id: r for r in store.read("leads").collect()}
    changed = {r.lead_id: r for r in roll_back(store, rows, failed, existing).collect()}
    after = {r.lead_id: r for r in store.read("leads").collect()}

    deleted = {i for i, r in changed.items() if r.action == "deleted"}
    assert store.versions() == [1, 2] and deleted and len(deleted) < len(changed)
    assert set(after) == set(before) - deleted
    assert {i for i in after if after[i] != before[i]} == set(changed) - deleted
    assert not deleted & {r.lead_id for r in existing.select("lead_id").collect()}
    left = {r[0] for r in feed.where(~F.col("feed_file").isin(names[::2])).select("leadNumber").distinct().collect()}
    new = {i: r for i, r in after.items() if i > max(r.lead_id for r in existing.select("lead_id").collect())}
    assert {r.lead_number for r in new.values()} <= left
    contacts = {r.LEAD_ID: r.PARTY_ID for r in store.read("lead_resources").collect()}
    assert contacts == {i: r.primary_contact_id for i, r in new.items()}
    assert store.read("lead_items").count() == len(new)

    assert roll_back(store, rows, failed, existing).count() == 0 and store.versions() == [1, 2]


def test_nothing_failed(spark, tables, tmp_path):
    store = TableStore(spark, str(tmp_path / "target"))
    rows = import_into(store, *tables)
    assert roll_back(store, rows, spark.createDataFrame([("no such file",)], "feed_file string"), tables[3]).count() == 0
    assert store.versions() == [1]
