"""The resumable import of files: one after the other, stopped and resumed, or many in a commit."""

import os

import pytest
from pyspark.sql import functions as F

from feedgate.plans.incremental import ArrivedFiles, imported_tables, run_incremental_import
from feedgate.plans.lead_queries import lead_import_incremental


@pytest.fixture(scope="module")
def lookups(spark, data_dir):
    return [spark.read.parquet(f"{data_dir}/sf0.001/{n}.parquet") for n in ("parties", "product_groups", "existing_leads")]


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    """The first four files by arrival."""
    feed = spark.read.parquet(f"{data_dir}/sf0.001/lead_feed.parquet")
    first = feed.groupBy("feed_file").agg(F.min("received_at").alias("t")).orderBy("t", "feed_file").limit(4)
    return feed.filter(F.col("feed_file").isin([r.feed_file for r in first.collect()]))


rows_of = lambda df: sorted(map(tuple, df.collect()), key=repr)


def test_resumed_run_equals_one_commit(spark, feed, lookups, tmp_path):
    state = str(tmp_path / "state")
    partial = run_incremental_import(spark, feed, *lookups, state, rows_per_commit=0, max_commits=2)
    assert partial.select("feed_file").distinct().count() == 2
    full = run_incremental_import(spark, feed, *lookups, state, rows_per_commit=0)
    store = imported_tables(spark, state)
    assert store.versions() == [1, 2, 3, 4]
    at_once = run_incremental_import(spark, feed, *lookups, str(tmp_path / "other"))
    assert rows_of(full) == rows_of(at_once)
    assert rows_of(store.read("leads")) == rows_of(imported_tables(spark, str(tmp_path / "other")).read("leads"))
    again = run_incremental_import(spark, feed, *lookups, state)
    assert store.versions() == [1, 2, 3, 4] and again.count() == feed.count()
    for table in ("leads", "lead_resources", "lead_items"):
        assert store.read(table).count() == full.where("outcome = 'insert'").count()


def test_a_stop_before_the_commit_leaves_no_trace(spark, feed, lookups, tmp_path, monkeypatch):
    from feedgate.sources.store import TableStore

    state = str(tmp_path / "state")
    run_incremental_import(spark, feed, *lookups, state, rows_per_commit=0, max_commits=1)
    store, publish = imported_tables(spark, state), TableStore.publish
    before = rows_of(store.read("outcomes"))
    monkeypatch.setattr(TableStore, "publish", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        run_incremental_import(spark, feed, *lookups, state, rows_per_commit=0)
    assert rows_of(store.read("outcomes")) == before
    monkeypatch.setattr(TableStore, "publish", publish)
    full = run_incremental_import(spark, feed, *lookups, state)
    assert rows_of(full) == rows_of(run_incremental_import(spark, feed, *lookups, str(tmp_path / "other")))


def test_a_commit_reads_its_own_files(spark, feed, tmp_path):
    arrived = ArrivedFiles(spark, str(tmp_path / "feed"))
    arrived.add(feed)
    assert arrived.after(0, 0) == [1] and arrived.after(1, 10**9) == [2, 3, 4] and arrived.after(4, 1) == []
    second = arrived.read([2], feed)
    assert second.select("feed_file").distinct().count() == 1
    assert all("/file_no=2/" in f for f in second.inputFiles())
    assert rows_of(arrived.read([1, 2, 3, 4], feed)) == rows_of(feed)


def test_file_that_arrives_later_is_imported(spark, feed, lookups, tmp_path):
    names = sorted(r.feed_file for r in feed.select("feed_file").distinct().collect())
    state = str(tmp_path / "state")
    run_incremental_import(spark, feed.filter(F.col("feed_file").isin(names[1:])), *lookups, state)
    full = run_incremental_import(spark, feed, *lookups, state)
    assert full.count() == feed.count()


def test_query_commits_and_resumes(spark, data_dir, tmp_path):
    base, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")
    first = rows_of(lead_import_incremental(spark, base, state))
    n = len(imported_tables(spark, state).versions())
    assert rows_of(lead_import_incremental(spark, base, state)) == first
    assert len(imported_tables(spark, state).versions()) == n


def test_no_files(spark, feed, lookups, tmp_path):
    got = run_incremental_import(spark, feed.limit(0), *lookups, str(tmp_path / "state"))
    assert got.columns == ["feed_file", "line_no", "leadNumber", "outcome", "lead_id"] and got.count() == 0


def test_retry_leaves_a_committed_run_alone(spark, tmp_path):
    from feedgate.plans.targets import load_targets_to_files, read_committed

    base = str(tmp_path / "targets")
    load_targets_to_files(spark, base, "r1", {"leads": spark.range(5)})
    load_targets_to_files(spark, base, "r1", {"leads": spark.range(2)})
    assert read_committed(spark, base, "leads").count() == 5


def test_commits_grow_with_the_lookups(spark, tmp_path, monkeypatch):
    """Twelve files of one row each and 24 parties: two commits, not one for every file. All rows are made up for the test."""
    from feedgate.plans import incremental

    monkeypatch.setattr(incremental, "ROWS_PER_COMMIT", 1)
    text = "leadNumber customerId primaryContactId leadName dealSize city state Country PartyUsageCode PartyRole productGroupId currCode BudgetAmount".split()
    feed = spark.range(1, 13).select(
        F.format_string("f%02d.csv", "id").alias("feed_file"), F.lit(2).cast("bigint").alias("line_no"), F.timestamp_seconds(F.col("id") + 1796000000).alias("received_at"),
        *[F.lit("1").alias(c) if c != "leadNumber" else F.concat(F.lit("N"), "id").alias(c) for c in text])
    recent = F.lit("2026-12-01").cast("timestamp").alias("creation_date")
    parties = spark.range(1, 25).select(F.col("id").alias("party_id"), F.lit("A").alias("status"), recent)
    groups = spark.range(1, 2).select(F.col("id").alias("prod_group_id"), F.lit("US").alias("language"))
    existing = spark.range(0).select(F.col("id").cast("string").alias("lead_number"), recent)
    done = run_incremental_import(spark, feed, parties, groups, existing, str(tmp_path / "state"))
    assert sorted((r.leadNumber, r.outcome, r.lead_id) for r in done.collect()) == sorted((f"N{i}", "insert", i) for i in range(1, 13))
    assert imported_tables(spark, str(tmp_path / "state")).versions() == [1, 2]
