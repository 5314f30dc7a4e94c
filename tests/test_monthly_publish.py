"""Monthly versions of the leads target: resuming, late files, and agreement with a single merge."""

import os

import pytest
from pyspark.sql import functions as F

from feedgate.plans.lead_queries import leads_upsert_merge
from feedgate.plans.monthly_publish import leads_monthly_publish, publish_months
from feedgate.plans.upsert import TARGET_COLUMNS


def of(*months):
    """The feed rows that arrived in one of the months."""
    return F.trunc("received_at", "month").isin(*months)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return {n: spark.read.parquet(f"{data_dir}/sf0.001/{n}.parquet") for n in ("lead_feed", "parties", "product_groups", "existing_leads")}


@pytest.fixture(scope="module")
def months(tables):
    return [r[0] for r in tables["lead_feed"].select(F.trunc("received_at", "month").alias("m")).distinct().orderBy("m").limit(3).collect()]


def test_months_build_on_each_other(spark, tables, months, tmp_path):
    months = months[:2]
    feed, lookups = tables["lead_feed"], [tables[n] for n in ("parties", "product_groups", "existing_leads")]
    first, both = feed.where(of(months[0])), feed.where(of(*months))
    sub, out = str(tmp_path / "tables"), str(tmp_path / "target")
    for name, table in tables.items():
        (first if name == "lead_feed" else table).write.parquet(f"{sub}/{name}.parquet")
    store = publish_months(spark, both, *lookups, out, max_months=1)
    assert store.versions() == [1]
    merged = lambda df: sorted(map(tuple, df.select(TARGET_COLUMNS).collect()), key=repr)
    assert merged(store.read("leads")) == merged(leads_upsert_merge(spark, sub))

    both.write.mode("overwrite").parquet(f"{sub}/lead_feed.parquet")
    report = sorted(leads_monthly_publish(spark, sub, out).collect())
    assert [(r.version, r.month) for r in report] == list(enumerate(months, 1))
    held = tables["existing_leads"].count()
    for r in report:
        held += r.n_inserted
        assert r.n_leads == held
    last = store.read("leads")
    assert last.count() == last.select("lead_id").distinct().count()
    new = last.where("imported")
    assert new.count() == new.select("lead_number").distinct().count()


def test_a_month_that_arrives_late_is_merged_once(spark, tables, months, tmp_path):
    """The second month turns up after the first and the third were published."""
    feed, lookups = tables["lead_feed"], [tables[n] for n in ("parties", "product_groups", "existing_leads")]
    out = str(tmp_path / "target")
    publish_months(spark, feed.where(of(months[0], months[2])), *lookups, out)
    store = publish_months(spark, feed.where(of(*months)), *lookups, out)
    assert [store.version(v).notes["month"] for v in store.versions()] == [m.isoformat() for m in (months[0], months[2], months[1])]
    late = {r[0] for r in feed.where(of(months[1])).select("feed_file").distinct().collect()}
    merged = [r[0] for r in store.read("merged_files").collect()]
    assert late <= set(merged) and len(merged) == len(set(merged))
    publish_months(spark, feed.where(of(*months)), *lookups, out)
    assert store.versions() == [1, 2, 3]
