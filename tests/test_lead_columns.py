"""Leads checked against lookups too large to broadcast: same outcomes, and only the columns that are read are moved."""

from collections import Counter

from feedgate.operators import lookup
from feedgate.plans import lead_import
from feedgate.plans.lead_import import check_keys, classify_columns, classify_leads, past_key_checks, screen_leads, split_existing
from test_lead_import import CUST, FEED_COLS, feed_rows, key_sets
from test_plans import plan_text

READ = ["feed_file", "line_no", "leadNumber", "outcome", "is_survivor"]


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.select(*READ).collect())


def test_few_columns_are_classified_without_storing_the_feed(spark, monkeypatch):
    feed, keys = spark.createDataFrame(feed_rows(), FEED_COLS), key_sets(spark)
    expected = rows_of(classify_leads(feed, keys))
    stored, stage = [], lead_import.stage
    monkeypatch.setattr(lead_import, "stage", lambda df, name: stored.append(df.columns) or stage(df, name))
    monkeypatch.setattr(lookup.KeySet, "broadcastable", lambda keys: False)
    hot = {"customerId": [CUST]}
    assert rows_of(classify_columns(feed, keys, ["feed_file", "line_no"], hot)) == expected
    assert not any("city" in columns for columns in stored)
    passed = Counter({r: n for r, n in expected.items() if r[3] in ("update", "duplicate", "insert")})
    assert rows_of(classify_columns(feed, keys, ["feed_file", "line_no"], hot, rejects=False)) == passed


def test_key_lookups_move_no_unread_columns(spark, monkeypatch, tmp_path):
    spark.createDataFrame(feed_rows(), FEED_COLS).write.parquet(f"{tmp_path}/feed")
    monkeypatch.setattr(lookup.KeySet, "broadcastable", lambda keys: False)
    keys, hot = key_sets(spark), {"customerId": [CUST]}
    rows = check_keys(screen_leads(spark.read.parquet(f"{tmp_path}/feed")), keys, hot)
    text = plan_text(split_existing(past_key_checks(rows), keys, hot).select("outcome", "dealSize"))
    assert "dealSize" in text and "city" not in text.split("ReadSchema", 1)[1] and "currCode:string" not in text
