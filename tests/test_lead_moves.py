"""How often an import moves and writes its rows."""

import pytest
from pyspark.sql import functions as F

from feedgate.operators import lookup
from feedgate.operators.lookup import KeySet, flag_member
from feedgate.plans.lead_import import LEAD_OUTCOMES, classify_leads, numbered_inserts, outcome_rows, store_classified
from test_lead_import import FEED_COLS, feed_rows, key_sets


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_many_near_keys_are_broadcast_in_groups(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    held = [-65, -64, -1, 0, 63, 64, *range(1000, 1300, 3)]
    keys = KeySet(spark.createDataFrame([(k,) for k in [*held, None, 63]], "k bigint"), len(held) + 2)
    assert keys.broadcastable()
    asked = [*range(-130, 1400), None]
    flagged = flag_member(spark.createDataFrame([(k,) for k in asked], "k bigint"), F.col("k"), keys, "ok")
    assert rows_of(flagged) == sorted([(k, k in held) for k in asked], key=repr)
    far = KeySet(spark.range(100).select((F.col("id") * 1000).alias("k")), 100)
    assert not far.broadcastable()


def test_inserted_leads_are_read_as_written(spark):
    feed = spark.createDataFrame(feed_rows(), FEED_COLS)
    found = numbered_inserts(feed, key_sets(spark), ["leadName", "dealSize"])
    assert "Exchange" not in found._jdf.queryExecution().toString()
    expected = classify_leads(feed, key_sets(spark), start_id=1).where("is_survivor")
    columns = ["lead_id", "leadNumber", "leadName", "dealSize"]
    assert rows_of(found.select(columns)) == rows_of(expected.select(columns))


@pytest.mark.parametrize("hot", [[], ["N2"]])
def test_an_import_stores_each_row_once(spark, monkeypatch, hot):
    from feedgate.operators import numbering
    from feedgate.plans import lead_import

    written, stage = [], lead_import.stage

    def record(df, name):
        stored = stage(df, name)
        written.append(stored)
        return stored

    monkeypatch.setattr(lead_import, "stage", record)
    monkeypatch.setattr(numbering, "stage", record)
    monkeypatch.setattr(lead_import, "lead_hot_keys", lambda feed, columns=None: {"leadNumber": hot})
    feed = spark.createDataFrame(feed_rows(), FEED_COLS)
    found = store_classified(feed, key_sets(spark), start_id=7)
    if not hot:
        assert sum(df.count() for df in written if "leadName" in df.columns) == feed.count()
    assert {r.outcome for r in found.select("outcome").collect()} <= set(LEAD_OUTCOMES)
    assert rows_of(outcome_rows(found)) == rows_of(outcome_rows(classify_leads(feed, key_sets(spark), start_id=7)))
    text = lambda df: rows_of(df.select("line_no", "leadNumber", "raw_customerId", "raw_dealSize", "raw_productGroupId"))
    assert text(found) == text(classify_leads(feed, key_sets(spark)))
