"""Edge cases of the full lead import on small, hand-built feeds.

All rows, ids and names here are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedgate.operators.lookup import KeySet
from feedgate.plans.lead_import import (
    LEAD_OUTCOMES,
    LeadKeySets,
    classify_leads,
    lead_item_rows,
    lead_resource_rows,
    lead_rows,
    outcome_rows,
    run_lead_import,
)

UTC = dt.timezone.utc
FEED_COLS = ("feed_file string, line_no bigint, received_at timestamp, leadNumber string, customerId string, "
             "primaryContactId string, leadName string, dealSize string, city string, state string, Country string, "
             "PartyUsageCode string, PartyRole string, productGroupId string, currCode string, BudgetAmount string")
RECV = dt.datetime(2026, 12, 1, tzinfo=UTC)
CUST, CONT, PROD = "300000000000001", "300000000000002", "410000000000001"


def row(line, number, cust=CUST, cont=CONT, name="lead", deal="10", prod=PROD, budget="20", usage="ORG", f="a.csv"):
    return (f, line, RECV, number, cust, cont, name, deal, "city", "ST", "US", usage, "CONTACT", prod, "USD", budget)


def feed_rows():
    return [
        row(2, "N1"),
        row(3, "N2"), row(3, "N2"), row(3, "N2"),                  # three identical copies
        row(4, "N7", cust="12.5"),                                   # malformed, key readable
        row(5, "N8", prod=None),                                     # only the product is missing
        row(6, "N9", cust="300000000000099", cont="300000000000098"),  # unknown customer and contact
        row(7, "N5", name=" "),                                      # a lone space is present
        row(8, "E1"), row(9, "E1", name="other"),                    # existing number twice
        row(10, "N3", prod="410000000000099"), row(11, "N3"),         # one invalid, one valid
        row(12, "N6", deal="-1", budget="2147483647"),
        row(13, "N4", name="b"), row(14, "N4", name="a"),             # survivor has the least name
        row(15, "N10", cust="300000000000003"),                      # inactive party
        row(16, "OLD"),                                              # existing but too old
        row(17, None),
        row(18, "N11", cust="+0300000000000001"),                    # sign and zeros still match
    ]


def key_sets(spark):
    recent = dt.datetime(2026, 12, 1, tzinfo=UTC)
    parties = spark.createDataFrame(
        [(300000000000001, "A", recent), (300000000000002, "A", recent), (300000000000003, "I", recent),
         (300000000000004, "A", dt.datetime(2026, 9, 22, tzinfo=UTC))],
        "party_id bigint, status string, creation_date timestamp")
    groups = spark.createDataFrame([(410000000000001, "US"), (410000000000001, "FR"), (410000000000099, "FR")],
                                   "prod_group_id bigint, language string")
    existing = spark.createDataFrame(
        [("E1", recent), ("E1", recent), ("OLD", dt.datetime(2025, 1, 1, tzinfo=UTC))],
        "lead_number string, creation_date timestamp")
    return LeadKeySets.from_tables(parties, groups, existing)


@pytest.fixture(scope="module")
def numbered(spark):
    feed = spark.createDataFrame(feed_rows(), FEED_COLS)
    return classify_leads(feed, key_sets(spark), hot={"customerId": [CUST]}, start_id=1)


def test_outcomes_of_edge_cases(numbered):
    got = sorted((r.line_no, r.leadNumber or "", r.outcome, r.lead_id) for r in outcome_rows(numbered).collect())
    want = sorted([
        (2, "N1", "insert", 1),
        (3, "N2", "insert", 3), (3, "N2", "duplicate", None), (3, "N2", "duplicate", None),
        (4, "N7", "malformed", None),
        (5, "N8", "missing_product", None),
        (6, "N9", "unknown_customer", None),
        (7, "N5", "insert", 6),
        (8, "E1", "update", None), (9, "E1", "update", None),
        (10, "N3", "unknown_product", None), (11, "N3", "insert", 4),
        (12, "N6", "insert", 7),
        (13, "N4", "duplicate", None), (14, "N4", "insert", 5),
        (15, "N10", "unknown_customer", None),
        (16, "OLD", "insert", 8),
        (17, "", "missing_required", None),
        (18, "N11", "insert", 2),
    ])
    assert got == want


def test_outcomes_sum_to_feed_rows(numbered):
    rows = numbered
    assert rows.count() == len(feed_rows())
    assert set(r.outcome for r in rows.select("outcome").distinct().collect()) <= set(LEAD_OUTCOMES)


def test_targets_are_one_to_one(numbered):
    ins = numbered.filter(F.col("is_survivor"))
    leads = lead_rows(ins)
    assert leads.select("LEAD_NUMBER").distinct().count() == leads.count() == 8
    for child in (lead_resource_rows(ins), lead_item_rows(ins)):
        assert child.join(leads, "LEAD_ID", "left_anti").count() == 0
        assert child.groupBy("LEAD_ID").count().filter("count > 1").count() == 0
    res = {r.LEAD_ID: r.PARTY_ID for r in lead_resource_rows(ins).collect()}
    assert set(res.values()) == {300000000000002}


def test_performance_is_widened(numbered):
    r = numbered.filter(F.col("leadNumber") == "N6").select(
        (F.col("BudgetAmount").cast("bigint") - F.col("dealSize").cast("bigint")).alias("p")).first()
    assert r.p == 2147483648


def test_job_writes_quarantines_and_targets(spark, tmp_path):
    feed = spark.createDataFrame(feed_rows(), FEED_COLS)
    ks = key_sets(spark)
    out = str(tmp_path / "run")
    parties = spark.createDataFrame([(300000000000001, "A", dt.datetime(2026, 12, 1, tzinfo=UTC)),
                                     (300000000000002, "A", dt.datetime(2026, 12, 1, tzinfo=UTC))],
                                    "party_id bigint, status string, creation_date timestamp")
    groups = spark.createDataFrame([(410000000000001, "US")], "prod_group_id bigint, language string")
    existing = spark.createDataFrame([("E1", dt.datetime(2026, 12, 1, tzinfo=UTC))], "lead_number string, creation_date timestamp")
    res = run_lead_import(spark, feed, parties, groups, existing, out)
    assert res.targets_written
    fmt = spark.read.option("header", True).csv(res.paths["format_quarantine"])
    assert fmt.count() == 1 and fmt.first().reason == "malformed" and fmt.first().raw_record.startswith("N7,12.5,")
    inv = spark.read.option("header", True).csv(res.paths["invalid_quarantine"])
    assert sorted(r.reason for r in inv.collect()) == ["missing_required", "unknown_customer", "unknown_customer", "unknown_product"]
    assert spark.read.parquet(f"{out}/targets/leads").count() == 8
    assert {r.outcome: r.n for r in res.report.collect()}["insert"] == 8
    # a second run reuses the snapshots written by the first
    assert os.path.exists(f"{out}/snapshots/party_keys/_SUCCESS")


def test_feed_without_inserts_writes_no_target(spark, tmp_path):
    feed = spark.createDataFrame([row(2, "N1", cust="bad")], FEED_COLS)
    out = str(tmp_path / "empty")
    parties = spark.createDataFrame([], "party_id bigint, status string, creation_date timestamp")
    groups = spark.createDataFrame([], "prod_group_id bigint, language string")
    existing = spark.createDataFrame([], "lead_number string, creation_date timestamp")
    res = run_lead_import(spark, feed, parties, groups, existing, out)
    assert not res.targets_written and not os.path.exists(f"{out}/targets")
    assert {r.outcome: r.n for r in res.report.collect()}["malformed"] == 1


def test_file_order_mode_inserts_in_first_file(spark):
    rows = [row(2, "K1", f="b.csv"), row(3, "K1", f="b.csv", name="z"), row(2, "K1", f="c.csv")]
    rows = [r[:2] + ((dt.datetime(2026, 12, 2 if r[0] == "c.csv" else 1, tzinfo=UTC)),) + r[3:] for r in rows]
    feed = spark.createDataFrame(rows, FEED_COLS)
    rank = F.struct(F.col("received_at"), F.col("feed_file"))
    out = outcome_rows(classify_leads(feed, key_sets(spark), file_rank=rank, start_id=1))
    got = sorted((r.feed_file, r.line_no, r.outcome, r.lead_id) for r in out.collect())
    assert got == [("b.csv", 2, "insert", 1), ("b.csv", 3, "duplicate", None), ("c.csv", 2, "update", None)]


def test_shuffle_path_with_hot_keys_equals_broadcast_path(spark, data_dir, monkeypatch):
    from feedgate.operators import lookup
    from feedgate.plans import lead_queries

    base = os.path.join(data_dir, "odd")
    want = sorted(tuple(r) for r in lead_queries.lead_import_incremental(spark, base).collect())
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "EASY_ROWS_PER_TASK", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got_df = lead_queries.lead_import_incremental(spark, base)
        got = sorted(tuple(r) for r in got_df.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == want


def test_same_number_written_differently_has_one_survivor(spark):
    plain = row(None, "K1")
    padded = tuple("00" + v if isinstance(v, str) and v == plain[4] else v for v in plain)
    assert plain != padded
    out = outcome_rows(classify_leads(spark.createDataFrame([plain, padded], FEED_COLS), key_sets(spark), start_id=1))
    assert sorted(r.outcome for r in out.collect()) == ["duplicate", "insert"]


def test_only_keys_are_brought_to_large_lookups(spark, monkeypatch):
    from feedgate.plans import lead_import

    written, stage = {}, lead_import.stage
    monkeypatch.setattr(lead_import, "stage", lambda df, name: written.setdefault(name, df.columns) and stage(df, name))
    large = key_sets(spark)
    for keys in (large.parties, large.products, large.existing):
        keys.max_rows = None
    rows = classify_leads(spark.createDataFrame(feed_rows(), FEED_COLS), large, start_id=1)
    assert not {"leadName", "city", "dealSize", "customerId"} & set(written["lead-checked"])
    small = classify_leads(spark.createDataFrame(feed_rows(), FEED_COLS), LeadKeySets(*[KeySet(k.df, 10) for k in (large.parties, large.products, large.existing)]), start_id=1)
    found = lambda df: sorted(map(tuple, df.select("line_no", "leadName", "outcome", "lead_id").collect()), key=repr)
    assert found(rows) == found(small)
