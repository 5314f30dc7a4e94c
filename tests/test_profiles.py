"""Approximate and random queries checked against exact answers and bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from feedgate.plans import joins, profiles


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_distinct_within_five_percent(spark, base):
    got = {r.feed_file: r.distinct_customers for r in profiles.approx_distinct_customers_by_file(spark, base).collect()}
    feed = spark.read.parquet(f"{base}/lead_feed.parquet")
    exact = {r.feed_file: r.n for r in feed.groupBy("feed_file").agg(F.count_distinct("customerId").alias("n")).collect()}
    assert set(got) == set(exact)
    for f, n in exact.items():
        assert abs(got[f] - n) <= 0.05 * n


def test_quantiles_meet_rank_bounds(spark, base):
    from feedgate.functions.typing import LEAD_FEED, MALFORMED, type_feed

    vals = sorted(r.dealSize for r in type_feed(spark.read.parquet(f"{base}/lead_feed.parquet"), LEAD_FEED)
                  .filter(~F.col(MALFORMED) & F.col("dealSize").isNotNull()).select("dealSize").collect())
    n = len(vals)
    for r in profiles.approx_deal_size_quantiles(spark, base).collect():
        below = sum(1 for v in vals if v < r.value)
        at_or_below = sum(1 for v in vals if v <= r.value)
        assert r.value in vals
        assert below <= (r.q + 0.01) * n and at_or_below >= (r.q - 0.01) * n


def test_heavy_hitters(spark, base):
    feed = spark.read.parquet(f"{base}/lead_feed.parquet")
    n = feed.count()
    exact = {r.customerId: r.c / n for r in feed.filter(F.col("customerId").isNotNull())
             .groupBy("customerId").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.customerId: r.share for r in profiles.heavy_hitter_customers(spark, base).collect()}
    for k, s in exact.items():
        if s >= 0.05:
            assert k in got
        if s < 0.04:
            assert k not in got
    for k, s in got.items():
        assert abs(s - exact[k]) <= 0.1 * exact[k]


def test_sample_is_a_sub_multiset_of_the_right_size(spark, base):
    feed = spark.read.parquet(f"{base}/lead_feed.parquet")
    n = feed.count()
    s1 = profiles.feed_row_sample(spark, base)
    k = s1.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert s1.exceptAll(feed).count() == 0
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, profiles.feed_row_sample(spark, base).collect()))


def test_join_type_sweep_laws(spark, base):
    c = {r.join_type: r.n_rows for r in joins.join_type_sweep(spark, base).collect()}
    assert c["outer"] == c["full"] == c["full_outer"]
    assert c["left"] == c["left_outer"] and c["right"] == c["right_outer"]
    assert c["full"] == c["left"] + c["right"] - c["inner"]
    left, _ = joins._sides(spark, base)
    assert c["left_semi"] + c["left_anti"] == left.count()
    assert c["inner"] == joins.feed_party_inner_join(spark, base).count()


def test_late_files_ignore_names_without_a_valid_date(spark, tmp_path):
    import datetime as dt

    from feedgate.plans.profiles import late_feed_files

    utc = dt.timezone.utc
    # file names made up for the test
    lead = spark.createDataFrame(
        [("lead_import_20260701_000001.csv", dt.datetime(2026, 7, 3, 6, tzinfo=utc)),
         ("lead_import_nodate.csv", dt.datetime(2026, 7, 3, tzinfo=utc)),
         ("lead_import_20261399_000002.csv", dt.datetime(2026, 7, 3, tzinfo=utc)),
         ("lead_import_20260701_000003.csv", dt.datetime(2026, 7, 1, 23, tzinfo=utc))],
        "feed_file string, received_at timestamp")
    base = tmp_path / "t"
    lead.write.parquet(str(base / "lead_feed.parquet"))
    lead.limit(0).write.parquet(str(base / "account_feed.parquet"))
    got = {r.feed_file: r.delay_hours for r in late_feed_files(spark, str(base)).collect()}
    assert got == {"lead_import_20260701_000001.csv": 54.0}
