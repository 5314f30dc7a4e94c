"""Physical plans: built-in expressions only, no nested-loop joins, no
window over all rows in one partition, and filters pushed into the scans."""

import contextlib
import io
import os
import re

import pytest

from feedgate.plans import joins, lead_queries, lookup_queries, profiles, simple_import


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


QUERIES = [
    lead_queries.lead_import_report, lead_queries.fk_cascade_reasons, lead_queries.lead_targets_leads,
    lead_queries.reject_sample, lead_queries.leads_upsert_merge, lead_queries.lead_import_incremental,
    simple_import.simple_lead_import_report, joins.feed_party_full_join, joins.join_type_sweep,
    profiles.key_type_alignment, lookup_queries.parties_by_creation,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_shape(spark, data_dir, query):
    text = plan_text(query(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    # a window without a partition key would gather all rows into one task:
    # its specification then starts with the sort order
    assert not re.search(r"windowspecdefinition\([^,()]+ (ASC|DESC) NULLS", text)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    text = plan_text(lookup_queries.active_parties_read(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,A)]" in text
    assert "ReadSchema: struct<party_id:bigint,status:string,creation_date:timestamp>" in text


def test_range_read_pushes_each_range(spark, data_dir):
    text = plan_text(lookup_queries.parties_range_read(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("GreaterThanOrEqual(party_id,") == 10


def test_window_check_catches_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    text = plan_text(spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id"))))
    assert re.search(r"windowspecdefinition\([^,()]+ (ASC|DESC) NULLS", text)


def test_key_check_leaves_the_feed_in_place(spark, data_dir):
    text = plan_text(lead_queries.customer_fk_valid(spark, os.path.join(data_dir, "sf0.001")))
    assert "lead_feed.parquet" in text
    shuffled = set(re.findall(r"hashpartitioning\((\w+)#", text))
    assert not shuffled & {"customerId", "leadNumber", "feed_file", "__lk"}


def test_survivors_are_picked_without_moving_all_rows(spark):
    """Only rows that share a lead number are brought together. The rows are made up for the test."""
    from pyspark.sql import functions as F

    from feedgate.functions.typing import LEAD_FEED
    from feedgate.plans.lead_import import CANDIDATE, ROW, pick_survivors
    from feedgate.sources.staging import stage

    fields = [F.lit("1").cast(t).alias(c) for c, t in LEAD_FEED.fields if c != "leadNumber"]
    number = F.when(F.col("id") < 3, 0).otherwise(F.col("id")).cast("string").alias("leadNumber")
    rows = spark.range(100).select(F.col("id").alias(ROW), number, *fields, F.lit("a.csv").alias("feed_file"), F.col("id").alias("line_no"), F.lit(CANDIDATE).alias("outcome"))
    picked = pick_survivors(stage(rows, "rows"))
    assert sorted(r[ROW] for r in picked.where("outcome = 'duplicate'").collect()) == [1, 2]
    assert "hashpartitioning" not in plan_text(picked)


def test_numbers_are_read_off_the_sorted_rows(spark):
    from pyspark.sql import functions as F

    from feedgate.operators.numbering import number_rows

    assert "Exchange" not in plan_text(number_rows(spark.range(100), [F.col("id").desc()], "n"))


def test_merges_hold_only_typed_updates_and_inserts(spark):
    """The rows are made up for the test."""
    from feedgate.plans.lead_import import merged_rows

    rows = spark.createDataFrame([("1", 1, "insert"), ("2", 2, "update"), ("x", None, "malformed")], "raw_dealSize string, dealSize int, outcome string")
    assert sorted(map(tuple, merged_rows(rows).collect())) == [(1, "insert"), (2, "update")]
