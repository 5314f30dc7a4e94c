"""The simple lead import.

Reads the first eight fields of the lead feed, drops malformed rows, then
rows without a lead number, then rows whose customer is not an active,
recent party (a null customer never matches), and loads the rest as they
are, without de-duplication. ``LEAD_ID`` numbers the loaded rows in the
order of their eight typed fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK, SIMPLE_IMPORT_AUDIT, Audit, Clock
from feedgate.functions.typing import MALFORMED, SIMPLE_LEAD_FEED, parse_integer, raw_text, type_feed
from feedgate.operators.lookup import KeySet, find_hot_keys, flag_member
from feedgate.operators.numbering import number_rows
from feedgate.operators.partitioning import explode_copies
from feedgate.operators.report import outcome_counts
from feedgate.operators.sinks import csv_sink_append, csv_sink_overwrite
from feedgate.plans.lookups import party_keys
from feedgate.sources.staging import new_path, stage
from feedgate.sources.tables import read_feed, read_table

SIMPLE_OUTCOMES = ("malformed", "missing_lead_number", "unknown_customer", "loaded")
LOCATION = ["feed_file", "line_no"]


def classify_simple(feed: DataFrame, parties: DataFrame, clock: Clock = DEFAULT_CLOCK) -> DataFrame:
    """One row per distinct row of the eight fields, with ``copies`` and ``outcome``."""
    cols = ["feed_file", "line_no", "received_at", *SIMPLE_LEAD_FEED.names]
    keys = KeySet(party_keys(parties, clock), parties.count())
    hot = {} if keys.broadcastable() else find_hot_keys(feed, {"customerId": parse_integer("customerId", "long")})
    rows = feed.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    rows = type_feed(rows, SIMPLE_LEAD_FEED)
    early = F.when(F.col(MALFORMED), "malformed").when(F.col("leadNumber").isNull(), "missing_lead_number")
    rows = rows.withColumn("early", early)
    rows = flag_member(rows, F.when(F.col("early").isNull(), F.col("customerId")), keys,
                       "customer_ok", hot=hot.get("customerId"))
    outcome = F.coalesce(F.col("early"),
                         F.when(F.col("customer_ok"), "loaded").otherwise("unknown_customer"))
    return rows.withColumn("outcome", outcome)


def expand(rows: DataFrame, staged: bool = False) -> DataFrame:
    """One row per feed row; copies of a numbered row take consecutive ids."""
    if staged:
        out = explode_copies(rows, "copies")
    else:
        out = rows.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    if "LEAD_ID" in rows.columns:
        out = out.withColumn("LEAD_ID", F.col("LEAD_ID") + F.col("__copy") - 1)
    return out.drop("__copy")


def number_loaded(rows: DataFrame, start: int = 1) -> DataFrame:
    order = [F.col(n).asc_nulls_last() for n in SIMPLE_LEAD_FEED.names] + [
        F.col("feed_file").asc(), F.col("line_no").asc(), F.col("received_at").asc()]
    loaded = rows.filter(F.col("outcome") == "loaded")
    return number_rows(loaded, order, "LEAD_ID", start=start, weight="copies")


def simple_lead_rows(numbered: DataFrame, audit: Audit = SIMPLE_IMPORT_AUDIT) -> DataFrame:
    return expand(numbered, staged=True).select(
        F.col("leadNumber").alias("LEAD_NUMBER"),
        F.col("customerId").alias("CUSTOMER_ID"),
        F.col("primaryContactId").alias("PRIMARY_CONTACT_ID"),
        F.col("leadName").alias("LEAD_NAME"),
        F.col("dealSize").alias("DEAL_SIZE"),
        "city", "state", "LEAD_ID", *audit.columns(),
    )


def run_simple_import(spark: SparkSession, feed: DataFrame, parties: DataFrame, out_dir: str,
                      clock: Clock = DEFAULT_CLOCK, audit: Audit = SIMPLE_IMPORT_AUDIT,
                      write_target=None) -> DataFrame:
    """Quarantine malformed rows, null lead numbers and unknown customers, then
    append the loaded rows to the leads target. Returns the loaded rows."""
    out = out_dir.rstrip("/")
    rows = stage(classify_simple(feed, parties, clock), "simple-classified")
    per_row = expand(rows, staged=True)
    q = lambda o: per_row.filter(F.col("outcome") == o).select(
        *LOCATION, *raw_text(SIMPLE_LEAD_FEED), F.col("outcome").alias("reason"))
    csv_sink_overwrite(q("malformed"), f"{out}/quarantine/format")
    csv_sink_overwrite(q("missing_lead_number"), f"{out}/quarantine/invalid")
    csv_sink_append(q("unknown_customer"), f"{out}/quarantine/invalid")
    loaded = simple_lead_rows(number_loaded(rows), audit)
    if write_target is None:
        loaded.write.mode("append").parquet(f"{out}/targets/leads")
        return spark.read.parquet(f"{out}/targets/leads")
    write_target(loaded, "leads")
    return loaded


def _inputs(spark, base):
    return read_feed(spark, base, "lead_feed"), read_table(spark, base, "parties")


def simple_lead_import(spark: SparkSession, base: str) -> DataFrame:
    """Run the simple import into a fresh folder; the rows loaded into leads."""
    feed, parties = _inputs(spark, base)
    return run_simple_import(spark, feed, parties, new_path(spark, "simple-import"))


def simple_lead_import_rejects(spark, base):
    """Refused rows of the simple import with their first reason."""
    rows = expand(stage(classify_simple(*_inputs(spark, base)), "simple-classified"), staged=True)
    return rows.filter(F.col("outcome") != "loaded").select(
        *LOCATION, "leadNumber", F.col("outcome").alias("reason"))


def simple_lead_import_report(spark, base):
    """Feed rows per outcome of the simple import, all four present."""
    rows = classify_simple(*_inputs(spark, base))
    return outcome_counts(rows, SIMPLE_OUTCOMES, weight=F.col("copies"))
