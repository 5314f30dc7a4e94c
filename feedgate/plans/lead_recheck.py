"""Lead imports against the complete party master, and second imports of refused leads.

The daily import knows only the parties of its lookup table. The complete
master is far larger; checking against it costs more but refuses no lead for
a party that exists. It can serve a whole import, or only the leads that an
earlier import put into quarantine. Leads whose numbers are merely written in
another way can be repaired and imported, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK, instant
from feedgate.functions.typing import LEAD_FEED, parse_integer, raw_text
from feedgate.operators.sinks import csv_sink_overwrite
from feedgate.plans.lead_import import LeadImportResult, quarantine_rows, run_lead_import
from feedgate.sources.staging import new_path, stage
from feedgate.sources.tables import read_feed, read_table

UNKNOWN_KEY = ("unknown_customer", "unknown_contact", "unknown_product")


def lead_import_large_party_master(spark: SparkSession, base: str) -> DataFrame:
    """Run the full import with the complete party master; outcome and lead_id per feed row."""
    lookups = [read_table(spark, base, t) for t in ("party_master", "product_groups", "existing_leads")]
    return run_lead_import(spark, read_feed(spark, base, "lead_feed"), *lookups, new_path(spark, "lead-import-master")).outcomes


#: Numbers as people write them: blanks around, a dollar sign, commas before groups of three, zeros after the point.
WRITTEN_NUMBER = r"\A\p{IsWhite_Space}*([+-]?)\$?([0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.0+)?\p{IsWhite_Space}*\z"


def _target(out: str, run: int):
    """Writes the rows of one run beside those of the others."""
    return lambda df, table: df.write.mode("overwrite").parquet(f"{out}/targets/{table}/run={run}")


def import_again(spark: SparkSession, first: LeadImportResult, feed: DataFrame, parties: DataFrame, groups: DataFrame, existing: DataFrame, out: str) -> LeadImportResult:
    """Import rows that the ``first`` import refused; it goes on with that import's ids and knows the leads it inserted."""
    given = first.inserts.select(F.col("leadNumber").alias("lead_number"), instant(DEFAULT_CLOCK.as_of).alias("creation_date"), "lead_id")
    known = existing.select("lead_number", "creation_date").union(given.select("lead_number", "creation_date"))
    start = (given.agg(F.max("lead_id")).first()[0] or 0) + 1
    return run_lead_import(spark, feed, parties, groups, known, f"{out}/second", write_target=_target(out, 2), start_id=start)


def quarantine_reimport(spark: SparkSession, base: str) -> DataFrame:
    """Import a feed, then import its leads with unknown keys again with the complete party master.

    The second import continues the first one's ids and appends to its
    targets. What it accepts leaves the quarantine; what it refuses stays there
    with the new reason, beside the incomplete rows of the first import.
    """
    out = new_path(spark, "lead-reimport")
    groups, existing = read_table(spark, base, "product_groups"), read_table(spark, base, "existing_leads")
    first = run_lead_import(spark, read_feed(spark, base, "lead_feed"), read_table(spark, base, "parties"), groups, existing, f"{out}/first", write_target=_target(out, 1))
    refused = first.rows.where(F.col("outcome").isin(*UNKNOWN_KEY))
    refused = refused.select("feed_file", "line_no", "received_at", *raw_text(LEAD_FEED), F.col("outcome").alias("first_outcome"))
    second = import_again(spark, first, refused, read_table(spark, base, "party_master"), groups, existing, out)
    standing = quarantine_rows(first.rows.where("outcome = 'missing_required'")).union(quarantine_rows(second.rows.where(F.col("outcome").isin(*UNKNOWN_KEY))))
    csv_sink_overwrite(standing, f"{out}/quarantine")
    return second.rows.select("feed_file", "line_no", "leadNumber", "first_outcome", "outcome", "lead_id")


def read_written_numbers(rows: DataFrame) -> DataFrame:
    """``rows`` of feed text with numbers that only their writing makes unreadable as plain digits, and ``readable``.

    A field that can be read as it is stays. ``readable`` is false if any other is no
    number in :data:`WRITTEN_NUMBER`'s sense or too large for its type.
    """
    part = lambda c, i: F.regexp_extract(c, WRITTEN_NUMBER, i)
    plain = {c: F.concat(part(c, 1), F.regexp_replace(part(c, 2), ",", "")) for c, _ in LEAD_FEED.numeric}
    rows = rows.withColumns({c: F.when(parse_integer(c, kind).isNull() & F.col(c).rlike(WRITTEN_NUMBER), plain[c]).otherwise(F.col(c)) for c, kind in LEAD_FEED.numeric})
    readable = F.lit(True)
    for c, kind in LEAD_FEED.numeric:
        readable = readable & (F.col(c).isNull() | parse_integer(c, kind).isNotNull())
    return rows.withColumn("readable", readable)


def malformed_lead_repair(spark: SparkSession, base: str) -> DataFrame:
    """Import a feed, then import its malformed rows whose numbers can be read after all; one row per malformed row.

    Rows that stay unreadable remain in the format quarantine. Repaired rows leave it; those that
    are refused go to the second import's quarantine with their reason, the others to the targets.
    """
    out = new_path(spark, "lead-repair")
    lookups = [read_table(spark, base, t) for t in ("parties", "product_groups", "existing_leads")]
    first = run_lead_import(spark, read_feed(spark, base, "lead_feed"), *lookups, f"{out}/first", write_target=_target(out, 1))
    malformed = first.rows.where("outcome = 'malformed'")
    repaired = stage(read_written_numbers(malformed.select("feed_file", "line_no", "received_at", *raw_text(LEAD_FEED))), "repaired-leads")
    second = import_again(spark, first, repaired.where("readable").drop("readable"), *lookups, out)
    unreadable = repaired.where("not readable").withColumn("outcome", F.lit("malformed"))
    csv_sink_overwrite(unreadable.select("feed_file", "line_no", *LEAD_FEED.names, F.col("outcome").alias("reason")), f"{out}/quarantine")
    return second.outcomes.union(unreadable.select("feed_file", "line_no", "leadNumber", "outcome", F.lit(None).cast("bigint").alias("lead_id")))
