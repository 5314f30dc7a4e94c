"""CSV import files.

Import files are headered CSV bound to a declared schema by position. The
reader turns them into the same text-field layout as an already split feed
(``feed_file``, ``line_no``, ``received_at`` and one text column per
field), so every import job runs unchanged on either.

Whether a row is malformed must not depend on which columns a query later
reads: Spark's CSV parser skips unread columns, and with them the check of
the field count. The scan therefore parses every field as text together with
the corrupt-record column and writes that once to the staging area; typing
then happens on the staged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.inference import narrowest_type, value_counts
from feedgate.functions.typing import FeedSchema
from feedgate.operators.attach import broadcast_if_small
from feedgate.sources.lines import numbered_lines
from feedgate.sources.staging import stage

CORRUPT = "_corrupt_record"


def line_count(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines per file, header and blank lines included."""
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("feed_file"))
    return lines.groupBy("feed_file").agg(F.count(F.lit(1)).alias("n_lines"))


def csv_text_scan(spark: SparkSession, path: str, schema: FeedSchema) -> DataFrame:
    """Every record of the CSV files as text fields, staged once.

    ``line_no`` is the physical line of the file, also where many tasks read it. The
    first line that is not blank is the header; other blank lines are skipped.
    ``_corrupt_record`` holds the raw line of a record with the wrong number
    of fields. An empty field, bare or quoted, is null: CSV text cannot tell an
    empty value from a missing one. ``received_at`` is the file's modification time.
    """
    lines = numbered_lines(spark, path).where(F.col("line").rlike(r"\S"))
    headers = lines.groupBy("path").agg(F.min("line_no").alias("header"))
    records = lines.join(broadcast_if_small(headers), "path").where("line_no > header")
    fields = ", ".join(f"`{n}` string" for n in (*schema.names, CORRUPT))
    parsed = F.from_csv("line", fields, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "nullValue": ""})
    return stage(records.select("feed_file", "line_no", "received_at", parsed.alias("record")).select("feed_file", "line_no", "received_at", "record.*"), "csv-feed")


def csv_inferred_scan(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with the narrowest type that suits every column in all files (lookup key sets kept as CSV).

    A column is int, bigint, double or string; one without any value is string.
    """
    text = spark.read.csv(path, header=True)
    counts = text.agg(*[value_counts(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(text.columns)])
    types = counts.select(*[F.coalesce(narrowest_type(F.col(f"c{i}")), F.lit("string")) for i in range(len(text.columns))]).first()
    return text.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in zip(text.columns, types, strict=True)])
