"""The full lead import straight from uploaded CSV files.

An upload is one row with the whole content of a file. Its lines are
numbered as they stand, so every outcome and every quarantined record points
to the line that an editor shows, and a bad line is kept exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.inference import COUNTS, narrowest_type, value_counts
from feedgate.functions.typing import LEAD_FEED, FeedSchema, malformed_flag
from feedgate.plans.lead_import import run_lead_import
from feedgate.sources.csv import CORRUPT
from feedgate.sources.staging import new_path, stage
from feedgate.sources.tables import read_feed, read_table

LINE_END = r"\r\n|\r|\n"
#: A field with the comma before it; commas in double quotes belong to the field.
FIELD = r',("[^"]*"(?=,|\z)|[^,]*)'


def file_fields(files: DataFrame) -> DataFrame:
    """(feed_file, line_no, received_at, line, fields) of every record of CSV files (file_name, received_at, content).

    Lines of white space alone are skipped, and the first other line of a file is
    its header. Empty fields are null. Files that are null, empty or only a header have no records.
    """
    lines = F.transform(F.split("content", LINE_END), lambda x, i: F.struct((i + 1).cast("bigint").alias("line_no"), x.alias("line")))
    filled = F.filter(lines, lambda s: s["line"].rlike(r"\S"))
    rows = files.select(F.col("file_name").alias("feed_file"), "received_at", filled.alias("filled"))
    rows = rows.select("feed_file", "received_at", F.explode(F.slice("filled", F.lit(2), F.greatest(F.size("filled"), F.lit(1)))).alias("r"))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("r.line")), F.lit(FIELD), F.lit(1))
    bare = F.transform(fields, lambda x: F.nullif(F.regexp_replace(x, r'\A"([^"]*)"\z', "$1"), F.lit("")))
    return rows.select("feed_file", "r.line_no", "received_at", "r.line", bare.alias("fields"))


def file_records(files: DataFrame, schema: FeedSchema = LEAD_FEED) -> DataFrame:
    """The records of CSV files (see :func:`file_fields`) as a feed of text fields.

    A record with a wrong number of fields, or a number that cannot be read, has
    its whole line in ``_corrupt_record``.
    """
    rows = file_fields(files).select("feed_file", "line_no", "received_at", "line", F.size("fields").alias("n"), *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(schema.names)])
    bad = (F.col("n") != len(schema.names)) | malformed_flag(schema)
    return rows.select("feed_file", "line_no", "received_at", *schema.names, F.when(bad, F.col("line")).alias(CORRUPT))


def lead_import_from_csv(spark: SparkSession, base: str) -> DataFrame:
    """Run the full import over all uploaded files as one feed; one row per record."""
    feed = file_records(read_feed(spark, base, "lead_files"))
    lookups = [read_table(spark, base, t) for t in ("parties", "product_groups", "existing_leads")]
    rows = run_lead_import(spark, feed, *lookups, new_path(spark, "lead-file-import")).rows
    number = F.when(F.col("outcome") != "malformed", F.col("leadNumber")).alias("leadNumber")
    return rows.select(F.col("feed_file").alias("file_name"), "line_no", number, "outcome", "lead_id", F.col(CORRUPT).alias("raw_line"))


def lead_files_inferred_types(spark: SparkSession, base: str) -> DataFrame:
    """The type of every column of every uploaded file, beside the type that suits all files.

    Columns go by position; records with a wrong number of fields say nothing about them.
    """
    files, names = read_feed(spark, base, "lead_files"), LEAD_FEED.names
    records = file_fields(files).where(F.size("fields") == len(names))
    counted = records.groupBy(F.col("feed_file").alias("file_name")).agg(*[value_counts(F.get("fields", F.lit(i))).alias(c) for i, c in enumerate(names)])
    none = F.struct(*[F.lit(0).cast("bigint").alias(n) for n in COUNTS])
    columns = F.array(*[F.struct(F.lit(c).alias("field"), F.coalesce(c, none).alias("counts")) for c in names])
    per_file = stage(files.select("file_name").join(counted, "file_name", "left").select("file_name", F.explode(columns).alias("c")).select("file_name", "c.*"), "file-types")
    overall = per_file.groupBy("field").agg(F.struct(*[F.sum(f"counts.{n}").alias(n) for n in COUNTS]).alias("all"))
    rows = per_file.join(F.broadcast(overall), "field")
    return rows.select("file_name", "field", narrowest_type(F.col("counts")).alias("file_type"), narrowest_type(F.col("all")).alias("feed_type"), "counts.n_values", "counts.n_integers", "counts.n_numbers")
