"""Profiles of the import inputs: file sizes, null and format problems,
repeated keys, late files, approximate statistics and samples.

All are single aggregations with map-side partial aggregation, so a hot key
or a huge file collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.typing import LEAD_FEED, MALFORMED, is_bad_integer, parse_integer, type_feed
from feedgate.operators.lookup import KeySet, find_hot_keys, flag_member
from feedgate.operators.partitioning import explode_copies
from feedgate.sources.staging import stage
from feedgate.sources.tables import read_table

ACCEPTANCE_FIELDS = ("leadNumber", "customerId", "primaryContactId", "leadName", "PartyUsageCode", "productGroupId")


def _unpivot(row_df: DataFrame, names: list[str], value_cols: dict[str, list[str]], key: str) -> DataFrame:
    """Turn a one-row frame of ``<col><i>`` values into one row per name."""
    pairs = F.array(*[
        F.struct(F.lit(n).alias(key), *[F.col(f"{c}{i}").alias(c) for c in value_cols])
        for i, n in enumerate(names)
    ])
    return row_df.select(F.explode(pairs).alias("p")).select("p.*")


def feed_record_count(spark: SparkSession, base: str) -> DataFrame:
    """Per lead file: rows received, distinct line numbers and the last line."""
    feed = read_table(spark, base, "lead_feed")
    return feed.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("line_no").alias("n_lines"),
        F.max("line_no").alias("last_line"),
    )


def required_null_profile(spark, base):
    """Nulls per acceptance field among well-formed lead rows."""
    typed = type_feed(read_table(spark, base, "lead_feed"), LEAD_FEED).filter(~F.col(MALFORMED))
    names = list(ACCEPTANCE_FIELDS)
    row = typed.agg(*[F.sum(F.col(n).isNull().cast("bigint")).alias(f"n_null{i}") for i, n in enumerate(names)])
    out = _unpivot(row, names, {"n_null": []}, "field")
    return out.select("field", F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_null"))


def malformed_field_profile(spark, base):
    """Per typed field: rows where it breaks typing and its least bad text."""
    feed = read_table(spark, base, "lead_feed")
    fields = LEAD_FEED.numeric
    aggs = []
    for i, (n, t) in enumerate(fields):
        bad = is_bad_integer(n, t)
        aggs.append(F.sum(bad.cast("bigint")).alias(f"n_bad{i}"))
        aggs.append(F.min(F.when(bad, F.col(n))).alias(f"example{i}"))
    out = _unpivot(feed.agg(*aggs), [n for n, _ in fields], {"n_bad": [], "example": []}, "field")
    return out.select("field", F.coalesce(F.col("n_bad"), F.lit(0)).cast("bigint").alias("n_bad"), "example")


def cross_file_duplicate_leads(spark, base):
    """Lead numbers sent in more than one import file."""
    feed = read_table(spark, base, "lead_feed").filter(F.col("leadNumber").isNotNull())
    return (feed.groupBy("leadNumber")
            .agg(F.count_distinct("feed_file").alias("n_files"), F.count(F.lit(1)).alias("n_rows"),
                 F.min("feed_file").alias("first_file"))
            .filter(F.col("n_files") >= 2))


def existing_lead_number_repeats(spark, base):
    """Lead numbers stored more than once in the existing target."""
    ex = read_table(spark, base, "existing_leads")
    return (ex.groupBy("lead_number")
            .agg(F.count(F.lit(1)).alias("n"), F.min("lead_id").alias("first_lead_id"),
                 F.max("lead_id").alias("last_lead_id"), F.max("creation_date").alias("last_created"))
            .filter(F.col("n") >= 2))


def product_groups_without_us(spark, base):
    """Product groups with no US-language row, with the languages they have."""
    pg = read_table(spark, base, "product_groups")
    return (pg.groupBy("prod_group_id")
            .agg(F.max((F.col("language") == "US").cast("int")).alias("has_us"),
                 F.count_distinct("language").alias("n_languages"),
                 F.array_join(F.array_sort(F.collect_set("language")), ",").alias("languages"))
            .filter(F.coalesce(F.col("has_us"), F.lit(0)) == 0)
            .select("prod_group_id", "n_languages", "languages"))


# The date in a file name: the first run of exactly eight digits.
FILE_DATE = r"(?<![0-9])([0-9]{8})(?![0-9])"


def late_feed_files(spark, base, max_delay_hours: float = 24.0):
    """Lead and account files that arrived over a day after the date in their name."""
    def files(name, source):
        return (read_table(spark, base, name).groupBy("feed_file")
                .agg(F.min("received_at").alias("received_at"))
                .withColumn("source", F.lit(source)))
    both = files("lead_feed", "lead").unionByName(files("account_feed", "account"))
    day = F.try_to_timestamp(F.concat(F.regexp_extract("feed_file", FILE_DATE, 1), F.lit(" UTC")),
                             F.lit("yyyyMMdd z"))
    delay = (F.unix_micros("received_at") - F.unix_micros(day)) / F.lit(3.6e9)
    return (both.withColumn("delay_hours", delay.cast("double"))
            .filter(F.col("delay_hours") > max_delay_hours)
            .select("source", "feed_file", "received_at", "delay_hours"))


def existing_lead_orphan_parties(spark, base):
    """Existing leads whose customer or contact id is missing from the party master."""
    ex = read_table(spark, base, "existing_leads")
    roles = ex.select("lead_id", F.explode(F.array(
        F.struct(F.lit("customer").alias("role"), F.col("customer_id").alias("party_id")),
        F.struct(F.lit("contact").alias("role"), F.col("primary_contact_id").alias("party_id")),
    )).alias("r")).select("lead_id", "r.role", "r.party_id").filter(F.col("party_id").isNotNull())
    parties = read_table(spark, base, "parties")
    keys = KeySet(parties.select("party_id"), parties.count())
    hot = [] if keys.broadcastable() else find_hot_keys(roles, {"party_id": F.col("party_id")})["party_id"]
    flagged = flag_member(roles, F.col("party_id"), keys, "__known", hot=hot)
    return flagged.filter(~F.col("__known")).select("lead_id", "role", "party_id")


def key_type_alignment(spark, base):
    """Text customer ids read as 64-bit keys and matched against all parties."""
    feed = read_table(spark, base, "lead_feed").select("feed_file", "line_no", "customerId")
    rows = feed.groupBy("feed_file", "line_no", "customerId").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("customer_key", parse_integer("customerId", "long"))
    parties = read_table(spark, base, "parties")
    keys = KeySet(parties.select("party_id"), parties.count())
    hot = [] if keys.broadcastable() else find_hot_keys(feed, {"k": parse_integer("customerId", "long")})["k"]
    flagged = stage(flag_member(rows, F.col("customer_key"), keys, "matched", hot=hot), "key-alignment")
    return (explode_copies(flagged, "copies")
            .select("feed_file", "line_no", "customerId", "customer_key", "matched"))


def approx_distinct_customers_by_file(spark, base, rsd: float = 0.01):
    """HyperLogLog++ estimate of distinct customer id texts per lead file."""
    feed = read_table(spark, base, "lead_feed")
    return feed.groupBy("feed_file").agg(
        F.approx_count_distinct("customerId", rsd=rsd).cast("double").alias("distinct_customers"))


def approx_deal_size_quantiles(spark, base, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000):
    """Approximate quantiles of typed deal size over well-formed rows."""
    typed = type_feed(read_table(spark, base, "lead_feed"), LEAD_FEED).filter(~F.col(MALFORMED))
    qs = list(quantiles)
    row = typed.agg(F.percentile_approx("dealSize", qs, accuracy).alias("v"))
    return row.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("bigint").alias("value"))


def heavy_hitter_customers(spark, base, min_share: float = 0.045):
    """Customer ids holding at least ``min_share`` of all lead rows.

    Counting per key is partially aggregated, so the hot keys themselves
    cost nothing extra; only the one total reaches the driver.
    """
    feed = read_table(spark, base, "lead_feed")
    total = feed.count()
    if total == 0:
        return feed.select(F.col("customerId"), F.lit(0.0).alias("share")).limit(0)
    counts = feed.filter(F.col("customerId").isNotNull()).groupBy("customerId").agg(F.count(F.lit(1)).alias("n"))
    return (counts.withColumn("share", (F.col("n") / F.lit(float(total))).cast("double"))
            .filter(F.col("share") >= min_share).select("customerId", "share"))


def feed_row_sample(spark, base, fraction: float = 0.01, seed: int = 42):
    """A Bernoulli sample of lead rows: each row kept with probability ``fraction``."""
    return read_table(spark, base, "lead_feed").sample(withReplacement=False, fraction=fraction, seed=seed)
