"""Joins of valid simple-feed rows to the active recent party keys.

Left side: lead rows well formed under the simple schema (customerId,
primaryContactId long, dealSize int) with a lead number. Right side: the
party keys. The match is null-safe equality on the typed customer id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK
from feedgate.functions.typing import MALFORMED, SIMPLE_LEAD_FEED, type_feed
from feedgate.plans.lookups import party_keys
from feedgate.operators.lookup import find_hot_keys, fits_broadcast, lookup_join
from feedgate.sources.tables import read_feed, read_table

# The ten spellings Spark accepts for the join types used here.
JOIN_TYPES = ("inner", "outer", "full", "full_outer", "left", "left_outer",
              "right", "right_outer", "left_semi", "left_anti")


def _sides(spark: SparkSession, base: str):
    feed = read_feed(spark, base, "lead_feed").select("feed_file", "line_no", *SIMPLE_LEAD_FEED.names)
    left = (type_feed(feed, SIMPLE_LEAD_FEED)
            .filter(~F.col(MALFORMED) & F.col("leadNumber").isNotNull())
            .select("feed_file", "line_no", "leadNumber", "customerId"))
    right = party_keys(read_table(spark, base, "parties"), DEFAULT_CLOCK)
    return left, right


def _left_matched(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every left row with its matching party key or null (party keys are
    unique, so each row matches at most once). Hot customers are treated apart when
    the key set is too large to broadcast."""
    small = fits_broadcast(right)
    hot = [] if small else find_hot_keys(left, {"c": F.col("customerId")})["c"]
    joined = lookup_join(left, F.col("customerId"), right.withColumn("party_id_", F.col("party_id")),
                         "party_id", hot=hot, small=small)
    return joined.select("feed_file", "line_no", "leadNumber", "customerId", F.col("party_id_").alias("party_id"))


def _unmatched_right(left: DataFrame, right: DataFrame) -> DataFrame:
    """Party keys no left row names; left keys are de-duplicated first
    (map-side), so a hot customer is one row before the shuffle."""
    named = left.select(F.col("customerId").alias("party_id")).filter(F.col("party_id").isNotNull()).distinct()
    return right.join(named, "party_id", "left_anti").select(
        F.lit(None).cast("string").alias("feed_file"), F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("leadNumber"), F.lit(None).cast("bigint").alias("customerId"),
        "party_id")


def feed_party_join(spark: SparkSession, base: str, how: str) -> DataFrame:
    """The customer join under ``how`` (inner, left, right or full).

    Party keys are unique and never null, so null-safe equality is plain
    equality, and right and full joins are the skew-safe left join plus the
    party keys no feed row names. No join sends one customer's rows to a
    single task.
    """
    left, right = _sides(spark, base)
    matched = _left_matched(left, right)
    if how == "left":
        return matched
    inner = matched.filter(F.col("party_id").isNotNull())
    if how == "inner":
        return inner
    rest = _unmatched_right(left, right)
    if how == "right":
        return inner.unionByName(rest)
    if how == "full":
        return matched.unionByName(rest)
    raise ValueError(how)


def feed_party_inner_join(spark, base):
    """Pairs of valid simple-feed rows and active recent party keys matching on customer."""
    return feed_party_join(spark, base, "inner")


def feed_party_left_join(spark, base):
    """Every valid simple-feed row with its matching party key, or null."""
    return feed_party_join(spark, base, "left")


def feed_party_right_join(spark, base):
    """Every active recent party key with the feed rows naming it as customer, or nulls."""
    return feed_party_join(spark, base, "right")


def feed_party_full_join(spark, base):
    """Matching pairs, plus unmatched feed rows and unmatched party keys."""
    return feed_party_join(spark, base, "full")


def join_type_sweep(spark, base):
    """Rows produced by the customer join under each join-type spelling.

    Party keys are unique, so every count follows from three numbers: left
    rows, left rows with a match, and party keys no left row names. Those
    come from the skew-safe left join and one anti join, in one job.
    """
    left, right = _sides(spark, base)
    m = _left_matched(left, right).agg(
        F.count(F.lit(1)).alias("n_left"), F.count("party_id").alias("n_inner"))
    u = _unmatched_right(left, right).agg(F.count(F.lit(1)).alias("n_unmatched_right"))
    both = m.unionByName(
        u.select(F.lit(0).cast("bigint").alias("n_left"), F.lit(0).cast("bigint").alias("n_inner"),
                 F.col("n_unmatched_right")), allowMissingColumns=True)
    tot = both.agg(F.sum("n_left").alias("l"), F.sum("n_inner").alias("i"),
                   F.sum(F.coalesce("n_unmatched_right", F.lit(0))).alias("u"))
    counts = {
        "inner": F.col("i"), "outer": F.col("l") + F.col("u"), "full": F.col("l") + F.col("u"),
        "full_outer": F.col("l") + F.col("u"), "left": F.col("l"), "left_outer": F.col("l"),
        "right": F.col("i") + F.col("u"), "right_outer": F.col("i") + F.col("u"),
        "left_semi": F.col("i"), "left_anti": F.col("l") - F.col("i"),
    }
    pairs = F.array(*[F.struct(F.lit(t).alias("join_type"), counts[t].cast("bigint").alias("n_rows"))
                      for t in JOIN_TYPES])
    return tot.select(F.explode(pairs).alias("p")).select("p.join_type", "p.n_rows")
