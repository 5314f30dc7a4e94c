"""Adding lookup columns to rows whose keys may be badly skewed.

A shuffle join sends every row of one key to one task. When a single key can
hold a third of all rows, that task decides how long the job takes. Here a
lookup of a checked size is broadcast, so the rows stay where they are. For a
larger lookup the keys that would overfill a task are found first; there are
at most as many as there are shuffle partitions, so their lookup rows are
broadcast, and only the remaining keys are joined by a shuffle. Rows that
need nothing from that shuffle (hot keys and null keys) are dealt over all
tasks by their content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup, in bytes of text, that is sent whole to every executor.
BROADCAST_BYTES = 32 << 20


def text_bytes(df: DataFrame) -> int:
    """Size of a small or staged table: the bytes of all values written as text."""
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(16))
    return df.agg(F.sum(width.cast("bigint"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``limit`` bytes, else unchanged."""
    return F.broadcast(df) if text_bytes(df) <= limit else df


def overfull_keys(df: DataFrame, key: str) -> list:
    """Keys with more rows than an even share of one shuffle partition.

    At most as many keys as partitions can be that frequent, so the list is
    bounded. Only partially aggregated counts are shuffled.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = df.count() / parts
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    return [r[0] for r in counts.where(F.col("count") > F.lit(max(share, 1.0))).collect()]


def attach(df: DataFrame, key: str, lookup: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Left join of ``df`` to ``lookup``, which has one row for each ``key``.

    Every row of ``df`` comes back once, with the lookup's other columns null
    where the key is null or unknown. Both tables are read more than once, so
    they should be staged or cheap to read.
    """
    if text_bytes(lookup) <= limit:
        return df.join(F.broadcast(lookup), key, "left")
    return attach_dealt(df, key, lookup, overfull_keys(df, key))


def attach_dealt(df: DataFrame, key: str, lookup: DataFrame, hot: list, spread: Sequence[str] | None = None) -> DataFrame:
    """:func:`attach` for a lookup of any size, given the keys that would overfill a task.

    A lookup that is stored in buckets by a whole number or text stays where it is.
    Hot and null keys are dealt by the columns ``spread``, by default all of them. Every column named there
    is read and shuffled even if nobody reads it later, so wide rows should name few.
    """
    added = [c for c in lookup.columns if c != key]
    packed = lookup.select(F.col(key).alias("__key"), F.struct(*added).alias("__cold"))
    rows = df
    direct = F.lit(None).cast(packed.schema["__cold"].dataType)
    is_hot = F.lit(False)
    if hot:
        is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
        few = packed.where(F.col("__key").isin(hot)).select(F.col("__key").alias("__hot_key"), F.col("__cold").alias("__hot"))
        rows = rows.join(F.broadcast(few), F.col(key) == F.col("__hot_key"), "left").drop("__hot_key")
        direct = F.col("__hot")
    join = F.when(~is_hot, F.col(key))
    deal, kind = F.xxhash64(*(spread or df.columns)), dict(rows.dtypes)[key]
    if kind in ("bigint", "string"):
        # rows that need nothing from the shuffle go by a made-up key, and what they might find under it is ignored
        rows = rows.withColumn("__shuffle", F.coalesce(join, deal.cast(kind))).withColumn("__joined", join.isNotNull())
        same, looked_up = F.col("__shuffle") == F.col("__key"), F.col("__joined")
    else:
        rows = rows.withColumn("__join", join)
        looked_up = F.col("__join").isNotNull()
        rows = rows.withColumn("__deal", F.when(F.col("__join").isNull(), deal).otherwise(F.lit(0)))
        packed = packed.withColumn("__zero", F.lit(0).cast("bigint"))
        same = (F.col("__join") == F.col("__key")) & (F.col("__deal") == F.col("__zero"))
    found = rows.join(packed, same, "left").withColumn("__value", F.when(looked_up, F.col("__cold")).otherwise(direct))
    return found.select(*df.columns, *[F.col(f"__value.{c}").alias(c) for c in added])
