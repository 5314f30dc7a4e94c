"""Membership checks and lookups against key sets, safe under skew.

A feed is checked against a lookup whose key is unique (parties, product
groups, recent lead numbers). A lookup with a proven bound on its size is
broadcast, and the feed stays where it is. Otherwise the few keys that would
overfill a task are found with one partially aggregated pass; their lookup
rows are broadcast, the other keys are joined by a shuffle, and rows with hot
or null keys are dealt over all tasks by their content
(:mod:`feedgate.operators.attach`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.operators.attach import BROADCAST_BYTES, attach_dealt, text_bytes
from feedgate.sources.staging import stage

#: Bytes that a key of fixed width takes in a broadcast table.
KEY_BYTES = 24
#: Bytes that a group of packed keys takes there.
GROUP_BYTES = 32
#: A task holds this many rows of one key without trouble; below it no hot key is looked for.
EASY_ROWS_PER_TASK = 50_000


def find_hot_keys(df: DataFrame, keys: dict[str, Column]) -> dict[str, list]:
    """Values with more rows than an even share of one shuffle partition, per named key expression.

    At most as many values as partitions can be that frequent, so what
    reaches the driver is bounded. One job counts the rows (a metadata read for
    a Parquet table) and one finds the frequent values from sketches of a
    fixed size, so that no keys are shuffled. Their counts are off by less than a tenth of a share. Where
    an even share is a small number of rows, no key is worth treating apart.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = df.count() / parts
    if share < EASY_ROWS_PER_TASK:
        return {n: [] for n in keys}
    tracked = min(max(10_000, 40 * parts), 1_000_000)
    texts = df.select(*[k.cast("string").alias(f"k{i}") for i, k in enumerate(keys.values())])
    tops = texts.agg(*[F.expr(f"approx_top_k(k{i}, {min(parts + 1, tracked)}, {tracked})").alias(f"k{i}") for i in range(len(keys))]).first()
    return {n: [r["item"] for r in top or [] if r["item"] is not None and r["count"] > share] for n, top in zip(keys, tops)}


def _typed(values: Sequence, dtype: str) -> list:
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return [int(v) for v in values]
    return list(values)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Whether the measured bytes of a lookup are few enough to send it to every executor."""
    return text_bytes(lookup) <= BROADCAST_BYTES


def lookup_join(df: DataFrame, key: Column, lookup: DataFrame, lookup_key: str, hot: Sequence | None = None, small: bool = False,
                spread: Sequence[str] | None = None) -> DataFrame:
    """Left join of ``df`` to a lookup that is unique on ``lookup_key``.

    Every row of ``df`` appears exactly once, with the lookup columns null
    when the key is null or unmatched; the lookup key comes back as
    ``__rk``. ``small`` says that the lookup's size is known to be fit for a
    broadcast. Otherwise ``hot`` lists the keys that would overfill a task, and
    their rows are dealt over the tasks by the columns ``spread`` (all by default).
    """
    right = lookup.withColumnRenamed(lookup_key, "__rk")
    if small:
        return df.join(F.broadcast(right), key == F.col("__rk"), "left")
    rows = df.withColumn("__lk", key)
    right = right.withColumn("__lk", F.col("__rk"))
    return attach_dealt(rows, "__lk", right, _typed(hot or [], dict(rows.dtypes)["__lk"]), spread).drop("__lk")


@dataclass
class KeySet:
    """A one-column set of lookup keys and a proven bound on its size.

    ``max_rows`` is an upper bound on the number of keys (for example the
    row count of the unfiltered source table), or None when unknown. Only a
    set whose bound is at most the broadcast limit is ever broadcast.
    """

    df: DataFrame
    max_rows: int | None = None
    _text_bytes: int | None = None
    _packed: DataFrame | None = None
    _packed_rows: int | None = None

    def broadcastable(self) -> bool:
        """Whether the keys are proven to fit a broadcast: by their number if they
        have a fixed width, by their measured bytes if they are text. Whole numbers
        that are too many one by one may still fit when they are packed."""
        if self.max_rows is None:
            return False
        kind = dict(self.df.dtypes)[self.df.columns[0]]
        if kind != "string":
            return self.max_rows * KEY_BYTES <= BROADCAST_BYTES or (kind == "bigint" and self.packed() is not None)
        if self._text_bytes is None:
            self._text_bytes = text_bytes(self.df)
        return self._text_bytes <= BROADCAST_BYTES

    def packed(self) -> DataFrame | None:
        """Keys that are too many to broadcast one by one as ``__group`` and a bit for each of its 64 numbers, or None.

        The nearer the keys lie to each other, the fewer groups there are. Where even those are too many, the result is None.
        """
        if self.max_rows is None or self.max_rows * KEY_BYTES <= BROADCAST_BYTES or BROADCAST_BYTES <= 0:
            return None
        if self._packed is None:
            key = F.col(self.df.columns[0])
            bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), _place(key))).alias("__bits")
            self._packed = stage(self.df.filter(key.isNotNull()).groupBy(_group(key).alias("__group")).agg(bits), "packed-keys")
            self._packed_rows = self._packed.count()
        return self._packed if self._packed_rows * GROUP_BYTES <= BROADCAST_BYTES else None


def _group(key: Column) -> Column:
    return F.shiftright(key, 6)


def _place(key: Column) -> Column:
    return key.bitwiseAND(F.lit(63).cast("bigint")).cast("int")


def flag_member(
    df: DataFrame,
    key: Column,
    keys: "DataFrame | KeySet",
    flag: str,
    hot: Sequence | None = None,
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Add boolean ``flag``: the key is non-null and present in ``keys``.

    ``keys`` has one column; repeated keys are collapsed so they never
    multiply rows. A :class:`KeySet` that is proven small, packed or not, is broadcast
    (no shuffle of ``df`` at all); otherwise the join is a shuffle join with
    hot and null keys dealt over all tasks by the columns ``spread``.
    """
    ks = keys if isinstance(keys, KeySet) else KeySet(keys)
    kcol = ks.df.columns[0]
    if dict(ks.df.dtypes)[kcol] == "bigint" and ks.broadcastable() and ks.packed() is not None:
        number = key.cast("bigint")
        out = df.join(F.broadcast(ks.packed()), _group(number) == F.col("__group"), "left")
        hit = F.call_function("getbit", F.col("__bits"), _place(number)) == 1
        return out.withColumn(flag, F.coalesce(hit, F.lit(False))).drop("__group", "__bits")
    marker = ks.df.select(F.col(kcol).alias("__key")).distinct().withColumn("__hit", F.lit(True))
    if ks.broadcastable():
        out = df.join(F.broadcast(marker), key == F.col("__key"), "left").drop("__key")
    else:
        out = lookup_join(df, key, marker, "__key", hot=hot, spread=spread)
    return out.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop("__hit", "__rk")
