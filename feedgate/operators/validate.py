"""Schema-independent validation operators.

These are the building blocks the import jobs are made of, for feeds with
any schema: split rows that fail typing, split rows missing a key, keep or
reject rows by membership of a key set, keep one row per business key and
name the rows that lost, and run SQL over a named stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.ordering import nulls_last_struct
from feedgate.functions.typing import MALFORMED, FeedSchema, type_feed
from feedgate.operators.lookup import KeySet, flag_member, lookup_join
from feedgate.sources.csv import csv_text_scan


def csv_typed_scan(spark: SparkSession, path: str, schema: FeedSchema) -> DataFrame:
    """CSV files typed by ``schema``; ``is_malformed`` marks rows that fail."""
    return type_feed(csv_text_scan(spark, path, schema), schema)


def split_malformed(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed rows, malformed rows) of a frame typed by ``type_feed``."""
    return typed.filter(~F.col(MALFORMED)), typed.filter(F.col(MALFORMED))


def split_null_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows with the key, rows whose key is null); a lone space is a value."""
    return df.filter(F.col(key).isNotNull()), df.filter(F.col(key).isNull())


def fk_valid(df: DataFrame, key: Column | str, keys: DataFrame | KeySet, **kw) -> DataFrame:
    """Rows whose key is in the key set; repeated keys never multiply rows."""
    k = F.col(key) if isinstance(key, str) else key
    return flag_member(df, k, keys, "__ok", **kw).filter(F.col("__ok")).drop("__ok")


def fk_orphans(df: DataFrame, key: Column | str, keys: DataFrame | KeySet, **kw) -> DataFrame:
    """Rows whose key is null or not in the key set."""
    k = F.col(key) if isinstance(key, str) else key
    return flag_member(df, k, keys, "__ok", **kw).filter(~F.col("__ok")).drop("__ok")


def _ranked(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows with ``__survivor``: one least row of each key group by ``order``
    (ascending, nulls last). Identical rows are first collapsed with a
    count; distinct rows are totally ordered by ``order`` then all columns,
    so exactly one row survives. The least row per key is a partially
    aggregated ``min`` joined back by key, so a huge key group is never a
    single window partition."""
    cols = df.columns
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    rank = F.struct(nulls_last_struct(list(order)).alias("o"), nulls_last_struct(cols).alias("a"))
    rows = rows.withColumn("__rank", rank)
    kcol = F.struct(*[F.col(k) for k in keys])
    best = rows.groupBy(kcol.alias("__key")).agg(F.min("__rank").alias("__best"))
    joined = lookup_join(rows, kcol, best, "__key")
    first = F.coalesce(F.col("__best").eqNullSafe(F.col("__rank")), F.lit(False))
    out = joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return out.withColumn("__survivor", first & (F.col("__copy") == 1)).select(*cols, "__survivor")


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the least by ``order`` (default: the other columns)."""
    order = order or [c for c in df.columns if c not in keys]
    return _ranked(df, keys, order).filter(F.col("__survivor")).drop("__survivor")


def duplicate_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """The rows ``dedup_by_key`` drops: n rows of one key give n - 1."""
    order = order or [c for c in df.columns if c not in keys]
    return _ranked(df, keys, order).filter(~F.col("__survivor")).drop("__survivor")


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
