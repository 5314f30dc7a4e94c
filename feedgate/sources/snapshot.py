"""Lookup snapshots.

A lookup key set (active parties, product groups with a US row, recent lead
numbers) is costly to compute from the source system. The first run writes
it as a self-describing Parquet snapshot; later runs read the snapshot
unless asked to refresh. Parquet keeps the column name and type, so a
snapshot reads back exactly as it was computed.

A key set too large to send to every executor is stored in buckets by its key.
Joins then bring the feed to the buckets and never shuffle the snapshot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedgate.sources.staging import write_completed


def lookup_snapshot(
    spark: SparkSession,
    path: str,
    loader: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """Read the snapshot at ``path``, writing it from ``loader()`` first if needed."""
    if refresh or not write_completed(spark, path):
        loader().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bucketed_snapshot(spark: SparkSession, path: str, loader: Callable[[], DataFrame], refresh: bool = False) -> DataFrame:
    """:func:`lookup_snapshot` of a one-column key set, stored in as many buckets as shuffles have partitions.

    Spark knows buckets only of tables, so the folder is registered as a table of this session's
    catalog. A session with another number of partitions writes a snapshot of its own.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{path}-{buckets}-buckets"
    table = f"snapshot_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    if refresh or not write_completed(spark, path):
        keys = loader()
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        keys.repartition(buckets, *keys.columns).write.mode("overwrite").option("path", path).bucketBy(buckets, *keys.columns).sortBy(*keys.columns).saveAsTable(table)
    elif not spark.catalog.tableExists(table):
        column = spark.read.parquet(path).schema[0]
        name = f"`{column.name}`"
        spark.sql(f"CREATE TABLE {table} ({name} {column.dataType.simpleString()}) USING parquet CLUSTERED BY ({name}) SORTED BY ({name}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table)
