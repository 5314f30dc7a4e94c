"""Relational sources and targets over JDBC.

These wrap Spark's JDBC data source. Reads push filters and column choice
into the database; range reads split a table over a numeric key bounded by
its real minimum and maximum; writes append with a capped number of
connections. Spark commits JDBC writes per partition, so a write is not
atomic; ``feedgate.plans.targets.load_targets_to_database`` loads all or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _reader(spark: SparkSession, url: str, props: dict[str, str] | None, fetchsize: int):
    r = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetchsize))
    for k, v in (props or {}).items():
        r = r.option(k, v)
    return r


def jdbc_query_scan(spark, url, sql, props=None, fetchsize=10000) -> DataFrame:
    """Result of a query run by the database."""
    return _reader(spark, url, props, fetchsize).option("query", sql).load()


def jdbc_table_scan(spark, url, table, columns=None, where=None, props=None, fetchsize=10000):
    """Table read; the projection and filter are pushed to the database."""
    df = _reader(spark, url, props, fetchsize).option("dbtable", table).load()
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    return df


def jdbc_partitioned_scan(spark, url, table, column, num_partitions=10, props=None, fetchsize=10000):
    """Parallel read in ranges of a numeric key, bounded by its min and max."""
    bounds = (
        _reader(spark, url, props, fetchsize)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return jdbc_table_scan(spark, url, table, props=props, fetchsize=fetchsize)
    return (
        _reader(spark, url, props, fetchsize)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(int(bounds["hi"]) + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def jdbc_append(df: DataFrame, url: str, table: str, num_partitions: int = 10,
                batchsize: int = 1000, props: dict[str, str] | None = None) -> None:
    """Append rows over at most ``num_partitions`` connections."""
    w = (
        df.write.format("jdbc").mode("append")
        .option("url", url).option("dbtable", table)
        .option("numPartitions", str(num_partitions)).option("batchsize", str(batchsize))
    )
    for k, v in (props or {}).items():
        w = w.option(k, v)
    w.save()


def key_ranges(df: DataFrame, column: str, num_ranges: int) -> list[tuple[int, int]]:
    """Half-open ranges [lo, hi) of a numeric key covering its min..max."""
    b = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if b is None or b["lo"] is None:
        return []
    lo, hi = int(b["lo"]), int(b["hi"]) + 1
    step = max(1, -(-(hi - lo) // num_ranges))
    return [(lo + i * step, min(hi, lo + (i + 1) * step)) for i in range(num_ranges) if lo + i * step < hi]
