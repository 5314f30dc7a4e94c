"""Input parallelism.

A large feed arrives as many files and row groups and is read by many
tasks. A small one may be a single row group, which Spark reads with one
task, and everything before the first shuffle would then run on one core.
Such an input is spread round-robin over the default parallelism; an input
that already has enough partitions is left alone, so large jobs pay nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small_input(df: DataFrame) -> DataFrame:
    """``df`` in at least as many partitions as there are cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def explode_copies(df: DataFrame, copies: str, chunk: int = 1_000_000) -> DataFrame:
    """One row per copy of each row, ``__copy`` numbering copies from 1.

    Rows stand for ``copies`` identical input rows. Expanding a row is a
    generator in one task; when some row stands for more than ``chunk``
    copies, rows are first cut into chunks of at most ``chunk`` copies and
    the chunks are spread over tasks by a shuffle, so one huge group of
    copies is written by many tasks. Checking the largest count reads one
    column, so ``df`` should be a staged table.
    """
    from pyspark.sql import functions as F

    biggest = df.agg(F.max(copies)).first()[0] or 0
    if biggest <= chunk:
        return df.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(copies).cast("bigint"))))
    n_chunks = F.floor((F.col(copies) - 1) / F.lit(chunk)).cast("bigint")
    parts = df.withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks)))
    parts = parts.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("__chunk")))
    lo = F.col("__chunk") * F.lit(chunk) + 1
    hi = F.least(F.col(copies).cast("bigint"), (F.col("__chunk") + 1) * F.lit(chunk))
    return parts.withColumn("__copy", F.explode(F.sequence(lo, hi))).drop("__chunk")
