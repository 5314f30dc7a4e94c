"""Run reports and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def outcome_counts(
    df: DataFrame,
    outcomes: Sequence[str],
    outcome_col: str = "outcome",
    weight: Column | None = None,
    name: str = "outcome",
) -> DataFrame:
    """One row per listed outcome, zero included, with its (weighted) row count.

    A single global aggregate with map-side partial sums, then an unpivot;
    no join and no shuffle of rows.
    """
    w = weight if weight is not None else F.lit(1)
    sums = df.agg(*[
        F.sum(F.when(F.col(outcome_col) == o, w).otherwise(0)).cast("bigint").alias(f"c{i}")
        for i, o in enumerate(outcomes)
    ])
    pairs = F.array(*[
        F.struct(F.lit(o).alias(name), F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint").alias("n"))
        for i, o in enumerate(outcomes)
    ])
    return sums.select(F.explode(pairs).alias("p")).select(f"p.{name}", "p.n")


def first_rows_per_group(
    df: DataFrame, group: str, order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    Each task first keeps only its own top ``n`` per group, so a huge
    group never reaches the window whole; the window then ranks at most
    ``n`` rows per group per input partition.
    """
    w = Window.partitionBy(group).orderBy(*order)
    local = df.withColumn("__pid", F.spark_partition_id())
    local_w = Window.partitionBy(group, "__pid").orderBy(*order)
    pre = local.withColumn("__r", F.row_number().over(local_w)).filter(F.col("__r") <= n)
    return (
        pre.drop("__r", "__pid")
        .withColumn(rank_col, F.row_number().over(w))
        .filter(F.col(rank_col) <= n)
    )
