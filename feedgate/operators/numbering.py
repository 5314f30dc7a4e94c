"""Dense, gap-free numbering in a global order, computed in parallel.

A global ``row_number()`` runs in a single task. Instead the rows are range
partitioned on the order, the partition of each row is written down once
(range bounds come from sampling, so they must not be recomputed), the
rows per partition are counted, and each row gets its partition's offset
plus its position inside the sorted partition. Only one number per
partition reaches the driver. A ``weight`` column lets one row stand for
several identical copies, which then take consecutive numbers.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.sources.staging import stage

PART = "__part"
PLACE = "__place"
#: The low bits of ``monotonically_increasing_id`` hold a row's position in its partition.
PLACE_BITS = 33


def number_rows(
    df: DataFrame,
    order: list[Column],
    id_col: str,
    start: int = 1,
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col``: ``start`` + the row's position in ``order``.

    With ``weight``, a row of weight w takes the first of w consecutive
    numbers. Ties in ``order`` are numbered in an arbitrary but fixed way.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order)
    if weight is None:
        place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
        ranged = ranged.sortWithinPartitions(*order).withColumn(PLACE, place)
    ranged = ranged.withColumn(PART, F.spark_partition_id())
    staged = stage(ranged, "numbering")
    w = F.col(weight) if weight else F.lit(1)
    offset = _offset(staged, w)
    if offset is None:
        return staged.withColumn(id_col, F.lit(None).cast("bigint")).drop(PART, PLACE)
    if weight is None:
        return staged.withColumn(id_col, (offset + F.col(PLACE) + F.lit(start)).cast("bigint")).drop(PART, PLACE)
    within = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return staged.withColumn(
        id_col,
        (offset + F.sum(w).over(within) - w + F.lit(start)).cast("bigint"),
    ).drop(PART)


def _offset(staged: DataFrame, weight: Column) -> Column | None:
    """The sum of ``weight`` over all partitions before a row's own; None if there are no rows."""
    sizes = sorted(
        (r[PART], r["n"]) for r in staged.groupBy(PART).agg(F.sum(weight).alias("n")).collect()
    )
    offsets, acc = {}, 0
    for part, n in sizes:
        offsets[part] = acc
        acc += n
    if not offsets:
        return None
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in offsets.items()))[F.col(PART)]


def number_marked(ranged: DataFrame, mark: str, order: list[Column], id_col: str, start: int = 1) -> DataFrame:
    """Number the rows with a true ``mark`` of a table that is already range partitioned on ``order``; others get null.

    The rows are sorted where they are and written once.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    ranged = ranged.sortWithinPartitions(F.col(mark).desc(), *order).withColumn(PLACE, place)
    staged = stage(ranged.withColumn(PART, F.spark_partition_id()), "numbering")
    offset = _offset(staged, F.col(mark).cast("int"))
    number = F.lit(None) if offset is None else F.when(F.col(mark), offset + F.col(PLACE) + F.lit(start))
    return staged.withColumn(id_col, number.cast("bigint")).drop(PART, PLACE)
