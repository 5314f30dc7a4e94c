"""Text files as numbered lines, with each large file read by many tasks.

A task reads a block of a file and knows where its lines stand in the block,
but not how many lines the blocks before it have. So the lines are written once,
counted per block, and shifted by the totals of the blocks before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.operators.attach import broadcast_if_small
from feedgate.sources.staging import stage


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(path, feed_file, received_at, line_no, line) of every line of the files at ``path``.

    Lines are numbered from 1 as they stand in the file, blank ones included.
    ``feed_file`` is the file's name and ``received_at`` its modification time.
    """
    about = [F.col(f"_metadata.{c}").alias(n) for c, n in (("file_path", "path"), ("file_block_start", "block"), ("file_name", "feed_file"), ("file_modification_time", "received_at"))]
    lines = stage(spark.read.text(path).select(*about, F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")), "lines")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    blocks = blocks.select("path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(broadcast_if_small(blocks), ["path", "block"]).select("path", "feed_file", "received_at", (F.col("at") + F.col("shift")).alias("line_no"), "line")
