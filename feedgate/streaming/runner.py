"""Running a streaming query to completion against a checkpoint.

``drain`` runs a query with ``availableNow`` (everything present, in as
many micro-batches as the source limits allow) and waits for it; calling it
again with the same checkpoint resumes where the last run stopped. This is
how a scheduled job consumes a topic incrementally.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def drain_to_parquet(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append every record to a Parquet sink exactly once (file sink + checkpoint)."""
    q = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def drain_with(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Run ``handler(batch_df, batch_id)`` on every micro-batch until drained."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
