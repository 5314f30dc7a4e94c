"""Dropping redelivered records with a state of a few offset ranges.

A topic partition numbers its records without gaps, so what was seen of it is
soon one range. Keeping ranges instead of single offsets makes the state as
small as the number of gaps, however long the stream runs, and no record has to
be given up for being late. Offsets are divided into blocks with a state of
their own, so that a backlog of one busy partition is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets whose ranges are kept together.
BLOCK = 1_000_000


def is_within(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which ``offsets`` lie in one of the ranges, which are in order and include both ends."""
    if not len(starts):
        return np.zeros(len(offsets), bool)
    before = np.searchsorted(starts, offsets, side="right") - 1
    return (before >= 0) & (offsets <= ends[before])


def with_offsets(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with new ``offsets`` added, neighbouring ones joined."""
    starts, ends = np.concatenate([starts, offsets]), np.concatenate([ends, offsets])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1] + 1
    return starts[np.append(True, apart)], ends[np.append(apart, True)]


def first_deliveries(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each record of a stream once per (topic, partition, offset), whenever its copies arrive."""
    columns = records.columns

    def of_group(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
        for frame in frames:
            frame = frame.drop_duplicates("offset")
            offsets = frame["offset"].to_numpy(np.int64)
            fresh = ~is_within(offsets, starts, ends)
            if fresh.any():
                starts, ends = with_offsets(offsets[fresh], starts, ends)
                yield frame.loc[fresh, columns]
        state.update((starts.tolist(), ends.tolist()))

    blocks = records.withColumn("__block", F.floor(F.col("offset") / block)).groupBy("topic", "partition", "__block")
    return blocks.applyInPandasWithState(of_group, records.schema, "starts array<bigint>, ends array<bigint>", "append", GroupStateTimeout.NoTimeout)
