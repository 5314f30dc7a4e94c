"""Redelivered records: dropped by ranges of offsets, over batches and restarts."""

import random

import numpy as np
from pyspark.sql import functions as F

from feedgate.sources.tables import stream_table
from feedgate.streaming.notices import NOTICE_SCHEMA
from feedgate.streaming.offsets import first_deliveries, is_within, with_offsets
from feedgate.streaming.runner import drain_to_parquet


def test_ranges_equal_a_set():
    some, seen = random.Random(1), set()
    starts = ends = np.array([], np.int64)
    for _ in range(200):
        new = np.array(sorted(some.sample(range(300), some.randrange(1, 6))), np.int64)
        fresh = new[~is_within(new, starts, ends)]
        assert set(fresh.tolist()) == set(new.tolist()) - seen
        if len(fresh):
            starts, ends = with_offsets(fresh, starts, ends)
        seen |= set(new.tolist())
        assert {o for a, b in zip(starts, ends) for o in range(a, b + 1)} == seen
        assert all(starts[1:] > ends[:-1] + 1)


def test_copies_are_dropped_and_the_state_stays_small(spark, tmp_path):
    """Two made-up partitions of 3,000 records, sent in shuffled batches with every seventh one again in the next batch."""
    src, out, checkpoint = (str(tmp_path / n) for n in ("src", "out", "checkpoint"))
    values = {"key": F.lit(None), "value": F.encode(F.col("id").cast("string"), "UTF-8"), "topic": F.lit("t"), "partition": F.col("id") % 2, "offset": F.floor(F.col("id") / 2),
              "timestamp": F.timestamp_seconds("id"), "timestampType": F.lit(0)}
    records = spark.range(6000).select(*[values[f.name].cast(f.dataType).alias(f.name) for f in NOTICE_SCHEMA])
    for i in range(3):
        batch = (F.col("offset") % 3 == i) | ((F.col("offset") % 7 == 0) & (F.col("offset") % 3 == (i + 2) % 3))
        records.where(batch).union(records.where(batch & (F.col("offset") < 50))).orderBy(F.rand(i)).write.mode("append").parquet(src)
        drain_to_parquet(first_deliveries(stream_table(spark, src, NOTICE_SCHEMA), block=2000), out, checkpoint)
    got = spark.read.parquet(out)
    assert got.count() == 6000 and got.exceptAll(records).count() == 0
    state = spark.read.format("statestore").load(checkpoint)
    assert state.count() == 4
    assert "1999" in str(state.collect()) and len(str(state.collect())) < 2000
