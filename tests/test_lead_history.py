"""The history of leads: made-up rows that arrive in one go, or day by day."""

import datetime as dt

from pyspark.sql import functions as F

from feedgate.functions.typing import LEAD_FEED
from feedgate.plans.lead_history import COLUMNS, extend_history, read_history
from feedgate.sources.store import TableStore

DAY = lambda n: dt.datetime(2026, 5, n, tzinfo=dt.timezone.utc)
SCHEMA = "feed_file string, line_no bigint, received_at timestamp, " + ", ".join(f"`{n}` {'string' if t == 'string' else 'bigint' if t == 'long' else 'int'}" for n, t in LEAD_FEED.fields)


def row(day, number, name, f="a.csv", line=2):
    return (f, line, DAY(day), number, 1, 2, name, None, "c", "s", "US", "U", "R", 3, "USD", 5)


ROWS = [
    row(1, "N", "first"), row(1, "N", "first"), row(1, "N", "second", line=3),  # the least row of the file counts
    row(2, "N", "first"),                                                        # nothing new
    row(3, "N", "third"), row(3, "N", "zeroth", f="b.csv"),                      # the last file counts
    row(4, "N", "first"), row(2, "M", None), row(4, "M", None), row(5, "L", "late"),
]
WANT = [("L", 1, 5, None, "late"), ("M", 1, 2, None, None), ("N", 1, 1, 3, "first"), ("N", 2, 3, 4, "zeroth"), ("N", 3, 4, None, "first")]


def versions(store):
    rows = read_history(store)
    assert rows.columns == COLUMNS
    return sorted((r.leadNumber, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.leadName) for r in rows.collect())


def test_history_is_the_same_however_files_arrive(spark, tmp_path):
    feed = spark.createDataFrame(ROWS, SCHEMA)
    once = TableStore(spark, str(tmp_path / "once"))
    extend_history(once, feed)
    assert versions(once) == WANT
    daily = TableStore(spark, str(tmp_path / "daily"))
    for day in range(1, 6):
        closed = set(daily.version().tables["closed"].paths) if day > 1 else set()
        extend_history(daily, feed.where(F.dayofmonth("received_at") <= day))
        assert closed <= set(daily.version().tables["closed"].paths)
    assert versions(daily) == WANT
    extend_history(daily, feed)
    assert daily.versions() == [1, 2, 3, 4, 5]


def test_no_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "none"))
    extend_history(store, spark.createDataFrame([], SCHEMA))
    assert versions(store) == []
