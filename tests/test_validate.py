"""Generic validation operators against brute-force answers."""

from pyspark.sql import functions as F

from feedgate.operators.validate import (
    dedup_by_key,
    duplicate_rows,
    fk_orphans,
    fk_valid,
    split_null_key,
    sql_over_view,
)

ROWS = [("k1", 3, "x"), ("k1", 1, "y"), ("k1", 1, "y"), ("k2", None, "z"), ("k2", 5, "z"),
        (None, 2, "n"), (None, 1, "n"), ("k3", 7, "w"), ("k3", 7, "w"), ("k3", 7, "w")]
SCHEMA = "k string, v int, s string"


def test_dedup_and_duplicates_partition_the_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    kept = sorted(map(tuple, dedup_by_key(df, ["k"], ["v", "s"]).collect()), key=repr)
    assert kept == sorted([("k1", 1, "y"), ("k2", 5, "z"), (None, 1, "n"), ("k3", 7, "w")], key=repr)
    dups = duplicate_rows(df, ["k"], ["v", "s"])
    assert dups.count() == len(ROWS) - 4
    assert sorted(map(tuple, dups.unionByName(dedup_by_key(df, ["k"], ["v", "s"])).collect()), key=repr) == \
        sorted(ROWS, key=repr)


def test_fk_valid_and_orphans(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    keys = spark.createDataFrame([("k1",), ("k1",), ("k3",), (None,)], "key string")
    valid = fk_valid(df, "k", keys)
    orphans = fk_orphans(df, "k", keys)
    assert valid.count() == 6 and orphans.count() == 4
    assert orphans.filter(F.col("k").isNull()).count() == 2


def test_split_null_key_and_sql_over_view(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    ok, rejected = split_null_key(df, "k")
    assert ok.count() == 8 and rejected.count() == 2
    out = sql_over_view(ok, "stage_rows", "SELECT k, count(*) AS n FROM stage_rows GROUP BY k")
    assert {r.k: r.n for r in out.collect()} == {"k1": 3, "k2": 2, "k3": 3}
