"""The simple lead import and the account import, file to file, and the
quarantine write modes."""

import os

import pytest
from pyspark.errors import AnalysisException

from feedgate.operators.sinks import csv_sink_append, csv_sink_create, csv_sink_overwrite
from feedgate.plans.simple_import import run_simple_import


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _counts(df):
    return {r[0]: r[1] for r in df.groupBy("reason").count().collect()}


def test_simple_import_files(spark, odd, tmp_path):
    feed = spark.read.parquet(f"{odd}/lead_feed.parquet")
    parties = spark.read.parquet(f"{odd}/parties.parquet")
    out = str(tmp_path / "simple")
    loaded = run_simple_import(spark, feed, parties, out)
    fmt = spark.read.option("header", True).csv(f"{out}/quarantine/format")
    inv = spark.read.option("header", True).csv(f"{out}/quarantine/invalid")
    assert set(_counts(fmt)) <= {"malformed"}
    assert set(_counts(inv)) <= {"missing_lead_number", "unknown_customer"}
    assert fmt.count() + inv.count() + loaded.count() == feed.count()
    ids = [r.LEAD_ID for r in loaded.select("LEAD_ID").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_sink_modes(spark, tmp_path):
    df = spark.createDataFrame([("a", "r1")], "x string, reason string")
    path = str(tmp_path / "q")
    csv_sink_create(df, path)
    with pytest.raises(AnalysisException):
        csv_sink_create(df, path)
    csv_sink_overwrite(df, path)
    csv_sink_append(df, path)
    assert spark.read.option("header", True).csv(path).count() == 2
