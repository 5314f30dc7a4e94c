"""Notification streams: exactly-once sinks and state across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from feedgate.streaming.notices import dedup_notices, decode_notices, file_notice_stream, quarantine_notices
from feedgate.streaming.runner import drain_to_parquet


@pytest.fixture(scope="module")
def notices(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "import_notices.parquet"))


def _split_into_files(notices, folder, n=4):
    """Write the records as ``n`` separate files, arriving one per trigger."""
    parts = notices.withColumn("__b", F.pmod(F.col("offset"), F.lit(n)))
    for b in range(n):
        parts.filter(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(f"{folder}/in{b}")
    return [f"{folder}/in{b}" for b in range(n)]


def test_passthrough_restart_loses_and_repeats_nothing(spark, notices, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    staged = _split_into_files(notices, str(tmp_path / "staged"))
    os.makedirs(src)
    for i, part in enumerate(staged):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(src, f"b{i}-{f}"))
        drain_to_parquet(file_notice_stream(spark, src, max_files_per_trigger=1), out, ck)
    got = spark.read.parquet(out)
    assert got.count() == notices.count()
    assert got.exceptAll(notices).count() == 0 and notices.exceptAll(got).count() == 0


def test_dedup_state_survives_restarts(spark, notices, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    staged = _split_into_files(notices.unionAll(notices), str(tmp_path / "staged"))
    os.makedirs(src)
    for i, part in enumerate(staged):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(src, f"b{i}-{f}"))
        drain_to_parquet(dedup_notices(file_notice_stream(spark, src, max_files_per_trigger=1)), out, ck)
    got = spark.read.parquet(out)
    ids = ["topic", "partition", "offset"]
    assert got.count() == notices.select(*ids).distinct().count() == got.select(*ids).distinct().count()


def test_decode_and_quarantine_cover_every_record_once(spark, notices):
    d = decode_notices(notices).count()
    q = quarantine_notices(notices)
    assert d + q.count() == notices.count()
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"null_value", "bad_json"}


def test_strict_json_object_check(spark):
    # payloads made up for the test
    vals = ['{"job":"a"}', ' {"job" : "a", "x": [1]} ', '{"job":"a"', '[{"job":"a"}]', '5',
            '{"job":"a"} {"job":"b"}', '{"job":"a"}x', None]
    df = spark.createDataFrame([(None if v is None else bytearray(v.encode()), "t", 0, i) for i, v in enumerate(vals)],
                               "value binary, topic string, partition int, offset bigint")
    df = df.withColumn("key", F.lit(None).cast("binary")).withColumn("timestamp", F.current_timestamp()) \
        .withColumn("timestampType", F.lit(0))
    reasons = {r.offset: r.reason for r in quarantine_notices(df).collect()}
    assert reasons == {2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: "bad_json", 7: "null_value"}


@pytest.mark.parametrize("compact_after", [2, 10])
def test_update_mode_aggregates_survive_restarts(spark, notices, tmp_path, monkeypatch, compact_after):
    from feedgate.streaming import queries
    from feedgate.streaming.notices import hourly_event_counts, latest_feed_status
    from feedgate.streaming.queries import _latest_versions

    monkeypatch.setattr(queries, "BATCHES_TO_COMPACT", compact_after)

    src = str(tmp_path / "src")
    staged = _split_into_files(notices, str(tmp_path / "staged"))
    os.makedirs(src)
    empty_w = hourly_event_counts(decode_notices(notices.limit(0)))
    empty_l = latest_feed_status(decode_notices(notices.limit(0)))
    for i, part in enumerate(staged):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(src, f"b{i}-{f}"))
        stream = dedup_notices(file_notice_stream(spark, src, max_files_per_trigger=1))
        w = _latest_versions(spark, hourly_event_counts(decode_notices(stream)), str(tmp_path / "w"),
                             ["window_start", "job", "event"], empty_w)
        stream = dedup_notices(file_notice_stream(spark, src, max_files_per_trigger=1))
        l = _latest_versions(spark, latest_feed_status(decode_notices(stream)), str(tmp_path / "l"), ["feed"], empty_l)
    assert len(os.listdir(tmp_path / "w/whole")) == 2 if compact_after == 2 else not os.path.exists(tmp_path / "w/whole")
    if compact_after == 2:
        assert len(w.inputFiles()) < len(list((tmp_path / "w").glob("versions/*/*.parquet")))
    batch_w = hourly_event_counts(decode_notices(dedup_notices(notices)))
    batch_l = latest_feed_status(decode_notices(dedup_notices(notices)))
    assert sorted(map(tuple, w.collect()), key=repr) == sorted(map(tuple, batch_w.collect()), key=repr)
    assert sorted(map(tuple, l.collect()), key=repr) == sorted(map(tuple, batch_l.collect()), key=repr)


def test_triggered_import_never_imports_a_file_twice(spark, data_dir, tmp_path):
    from feedgate.streaming.queries import notice_triggered_import

    base = os.path.join(data_dir, "odd")
    out = str(tmp_path / "triggered")
    first = sorted(map(tuple, notice_triggered_import(spark, base, out).collect()), key=repr)
    again = sorted(map(tuple, notice_triggered_import(spark, base, out).collect()), key=repr)
    assert first == again and len(first) > 0
    assert os.listdir(os.path.join(out, "runs")) == ["1"]


def test_stream_validation_restart_repeats_no_row(spark, data_dir, tmp_path):
    from feedgate.plans.lead_queries import _well_formed
    from feedgate.streaming.queries import lead_feed_stream_validation

    base = os.path.join(data_dir, "odd")
    out = str(tmp_path / "validation")
    first = lead_feed_stream_validation(spark, base, out)
    n = first.count()
    again = lead_feed_stream_validation(spark, base, out)
    assert again.count() == n == spark.read.parquet(f"{base}/lead_feed.parquet").count()
    fmt = spark.read.option("header", True).csv(f"{out}/quarantine/format")
    assert fmt.count() == first.filter(F.col("outcome") == "malformed").count()
    assert first.filter(F.col("outcome") == "valid").count() <= _well_formed(spark, base).count()


def test_tables_in_parts_give_the_same_streams(spark, data_dir, tmp_path):
    """A table stored as a folder of part files is read whole, like a single file."""
    from feedgate.streaming import queries as sq

    base, parts = os.path.join(data_dir, "sf0.001"), str(tmp_path / "parts")
    for t in ("import_notices", "lead_feed", "parties", "product_groups", "existing_leads"):
        spark.read.parquet(f"{base}/{t}.parquet").repartition(3).write.parquet(f"{parts}/{t}.parquet")
    for query in (sq.import_notice_passthrough, sq.notice_decode_stream, sq.notice_payload_quarantine, sq.notice_dedup_stream,
                  sq.notice_window_counts, sq.notice_latest_status, sq.lead_feed_stream_validation, sq.notice_triggered_import):
        one, many = (sorted(map(repr, query(spark, d).collect())) for d in (base, parts))
        assert one == many and one, query.__name__


def test_later_announcements_are_imported_after_earlier_ones(spark, data_dir, tmp_path):
    from feedgate.sources.store import TableStore
    from feedgate.streaming import queries as sq

    base, part = os.path.join(data_dir, "sf0.001"), str(tmp_path / "notices")
    records = spark.read.parquet(f"{base}/import_notices.parquet")
    want = sq.notice_triggered_import(spark, base).collect()
    out, runs = str(tmp_path / "out"), []
    for i in (0, 1):
        records.where(F.col("offset") % 2 == i).write.mode("append").parquet(part)
        runs.append(sq.notice_triggered_import(spark, base, out, file_notice_stream(spark, part)).collect())
    first, both = (sorted(map(tuple, r), key=repr) for r in runs)
    assert set(first) < set(both) and len(both) == len(want)
    place = lambda rows: sorted((r[0], r[1]) for r in rows)
    assert place(both) == place(want)
    inserted = {r[2]: r[4] for r in both if r[3] == "insert"}
    assert set(inserted) == {r.leadNumber for r in want if r.outcome == "insert"}
    assert sorted(inserted.values()) == list(range(1, len(inserted) + 1))
    assert TableStore(spark, f"{out}/imported").read("lead_items").count() == len(inserted)


def test_trailing_text_and_single_quotes_are_no_object(spark):
    # Payloads made up for the test.
    from feedgate.streaming.notices import is_json_object

    texts = ['{"job":"a"}', ' {"job":"a"} ', '{"job":"a"}]', '{"job":"a"}] x', "{'job':'a'}", '{"job":"a"},{"b":1}', "[1]", "3", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object(F.col("t")).alias("ok")).collect()
    assert [r.ok for r in rows] == [True, True] + [False] * 8


def test_bytes_that_are_no_text_go_to_the_quarantine(spark, data_dir, tmp_path):
    """One made-up record of invalid UTF-8 among the notices stops no query and is set aside."""
    from feedgate.streaming import queries as sq

    base, sub = os.path.join(data_dir, "sf0.001"), str(tmp_path / "tables")
    for t in ("import_notices", "run_notices", "lead_feed", "account_feed", "parties", "product_groups", "existing_leads"):
        rows = spark.read.parquet(f"{base}/{t}.parquet")
        if t.endswith("notices"):
            bad = rows.limit(1).withColumns({"value": F.unhex(F.lit("7B226A6F62223A22FF227D")), "offset": F.lit(10**9).cast("bigint")})
            rows = rows.union(bad)
        rows.write.parquet(f"{sub}/{t}.parquet")
    found = sq.notice_payload_quarantine(spark, sub).where("offset = 1000000000").collect()
    assert [r.reason for r in found] == ["bad_json"]
    for query in (sq.notice_decode_stream, sq.notice_time_parse, sq.notice_window_counts, sq.notice_latest_status, sq.notice_triggered_import, sq.import_run_history, sq.notice_import_lag):
        one, other = (sorted(map(repr, query(spark, d).collect())) for d in (base, sub))
        assert one == other, query.__name__
