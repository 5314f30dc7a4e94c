"""Streaming jobs over the notification topic and the lead feed, each a
function of (spark, tables_dir).

The topic is read from the table ``import_notices`` as a file stream in
Kafka's layout, whether the table is one file or a folder of them. To follow a
broker, pass ``notices=kafka_notice_stream(...)``.
Each job drains what is available into a sink under a fresh folder with its
own checkpoint and returns the sink's content. Running a job again on the
same checkpoint resumes where it stopped without losing or repeating rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK, instant
from feedgate.functions.typing import LEAD_FEED, raw_text, type_feed
from feedgate.operators.attach import broadcast_if_small
from feedgate.plans.lead_import import early_outcome, run_lead_import
from feedgate.sources.staging import list_folders, new_path, path_exists, stage, write_completed
from feedgate.sources.store import TableStore, extend
from feedgate.sources.tables import read_feed, read_table, stream_table, table_path
from feedgate.streaming.notices import (
    NOTICE_SCHEMA,
    decode_notices,
    dedup_notices,
    event_time_lag,
    file_notice_stream,
    hourly_event_counts,
    latest_feed_status,
    offset_gaps,
    quarantine_notices,
    run_history,
)
from feedgate.streaming.runner import drain_to_parquet, drain_with


def _notices(spark: SparkSession, base: str, notices: DataFrame | None) -> DataFrame:
    return file_notice_stream(spark, table_path(base, "import_notices")) if notices is None else notices


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Union of the per-batch folders under ``path``, without the batch column."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    return spark.read.parquet(path).select(*empty.columns)


def import_notice_passthrough(spark: SparkSession, base: str, out_dir: str | None = None, notices: DataFrame | None = None) -> DataFrame:
    """Every record unchanged into a Parquet sink, exactly once per record."""
    out = out_dir or new_path(spark, "notice-passthrough")
    drain_to_parquet(_notices(spark, base, notices), f"{out}/records", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/records")


def decode_with_quarantine(spark: SparkSession, base: str, out_dir: str, notices: DataFrame | None = None) -> None:
    """Decode the stream; undecodable records go to the payload quarantine."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        decode_notices(batch).write.mode("overwrite").parquet(f"{out_dir}/decoded/batch={batch_id}")
        quarantine_notices(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()
    drain_with(_notices(spark, base, notices), handler, f"{out_dir}/checkpoint")


def notice_decode_stream(spark, base, out_dir: str | None = None, notices: DataFrame | None = None):
    """Typed payload fields of every decodable record."""
    out = out_dir or new_path(spark, "notice-decode")
    decode_with_quarantine(spark, base, out, notices)
    empty = decode_notices(spark.createDataFrame([], read_table(spark, base, "import_notices").schema))
    return _read_batches(spark, f"{out}/decoded", empty.schema)


def notice_payload_quarantine(spark, base, out_dir: str | None = None, notices: DataFrame | None = None):
    """Records with a null or undecodable payload, with the reason."""
    out = out_dir or new_path(spark, "notice-decode")
    decode_with_quarantine(spark, base, out, notices)
    empty = quarantine_notices(spark.createDataFrame([], read_table(spark, base, "import_notices").schema))
    return _read_batches(spark, f"{out}/quarantine", empty.schema)


def notice_dedup_stream(spark, base, out_dir: str | None = None, notices: DataFrame | None = None):
    """One record per (topic, partition, offset); seen offsets kept in state."""
    out = out_dir or new_path(spark, "notice-dedup")
    drain_to_parquet(dedup_notices(_notices(spark, base, notices)), f"{out}/records", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/records")


#: Micro-batches after which the changed groups of a stream are put together.
BATCHES_TO_COMPACT = 10


def _latest_versions(spark, stream: DataFrame, out: str, keys: list[str], empty: DataFrame) -> DataFrame:
    """Run a streaming aggregation in update mode and return its current result.

    Each micro-batch writes only the groups it changed to ``versions/batch=<id>``
    (a replayed batch rewrites its own folder). Every few batches the current
    values of all groups go to ``whole/batch=<id>``, so a reader needs that folder
    and the few batches after it, however long the stream has run.
    """
    def handler(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/versions/batch={batch_id}")
        if (batch_id + 1) % BATCHES_TO_COMPACT == 0:
            _current_groups(df.sparkSession, out, keys, empty, batch_id).write.mode("overwrite").parquet(f"{out}/whole/batch={batch_id}")

    drain_with(stream, handler, f"{out}/checkpoint", output_mode="update")
    return _current_groups(spark, out, keys, empty)


def _current_groups(spark, out: str, keys: list[str], empty: DataFrame, before: int | None = None) -> DataFrame:
    """The last written value of every group, from the newest whole state (older than batch ``before``) and the batches after it."""
    number = lambda folder: int(folder.rsplit("=", 1)[-1])
    whole = [f for f in list_folders(spark, f"{out}/whole") if write_completed(spark, f) and (before is None or number(f) < before)]
    newest = max(whole, key=number, default=None)
    later = [f for f in list_folders(spark, f"{out}/versions") if newest is None or number(f) > number(newest)]
    if not newest and not later:
        return empty
    rows = [spark.read.schema(empty.schema).parquet(f).withColumn("__batch", F.lit(number(f))) for f in ([newest] if newest else []) + later]
    values = [c for c in empty.columns if c not in keys]
    latest = reduce(DataFrame.union, rows).groupBy(*keys).agg(F.max(F.struct("__batch", *values)).alias("m"))
    return latest.select(*keys, *[F.col(f"m.{c}").alias(c) for c in values]).select(*empty.columns)


def notice_window_counts(spark, base, out_dir: str | None = None, notices: DataFrame | None = None):
    """Hourly event counts per job and event over distinct decoded records."""
    out = out_dir or new_path(spark, "notice-windows")
    stream = hourly_event_counts(decode_notices(dedup_notices(_notices(spark, base, notices))))
    empty = hourly_event_counts(decode_notices(read_table(spark, base, "import_notices").limit(0)))
    return _latest_versions(spark, stream, out, ["window_start", "job", "event"], empty)


def notice_latest_status(spark, base, out_dir: str | None = None, notices: DataFrame | None = None):
    """Latest status and event count of each feed file from the stream."""
    out = out_dir or new_path(spark, "notice-latest")
    stream = latest_feed_status(decode_notices(dedup_notices(_notices(spark, base, notices))))
    empty = latest_feed_status(decode_notices(read_table(spark, base, "import_notices").limit(0)))
    return _latest_versions(spark, stream, out, ["feed"], empty)


def notice_offset_gaps(spark, base):
    """Offset range, redeliveries and missing offsets per topic partition."""
    return offset_gaps(read_table(spark, base, "import_notices"))


def notice_time_parse(spark, base):
    """Parsed event time of each decodable notice and its lag in seconds."""
    return event_time_lag(decode_notices(read_table(spark, base, "import_notices")))


def lead_feed_stream_validation(spark, base, out_dir: str | None = None):
    """Outcome of each lead row as it arrives; malformed and incomplete rows
    are appended to the quarantines per micro-batch."""
    out = out_dir or new_path(spark, "feed-validation")
    schema = read_table(spark, base, "lead_feed").schema
    stream = stream_table(spark, table_path(base, "lead_feed"), schema)

    def handler(batch: DataFrame, batch_id: int) -> None:
        typed = type_feed(batch, LEAD_FEED).withColumn(
            "outcome", F.coalesce(early_outcome(), F.lit("valid")))
        typed.persist()
        typed.select("feed_file", "line_no", "leadNumber", "outcome").write.mode("overwrite").parquet(
            f"{out}/outcomes/batch={batch_id}")
        for name, outcome in (("format", "malformed"), ("invalid", "missing_required")):
            (typed.filter(F.col("outcome") == outcome)
             .select("feed_file", "line_no", *raw_text(LEAD_FEED), F.col("outcome").alias("reason"))
             .write.mode("overwrite").option("header", True).csv(f"{out}/quarantine/{name}/batch={batch_id}"))
        typed.unpersist()

    drain_with(stream, handler, f"{out}/checkpoint")
    return _read_batches(spark, f"{out}/outcomes", "feed_file string, line_no bigint, leadNumber string, outcome string")


def notice_triggered_import(spark, base, out_dir: str | None = None, notices: DataFrame | None = None):
    """Run the full lead import over the lead files announced as completed.

    The stream records announced files in a registry (idempotent per
    micro-batch). Those that no earlier run imported are then imported together as one
    feed. Leads of earlier runs count as existing, and ids continue after theirs. Outcomes,
    targets and the list of imported files are committed at once, so a file is imported
    once, whatever stops a run. Returns the outcomes of all runs.
    """
    out = out_dir or new_path(spark, "triggered-import")
    announced = f"{out}/announced"

    def handler(batch: DataFrame, batch_id: int) -> None:
        (decode_notices(batch)
         .filter((F.col("job") == "lead_import") & (F.col("event") == "COMPLETED") & F.col("feed").isNotNull())
         .select(F.col("feed").alias("feed_file")).distinct()
         .write.mode("overwrite").parquet(f"{announced}/batch={batch_id}"))

    drain_with(_notices(spark, base, notices), handler, f"{out}/checkpoint")
    store = TableStore(spark, f"{out}/imported")
    before, files = store.version(), _read_batches(spark, announced, "feed_file string").distinct()
    if before.number:
        files = files.join(store.read("files"), "feed_file", "left_anti")
    files = stage(files, "announced-files")
    if not files.isEmpty():
        feed, tables = read_feed(spark, base, "lead_feed"), {}
        selected = feed.join(broadcast_if_small(files), "feed_file", "left_semi").select(feed.columns)
        existing = read_table(spark, base, "existing_leads").select("lead_number", "creation_date")
        if "leads" in before.tables:
            existing = existing.union(store.read("leads").select("LEAD_NUMBER", instant(DEFAULT_CLOCK.as_of)))
        last = before.notes.get("last_id", 0)

        def keep(df: DataFrame, table: str) -> None:
            tables[table] = extend(before.tables.get(table), store.write(df, table))

        result = run_lead_import(spark, selected, read_table(spark, base, "parties"), read_table(spark, base, "product_groups"), existing,
                                 f"{out}/runs/{before.number + 1}", write_target=keep, refresh_snapshots=True, start_id=last + 1)
        keep(result.outcomes, "outcomes")
        keep(files, "files")
        store.publish(tables, {"last_id": last + result.inserts.count()})
    outcomes = store.read("outcomes")
    return spark.createDataFrame([], "feed_file string, line_no bigint, leadNumber string, outcome string, lead_id bigint") if outcomes is None else outcomes


def import_run_history(spark, base, out_dir: str | None = None, notices: DataFrame | None = None):
    """Per import run, when it started, how it ended and how long it took.

    The stream adds decodable events to a log and sets the others aside with a
    reason. Runs are read from the whole log, so late events find their place
    and runs that are open when the job stops can still end.
    """
    out = out_dir or new_path(spark, "run-history")
    stream = file_notice_stream(spark, table_path(base, "run_notices")) if notices is None else notices
    decode_with_quarantine(spark, base, out, stream)
    empty = decode_notices(spark.createDataFrame([], NOTICE_SCHEMA))
    return run_history(_read_batches(spark, f"{out}/decoded", empty.schema))


def notice_import_lag(spark, base):
    """Per lead or account file, its arrival, the first COMPLETED notice that
    names it and the hours in between; files never reported complete have
    null completion and lag."""
    def files(name, source):
        return (read_table(spark, base, name).groupBy("feed_file")
                .agg(F.min("received_at").alias("received_at")).withColumn("source", F.lit(source)))
    arrived = files("lead_feed", "lead").unionByName(files("account_feed", "account"))
    done = (decode_notices(read_table(spark, base, "import_notices"))
            .filter((F.col("event") == "COMPLETED") & F.col("feed").isNotNull())
            .groupBy(F.col("feed").alias("feed_file")).agg(F.min("event_time").alias("completed_at")))
    lag = (F.unix_micros("completed_at") - F.unix_micros("received_at")) / F.lit(3.6e9)
    return (arrived.join(done, "feed_file", "left")
            .select("source", "feed_file", "received_at", "completed_at", lag.cast("double").alias("lag_hours")))
