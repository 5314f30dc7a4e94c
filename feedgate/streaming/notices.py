"""The import-notification stream.

Records arrive in Kafka's layout (key, value, topic, partition, offset,
timestamp, timestampType). Jobs here decode the JSON payload, set aside
undecodable records, drop redeliveries by (topic, partition, offset), count
events per hour and keep the latest status of each feed file. Each is a
Structured Streaming query with a checkpoint, so a restart resumes from the
consumed offsets and its state.

No record may be dropped for lateness, so no watermark evicts state. The offsets
seen are kept as ranges (:mod:`feedgate.streaming.offsets`), which stay few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.functions.timeparse import parse_db_timestamp
from feedgate.sources.tables import stream_table
from feedgate.streaming.offsets import first_deliveries

NOTICE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
PAYLOAD_SCHEMA = "job string, feed string, event string, at string, user string"
RECORD_ID = ["topic", "partition", "offset"]


def file_notice_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Notification records from a Parquet file or folder in Kafka's layout."""
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    return stream_table(spark, path, NOTICE_SCHEMA, **options)


def kafka_notice_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Notification records straight from Kafka (needs the Kafka connector)."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", "earliest"))
    for k, v in options.items():
        r = r.option(k, v)
    return r.load().select(*[f.name for f in NOTICE_SCHEMA.fields])


def payload_text() -> Column:
    """The value as UTF-8 text, null unless the bytes are valid UTF-8."""
    return F.try_validate_utf8(F.col("value").cast("string"))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (white space allowed).

    The outermost value must be an object. Followed by a mark of our own in a
    JSON array, the text must give exactly one element before that mark, which
    rules out anything after the object, a closing bracket included.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", {"allowSingleQuotes": "false"})
    one = (F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == "end")
    return F.coalesce(F.json_object_keys(text).isNotNull() & one, F.lit(False))


def with_payload_check(records: DataFrame) -> DataFrame:
    """Add ``payload_text`` and ``payload_reason`` (null for decodable records)."""
    text = payload_text()
    return records.withColumn("payload_text", text).withColumn(
        "payload_reason",
        F.when(F.col("value").isNull(), "null_value")
        .when(~is_json_object(F.col("payload_text")), "bad_json"),
    )


def decode_notices(records: DataFrame) -> DataFrame:
    """Decodable records with their typed payload fields."""
    checked = with_payload_check(records).filter(F.col("payload_reason").isNull())
    p = F.from_json(F.col("payload_text"), PAYLOAD_SCHEMA)
    return checked.withColumn("p", p).select(
        "topic", "partition", "offset", "timestamp",
        F.col("p.job").alias("job"), F.col("p.feed").alias("feed"), F.col("p.event").alias("event"),
        F.col("p.at").alias("at_text"), F.col("p.user").alias("user"),
        parse_db_timestamp(F.col("p.at")).alias("event_time"),
    )


def quarantine_notices(records: DataFrame) -> DataFrame:
    """Records whose payload is missing or is not one JSON object."""
    checked = with_payload_check(records).filter(F.col("payload_reason").isNotNull())
    return checked.select("topic", "partition", "offset", F.col("payload_reason").alias("reason"))


def dedup_notices(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset), however late its copies arrive."""
    return first_deliveries(records) if records.isStreaming else records.dropDuplicates(RECORD_ID)


def hourly_event_counts(decoded_distinct: DataFrame) -> DataFrame:
    """Records per 1-hour tumbling window of record time, job and event."""
    return (decoded_distinct.groupBy(F.window("timestamp", "1 hour"), "job", "event")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("window.start").alias("window_start"), "job", "event", "n"))


def latest_feed_status(decoded_distinct: DataFrame) -> DataFrame:
    """Per feed file: the latest record's job, event and time, and its record count."""
    order = F.struct(
        F.col("event_time").isNotNull().alias("has_time"), F.col("event_time"), F.col("timestamp"),
        F.col("topic"), F.col("partition"), F.col("offset"),
        F.col("job"), F.col("event"),
    )
    return (decoded_distinct.filter(F.col("feed").isNotNull()).groupBy("feed")
            .agg(F.max(order).alias("m"), F.count(F.lit(1)).alias("n_events"))
            .select("feed", F.col("m.job").alias("job"), F.col("m.event").alias("event"),
                    F.col("m.event_time").alias("event_time"), "n_events"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records, distinct offsets, missing offsets."""
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("n_records"), F.count_distinct("offset").alias("n_distinct"))
            .withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct")))


def event_time_lag(decoded: DataFrame) -> DataFrame:
    """Parsed event time of each record and its lag behind the record time."""
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1e6)
    return decoded.filter(F.col("at_text").isNotNull()).select(
        "topic", "partition", "offset", "at_text", "event_time", lag.cast("double").alias("lag_seconds"))


def run_history(decoded: DataFrame) -> DataFrame:
    """One row per STARTED event with the end of its run, if one came before the next start."""
    ends = F.col("next.event").isin("COMPLETED", "FAILED")
    known = F.col("job").isNotNull() & F.col("feed").isNotNull() & F.col("event_time").isNotNull()
    events = decoded.filter(known & F.col("event").isin("STARTED", "COMPLETED", "FAILED")).dropDuplicates(RECORD_ID)
    in_order = Window.partitionBy("job", "feed").orderBy("event_time", *RECORD_ID)
    runs = events.withColumn("next", F.lead(F.struct("event", "event_time")).over(in_order)).filter(F.col("event") == "STARTED")
    micros = F.unix_micros("next.event_time") - F.unix_micros("event_time")
    return runs.select(
        *RECORD_ID, "job", "feed", F.col("event_time").alias("started_at"),
        F.when(ends, F.col("next.event_time")).alias("ended_at"),
        F.when(ends, F.col("next.event")).otherwise("OPEN").alias("status"),
        F.when(ends, F.floor(micros / 1_000_000)).cast("bigint").alias("seconds"),
    )
