r"""Web archives: writing pages as WARC records and reading them back.

A page becomes the HTTP response that delivered it, its body in chunked
transfer framing. A response longer than a segment is cut: the first piece is
the ``response`` record itself, the others are ``continuation`` records that
name it as their origin. A page whose payload another record already holds
becomes a ``revisit`` that refers to that record.

Spark's text writer ends each record with the two line breaks that WARC asks
for and commits files as whole tasks, so a failed task leaves nothing behind.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.attach import attach
from feedgate.sources.staging import new_path, remove_at_exit, stage

CHUNK_BYTES = 8 << 10
SEGMENT_BYTES = 64 << 10
#: Payloads below this size are stored again instead of referred to.
REVISIT_BYTES = 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, record_type string, uri string, payload_digest string, refers_to string, "
    "origin_id string, segment int, total_length bigint, block binary"
)


def plan_revisits(pages: DataFrame, key: str, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``pages`` with the columns digest, bytes, original and alone.

    ``original`` is the largest key with an equal payload if that is another
    page and the payload has at least ``min_bytes``; else it is null. ``alone`` is false
    for rows without a key or with one that other rows have.
    """
    body = F.coalesce(F.col("payload"), F.lit(b""))
    rows = pages.withColumns({"digest": F.sha1(body), "bytes": F.octet_length(body).cast("bigint")})
    long = F.col("bytes") >= min_bytes
    marks = stage(rows.select(key, F.when(long, F.col("digest")).alias("digest")), "payload-digests")
    shared = marks.where("digest IS NOT NULL").groupBy("digest").agg(F.max(key).alias("last"), F.count(F.lit(1)).alias("n"))
    repeated = marks.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key, F.lit(True).alias("again"))
    rows = attach(rows, "digest", stage(shared.where("n > 1").drop("n"), "shared-payloads"))
    rows = attach(rows, key, stage(repeated, "repeated-keys"))
    original = F.when(long & ~F.col("last").eqNullSafe(F.col(key)), F.col("last"))
    return rows.select(*pages.columns, "digest", "bytes", original.alias("original"), (F.col(key).isNotNull() & F.col("again").isNull()).alias("alone"))


def _pieces(body: Column, size: int) -> Column:
    """Binary ``body`` cut into pieces of ``size`` bytes; an empty one has no pieces."""
    starts = F.sequence(F.lit(0), F.octet_length(body) - 1, F.lit(size))
    return F.when(F.octet_length(body) > 0, F.transform(starts, lambda i: F.substring(body, i + 1, F.lit(size)))).otherwise(F.array().cast("array<binary>"))


def _chunked(body: Column, size: int) -> Column:
    """``body`` in chunked transfer framing, as text of the same bytes."""
    frame = lambda p: F.concat(F.hex(F.octet_length(p)), F.lit("\r\n"), p.cast("string"), F.lit("\r\n"))
    return F.concat(F.array_join(F.transform(_pieces(body, size), frame), ""), F.lit("0\r\n\r\n"))


def warc_records(pages: DataFrame, key: str, segment_bytes: int = SEGMENT_BYTES, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One column ``record`` with every WARC record of ``pages``, without its closing line breaks.

    ``pages`` has ``key``, ``url``, ``payload`` and the columns of
    :func:`plan_revisits`. The record of page 7 has the id ``urn:page:7``. If several rows
    have that key, each gets an id of its own below it, as ``urn:page:7:`` and a random part;
    rows without a key have ``urn:page::`` and a random part.
    """
    body = F.coalesce(F.col("payload"), F.lit(b""))
    name = lambda k: F.concat(F.lit("<urn:page:"), k.cast("string"), F.lit(">"))
    uri = F.regexp_replace(F.coalesce(F.col("url"), F.lit("urn:unknown")), r"\s", "%20")
    ok = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n")
    revisit = F.col("original").isNotNull()
    message = F.when(revisit, F.concat(ok, F.lit("Content-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))).otherwise(
        F.concat(ok, F.lit("Transfer-Encoding: chunked\r\n\r\n"), _chunked(body, chunk_bytes))
    )
    rows = pages.select(
        F.when(F.col("alone"), name(F.col(key))).otherwise(name(F.concat_ws(":", F.coalesce(F.col(key).cast("string"), F.lit("")), F.uuid()))).alias("id"), uri.alias("uri"), "digest", name(F.col("original")).alias("refers_to"), revisit.alias("revisit"), message.cast("binary").alias("message")
    )
    rows = rows.select(
        "id", "uri", "digest", "refers_to", "revisit", F.octet_length("message").alias("total"), F.posexplode(_pieces(F.col("message"), segment_bytes)).alias("i", "piece")
    )
    field = lambda label, value: F.concat(F.lit(f"{label}: "), value.cast("string"), F.lit("\r\n"))
    cut, first = F.col("total") > segment_bytes, F.col("i") == 0
    last = (F.col("i") + 1) * segment_bytes >= F.col("total")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        F.when(~first, F.lit("WARC-Type: continuation\r\n")).when(F.col("revisit"), F.lit("WARC-Type: revisit\r\n")).otherwise(F.lit("WARC-Type: response\r\n")),
        field("WARC-Record-ID", F.when(first, F.col("id")).otherwise(F.regexp_replace("id", ">$", F.concat(F.lit(":"), (F.col("i") + 1).cast("string"), F.lit(">"))))),
        F.lit("WARC-Date: 2024-01-01T00:00:00Z\r\n"),
        field("WARC-Target-URI", F.col("uri")),
        F.when(first, field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))).otherwise(F.lit("")),
        F.when(first & F.col("revisit"), F.concat(F.lit(f"WARC-Profile: {IDENTICAL}\r\n"), field("WARC-Refers-To", F.col("refers_to")))).otherwise(F.lit("")),
        F.when(cut, field("WARC-Segment-Number", F.col("i") + 1)).otherwise(F.lit("")),
        F.when(~first, field("WARC-Segment-Origin-ID", F.col("id"))).otherwise(F.lit("")),
        F.when(cut & last, field("WARC-Segment-Total-Length", F.col("total"))).otherwise(F.lit("")),
        F.when(first, F.lit("Content-Type: application/http;msgtype=response\r\n")).otherwise(F.lit("")),
        field("Content-Length", F.octet_length("piece")),
        F.lit("\r\n"),
    )
    return rows.select(F.concat(head, F.col("piece").cast("string")).alias("record"))


def write_archives(records: DataFrame, path: str, max_records: int = 20_000) -> None:
    """Write records as compressed WARC files of at most ``max_records`` each."""
    files = records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
    files.option("maxRecordsPerFile", max_records).text(path)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {k.decode("latin-1").strip().lower(): v.decode("utf-8", "replace").strip() for k, _, v in pairs if k}


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, plain or compressed as a whole or by record."""
    data = bytearray()
    if content[:2] == b"\x1f\x8b":
        while content:
            member = zlib.decompressobj(31)
            data += member.decompress(content)
            content = member.unused_data
    else:
        data += content
    view, at = memoryview(data), 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        f = _fields(bytes(view[at:end]))
        size, number = int(f["content-length"]), f.get("warc-segment-number")
        yield {
            "record_id": f.get("warc-record-id"),
            "record_type": f.get("warc-type"),
            "uri": f.get("warc-target-uri"),
            "payload_digest": f.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": f.get("warc-refers-to"),
            "origin_id": f.get("warc-segment-origin-id"),
            "segment": int(number) if number else None,
            "total_length": int(f["warc-segment-total-length"]) if "warc-segment-total-length" in f else None,
            "block": bytes(view[end + 4 : end + 4 + size]),
        }
        at = end + 4 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``, segments still apart."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD.split(",")]
        kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, kinds, strict=True)))
        for b in batches:
            for content in b.column("content"):
                rows, held = [], 0
                for r in parse_archive(content.as_py()):
                    rows.append(r)
                    held += len(r["block"])
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(of_batches, RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """Records with every segmented one made whole.

    Continuation records are grouped by the record they continue and ordered
    by segment number. ``complete`` is false, and ``block`` null, if a segment
    is missing or the length differs from the one announced; a continuation
    without its origin gives such a row too. A record sent twice counts once.
    """
    whole = records.where(F.col("segment").isNull()).select("record_id", "record_type", "uri", "payload_digest", "refers_to", "block", F.lit(True).alias("complete"))
    cut = records.where(F.col("segment").isNotNull()).withColumn("origin", F.coalesce("origin_id", "record_id"))
    head = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_type", "uri", "payload_digest", "refers_to")]
    parts = cut.groupBy("origin").agg(*head, F.max("total_length").alias("total"), F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"))
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    numbers = F.transform("parts", lambda p: p["segment"])
    parts = parts.select(F.col("origin").alias("record_id"), "record_type", "uri", "payload_digest", "refers_to", "total", block.alias("block"), numbers.alias("numbers"))
    good = (F.col("numbers") == F.sequence(F.lit(1), F.size("numbers"))) & F.col("total").eqNullSafe(F.octet_length("block").cast("bigint"))
    return whole.unionByName(parts.select("record_id", "record_type", "uri", "payload_digest", "refers_to", F.when(good, F.col("block")).alias("block"), good.alias("complete")))


def http_payload(message: bytes | None) -> tuple[int, bytes] | None:
    """(announced length or that of the body, body) of an HTTP response, chunks joined.

    None if there is no message or its framing is broken.
    """
    if message is None:
        return None
    head, found, body = message.partition(b"\r\n\r\n")
    fields = _fields(head)
    if not found:
        return None
    if "chunked" not in fields.get("transfer-encoding", "").lower():
        return int(fields.get("content-length") or len(body)), body
    at, parts = 0, []
    while m := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        size = int(m[1], 16)
        if not size:
            return sum(map(len, parts)), b"".join(parts)
        if body[m.end() + size : m.end() + size + 2] != b"\r\n":
            return None
        parts.append(body[m.end() : m.end() + size])
        at = m.end() + size + 2
    return None


def decode_payloads(records: DataFrame) -> DataFrame:
    """Records with ``payload_bytes`` and ``payload`` in place of ``block``.

    A revisit has no payload of its own, only the length that its response
    announced. A broken message has neither.
    """
    kept = [c for c in records.columns if c != "block"]
    schema = records.select(*kept, F.lit(0).cast("bigint").alias("payload_bytes"), F.lit(b"").alias("payload")).schema

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [http_payload(x.as_py()) or (None, None) for x in b.column("block")]
            sizes, bodies = pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), sizes, bodies], [*kept, "payload_bytes", "payload"])

    return records.select(*kept, "block").mapInArrow(of_batches, schema)


def archive(pages: DataFrame, key: str) -> str:
    """Write ``pages`` (``key``, ``url``, ``payload``) to new archives; returns their folder.

    Null payloads are stored as empty ones. Every row comes back as one record, also
    if it is repeated or has no key.
    """
    path = new_path(pages.sparkSession, "archives")
    remove_at_exit(pages.sparkSession, path)
    write_archives(warc_records(plan_revisits(pages.select(key, "url", "payload"), key), key), path)
    return path
