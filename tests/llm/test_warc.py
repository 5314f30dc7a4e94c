import gzip
import hashlib

from pyspark.sql import functions as F

from feedgate.llm.warc import archive, decode_payloads, http_payload, parse_archive, read_archives, reassemble


def pages_of(spark):
    # Made-up pages: empty, short, equal, longer than several segments, and one that looks like an archive.
    long = "".join(f"<p>{i} é日本</p>\r\n" for i in range(12000))
    bodies = [None, "", "short", "short", "same " * 400, "same " * 400, "same " * 400, long, long, "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n" * 40]
    rows = [(i, None if i == 2 else f"http://x.example/{i} a", b) for i, b in enumerate(bodies)]
    return bodies, spark.createDataFrame(rows, "page_id long, url string, html string").select("page_id", "url", F.col("html").cast("binary").alias("payload"))


def test_pages_come_back_whole(spark):
    bodies, pages = pages_of(spark)
    records = read_archives(spark, archive(pages, "page_id"))
    assert records.where("record_type = 'continuation'").count() > 3
    got = {r["record_id"]: r for r in decode_payloads(reassemble(records)).collect()}
    assert len(got) == len(bodies)
    for i, body in enumerate(bodies):
        data, r = (body or "").encode(), got[f"<urn:page:{i}>"]
        last = max(k for k, b in enumerate(bodies) if (b or "") == (body or ""))
        revisit = len(data) >= 1000 and last != i
        assert r["complete"] and r["payload_bytes"] == len(data)
        assert r["payload_digest"] == hashlib.sha1(data).hexdigest()
        assert (r["record_type"], r["refers_to"]) == (("revisit", f"<urn:page:{last}>") if revisit else ("response", None))
        assert r["payload"] == (b"" if revisit else data)


def test_missing_segment_is_reported(spark):
    _, pages = pages_of(spark)
    records = read_archives(spark, archive(pages, "page_id"))
    got = reassemble(records.where("coalesce(segment, 0) <> 2")).where("not complete").collect()
    assert [r["block"] for r in got] == [None] and got[0]["record_id"] == "<urn:page:8>"


def test_repeated_segments_count_once(spark):
    _, pages = pages_of(spark)
    records = read_archives(spark, archive(pages, "page_id"))
    assert reassemble(records.union(records.where("segment is not null"))).where("not complete").count() == 0


def test_archives_compressed_by_record():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [r["block"] for r in parse_archive(gzip.compress(record) * 2)] == [b"abc", b"abc"]


def test_broken_chunks_give_no_payload():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert http_payload(head + b"3\r\nabc\r\n0\r\n\r\n") == (3, b"abc")
    assert http_payload(head + b"5\r\nabc\r\n0\r\n\r\n") is None
    assert http_payload(None) is None


def test_no_pages(spark):
    _, pages = pages_of(spark)
    assert reassemble(read_archives(spark, archive(pages.where("false"), "page_id"))).count() == 0


def test_rows_without_a_key_and_repeated_rows_come_back_once_each(spark, tmp_path):
    from feedgate.llm.queries import archived_pages

    long, other = "long page é " * 12000, "other page " * 200
    rows = [(1, long), (1, long), (2, "x"), (2, other), (None, other), (None, None), (3, long), (3, long)]
    spark.createDataFrame([(i, "u", b) for i, b in rows], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect()), key=repr)
    last = {long: 3, other: 2}
    want = []
    for i, body in rows:
        data, first = (body or "").encode(), last.get(body, i)
        want.append((i, len(data), hashlib.sha1(data).hexdigest(), "response" if first == i else "revisit", None if first == i else first))
    assert got == sorted(want, key=repr)
