"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes, in each bit, the majority over the
hashes of its word shingles, so texts that share most shingles differ in few
bits. Two fingerprints at most three bits apart share at least five of their
eight bytes, position by position. The index therefore lists fingerprints by
the bytes at four positions at a time. The fourteen sets of four positions
whose numbers cancel under exclusive-or meet every case: any three damaged
positions lie in one of them, and its complement, intact, is another. Within
a list, pairs are tallied by shared positional bytes, those reaching the
guaranteed minimum are kept, and their bit distance is verified.

Only distinct fingerprints enter the index, so copies of a text cost one
entry, and a list reports the links of a spanning tree instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.components import connected_components
from feedgate.operators.attach import attach
from feedgate.sources.staging import stage

SEED = 42
#: Sets of four byte positions; see the module's description.
POSITIONS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
#: Fingerprints of one index list that a task compares at once.
TILE = 20_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number; zero if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    count = len(words) - n + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``; a null text counts as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            marks = [fingerprint(t.as_py(), shingle_words) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(of_batches, f"doc_id {kind}, fingerprint bigint")


def near(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``others`` are within ``max_bits`` of ``one``."""
    apart = others ^ one
    shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    return (shared >= 8 - max_bits) & (np.bitwise_count(apart) <= max_bits)


def spanning_links(marks: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect ``marks`` exactly as all pairs within ``max_bits`` would.

    A mark leaves the search once it is reached, so a dense group costs
    little more than one comparison a member.
    """
    left = np.unique(marks)
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            hit = near(reached.pop(), left, max_bits)
            if hit.any():
                found = left[hit]
                yield from ((int(x), int(root.astype(np.int64))) for x in found.view(np.int64))
                reached.extend(found)
                left = left[~hit]


def fingerprint_links(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between the distinct values of ``marks.fingerprint``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index of byte positions finds distances of at most 3 bits")
    masks = [int(np.uint64(sum(0xFF << 8 * p for p in group)).astype(np.int64)) for group in POSITIONS]
    keys = F.array(*[F.struct(F.lit(i).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(masks)])
    index = marks.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.slot", "k.bytes")
    sizes = index.groupBy("slot", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / F.lit(TILE))
    # A long list is cut into tiles, and each pair of tiles is compared by a task of its own.
    lists = index.join(sizes, ["slot", "bytes"]).withColumn("tile", F.pmod(F.xxhash64("fingerprint"), tiles))
    lists = lists.select(
        "fingerprint",
        F.xxhash64("slot", "bytes").alias("list"),
        "tile",
        F.explode(F.sequence(F.lit(0).cast("bigint"), tiles - 1)).alias("other"),
    ).select("fingerprint", "list", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    key = ["list", "low", "high"]

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: np.ndarray | None = None

        def links(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
            found = [x for part in np.split(rows[:, 3], cuts) for x in spanning_links(part.copy().view(np.uint64), max_bits)]
            a, b = zip(*found, strict=True) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in [*key, "fingerprint"]], axis=1)
            rows = rows if rest is None else np.concatenate([rest, rows])
            cuts = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
            if len(cuts):
                yield links(rows[: cuts[-1]], cuts[:-1])
                rows = rows[cuts[-1] :]
            rest = rows
        if rest is not None:
            yield links(rest, np.array([], int))

    return lists.repartition(*key).sortWithinPartitions(*key).mapInArrow(of_partition, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest doc_id that links reach.
    Texts without words have fingerprint zero and are linked like others.
    Repeated rows come back as often as they came; a row without a doc_id
    gets the component of its fingerprint.
    """
    marks = stage(fingerprints(docs, shingle_words), "fingerprints")
    first = stage(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-ids")
    groups = connected_components(fingerprint_links(first, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = first.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = stage(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return attach(marks, "fingerprint", classes)
