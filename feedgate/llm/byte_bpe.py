r"""Byte-level BPE: texts to token ids by ranked merges, and back.

A rank file lists every token's bytes with its rank, which is also its id. A
text is first cut by the split pattern. Within each piece, the two adjacent
parts whose joined bytes have the lowest rank are merged until no joined
pair has a rank. Corpora repeat their words, so each task folds the merges of a
distinct piece once and then looks it up. Decoding concatenates the bytes of
the ids.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank files' tokenizers cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces that a worker keeps (about 120 MB); beyond this it starts its store anew.
STORED_PIECES = 500_000
#: Characters from which on a text is cut piece by piece instead of into a list of all its pieces.
LONG_TEXT = 1_000_000
#: Rows whose ids a worker hands on at once, so that it never holds those of a whole batch.
ROWS_AT_ONCE = 250


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes to rank from a file of lines ``base64 rank``; its size is that of one vocabulary."""
    rows = spark.read.text(path if "://" in path else f"file://{path}").collect()
    return {base64.b64decode(a): int(b) for a, b in (r[0].split() for r in rows if r[0])}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i : i + 1] for i in range(len(piece))]
    if len(parts) > 200:
        return _merge_long(parts, ranks)
    none, rank = len(ranks) + 1, ranks.get
    pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
    while pairs and (best := min(pairs)) != none:
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = rank(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(parts: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """As above for a piece of any length: a heap yields the lowest rank, leftmost first."""
    n = len(parts)
    after, before, live = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
    heap = [(r, i, parts[i] + parts[i + 1]) for i in range(n - 1) if (r := ranks.get(parts[i] + parts[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, joined = heapq.heappop(heap)
        j = after[i] if live[i] else n
        if j >= n or parts[i] + parts[j] != joined:
            continue
        parts[i], live[j], after[i] = joined, False, after[j]
        if after[j] < n:
            before[after[j]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < n:
                pair = parts[left] + parts[after[left]]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], left, pair))
    return [ranks[p] for p, alive in zip(parts, live, strict=True) if alive]


class Encoder(dict):
    """Maps a piece of text to its ids, packed as little-endian 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= STORED_PIECES:
            self.clear()
        ids = np.array(merge_piece(piece.encode(), self.ranks), "<u4").tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        pieces = self.pattern.findall(text) if len(text) < LONG_TEXT else (m[0] for m in self.pattern.finditer(text))
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=1)
def worker_encoder(ranks: Broadcast, pattern: str) -> Encoder:
    """The encoder that all tasks of one worker share, with the pieces they have met."""
    return Encoder(ranks.value, pattern)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids`` (binary, little-endian unsigned 32-bit) in place of ``text``.

    Null and empty texts have no ids. Every row comes back once, repeated or not. A
    column named ``token_ids`` is replaced; all others stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    others = [c for c in docs.columns if c != text and c.lower() != "token_ids"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared, pattern)
        for b in (batch.slice(i, ROWS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
            ids = pa.array([encoder.encode(t.as_py()) for t in b.column(text)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in others), ids], [*others, "token_ids"])

    rows = docs.select(*others, text)
    return rows.mapInArrow(of_batches, rows.drop(text).withColumn("token_ids", F.lit(b"")).schema)


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with column ``into``: the bytes that ``ids`` stand for.

    Bytes and not text, as some sequences of ids are no valid UTF-8. A column
    named ``into`` is replaced.
    """
    docs = docs.select([c for c in docs.columns if c.lower() != into.lower()])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {i: piece for piece, i in shared.value.items()}
        for b in (batch.slice(i, ROWS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
            texts = [b"".join(map(pieces.__getitem__, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in b.column(ids)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.binary())], [*b.schema.names, into])

    return docs.mapInArrow(of_batches, docs.withColumn(into, F.lit(b"")).schema)
