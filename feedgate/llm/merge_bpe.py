"""Byte-level BPE from a tokenizer file: texts to token ids by its list of merges, and back.

The file names every token and, in order, the pairs of tokens that may be
merged. A text is cut at the file's added tokens and then into words. A short
word is held as one contiguous array of part boundaries beside an array of the
ranks of adjacent parts: the least rank is found by a scan, the boundary under it
is deleted, and the ranks of its two neighbours are looked up anew. Long words
go through the same steps with numpy, all places of the least rank at once. Corpora
repeat their words, so each task merges a distinct word once.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from feedgate.llm.batches import add_column

#: How byte-level tokenizers cut a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes that tokenizer files write as the character of the same number; the others follow from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Bytes from which on a word is merged with numpy.
LONG_WORD = 100
#: Distinct words that a worker keeps (about 120 MB); beyond this it starts its store anew.
STORED_WORDS = 500_000
#: Characters from which on a text is cut word by word instead of into a list of all its words.
LONG_TEXT = 1_000_000
NO_RANK = 1 << 30


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a tokenizer file stands for."""
    others = [b for b in range(256) if b not in PRINTED]
    return {chr(b): b for b in PRINTED} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens with their ids, the ranks of merges, and the added tokens of a tokenizer file.

    Only files whose words are cut by :data:`WORD_PATTERN`, whose merges make every
    token once, and whose added tokens match as they stand are understood; others are refused.
    """

    def __init__(self, content: str):
        file = json.loads(content)
        model, cut = file["model"], file["pre_tokenizer"]
        if file["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True) or model["type"] != "BPE" or model.get("ignore_merges"):
            raise ValueError("not the file of a plain byte-level BPE tokenizer")
        added = file["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that depend on the text around them are not supported")
        byte = byte_of_character()
        as_bytes = lambda token: bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        self.ids = {as_bytes(token): i for token, i in model["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in added}
        self.tokens = {i: token for token, i in self.ids.items()} | {i: as_bytes(content) for content, i in self.added.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        if len({a + b for a, b in self.ranks}) < len(self.ranks):
            raise ValueError("several merges make the same token")


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """The tokenizer file at ``path``, read by Spark so that it may lie in any store."""
    return Vocabulary(spark.read.text(path if "://" in path else f"file://{path}", wholetext=True).first()[0])


class Encoder(dict):
    """Maps a word to its token ids, packed as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.words = vocabulary, regex.compile(WORD_PATTERN)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self.added = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if longest_first else None
        self.merges: tuple | None = None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= STORED_WORDS:
            self.clear()
        raw = word.encode()
        parts = self.merge(raw) if len(raw) < LONG_WORD else self.merge_long(raw)
        self[word] = ids = np.array(parts, "<u4").tobytes()
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Token ids of a short word."""
        rank = lambda i: self.vocabulary.ranks.get((word[bounds[i] : bounds[i + 1]], word[bounds[i + 1] : bounds[i + 2]]), NO_RANK)
        bounds = list(range(len(word) + 1))
        ranks = [rank(i) for i in range(len(word) - 1)]
        while ranks and (least := min(ranks)) < NO_RANK:
            i = ranks.index(least)
            del bounds[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(i - 1)
            if i < len(ranks):
                ranks[i] = rank(i)
        ids = self.vocabulary.ids
        return [ids[word[a:b]] for a, b in zip(bounds, bounds[1:])]

    def merge_long(self, word: bytes) -> np.ndarray:
        """Token ids of a word of any length.

        A merge can only lead to later merges, as each token is made once, so all
        places of the least rank are merged in one step, overlapping ones from the left.
        """
        ids, size = self.vocabulary.ids, max(self.vocabulary.tokens) + 1
        if self.merges is None:
            keys = np.array([ids[a] * size + ids[b] for a, b in self.vocabulary.ranks], np.int64)
            order = np.argsort(keys)
            self.merges = keys[order], order, np.array([ids[a + b] for a, b in self.vocabulary.ranks], np.int64)
        keys, rank_of, made = self.merges

        def ranks_at(places: np.ndarray) -> np.ndarray:
            wanted = parts[places] * size + parts[places + 1]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[at] == wanted, rank_of[at], NO_RANK)

        parts = np.array([ids[bytes([b])] for b in range(256)], np.int64)[np.frombuffer(word, np.uint8)]
        ranks = ranks_at(np.arange(len(parts) - 1))
        while len(ranks) and (least := ranks.min()) < NO_RANK:
            hits = np.flatnonzero(ranks == least)
            first = np.flatnonzero(np.diff(hits, prepend=-2) > 1)  # where a row of overlapping places starts
            within = np.arange(len(hits)) - np.repeat(first, np.diff(first, append=len(hits)))
            hits = hits[within % 2 == 0]
            parts[hits] = made[least]
            parts, ranks = np.delete(parts, hits + 1), np.delete(ranks, hits)
            hits = hits - np.arange(len(hits))
            stale = np.concatenate([hits - 1, hits])
            stale = stale[(stale >= 0) & (stale < len(ranks))]
            ranks[stale] = ranks_at(stale)
        return parts

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for null."""
        out = []
        for i, stretch in enumerate(self.added.split(text or "") if self.added else [text or ""]):
            if i % 2:
                out.append(np.array([self.vocabulary.added[stretch]], "<u4").tobytes())
            elif len(stretch) < LONG_TEXT:
                out.extend(map(self.__getitem__, self.words.findall(stretch)))
            else:
                out.extend(self[m[0]] for m in self.words.finditer(stretch))
        return b"".join(out)


@lru_cache(maxsize=1)
def _worker_encoder(shared) -> Encoder:
    """The encoder that all tasks of one worker share, with the words they have met."""
    return Encoder(shared.value)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with column ``into``: the token ids of ``text``, little-endian unsigned 32-bit numbers.

    Null and empty texts have no ids. The text of an added token becomes that
    token. Every row, repeated or not, comes back once with its other columns;
    a column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return add_column(docs, text, into, "binary", pa.binary(), lambda: _worker_encoder(shared).encode)


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with column ``into``: the text that ``ids`` stand for.

    Bytes that are no valid UTF-8 become replacement characters; null becomes an
    empty text. A column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start() -> Callable:
        token = shared.value.tokens.__getitem__
        return lambda packed: b"".join(map(token, np.frombuffer(packed or b"", "<u4").tolist())).decode("utf-8", "replace")

    return add_column(docs, ids, into, "string", pa.string(), start)
