"""Interpolated modified Kneser-Ney bigram model over words.

The probability of a word w after v is

    (c(v w) - D) / c(v)  +  b(v) * P(w)
    P(w) = (N(w) - D) / N  +  b * 1 / (V + 1)

with c the counts of the training text, N(w) the number of different words
that w follows, and three discounts D for counts of one, two and more. What
the discounts take away is the weight b of the lower order.

Three passes over the text do the work. The first counts the pairs: each task
sums its own, deals them by hash over shards, and each shard becomes a file,
an array of sorted hashes followed by their counts. The second pass looks
every pair up and gathers, for each word, its count, N(w) and how many of its
pairs occur once, twice and more often; a pair met c times adds 1/c each
time, so nothing but word totals is shuffled. They become a second set of
files. The third pass scores texts. Workers map the files into memory, so the
model takes no heap and all workers of a machine share its pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedgate.sources.staging import new_path, remove_at_exit

END, START = np.uint64(1), np.uint64(2)
#: Text bytes that one file of the model answers for.
SHARD_BYTES = 64 << 20
LEAST_SHARDS = 128
#: Tokens that a task holds at a time; a longer text is still scored whole.
BLOCK_TOKENS = 500_000
#: Keys whose sums a task keeps before it deals them out.
HELD_KEYS = 2_500_000
#: Added to every count of the plain word model.
ADDED = 0.1
WORD_FIELDS = ("count", "lefts", "once", "twice", "more")


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit hashes of word pairs, well mixed in every bit."""
    h = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + np.uint64(0x632BE59BD9B4E019))
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(29))


def token_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of the words between blanks, A-Z lower-cased, then that of the end."""
    words = (text or b"").lower().split()
    return np.fromiter(chain(map(xxhash.xxh3_64_intdigest, words), (int(END),)), np.uint64, len(words) + 1)


@dataclass
class Block:
    """The tokens of some texts in a row; ``ends`` are the positions after each text's last token."""

    ids: list
    tokens: np.ndarray
    ends: np.ndarray

    @property
    def before(self) -> np.ndarray:
        """The token before each token; a text's first one follows the start."""
        left = np.empty_like(self.tokens)
        left[1:], left[0] = self.tokens[:-1], START
        left[self.ends[:-1]] = START
        return left


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The texts of Arrow batches with columns ``doc_id`` and ``text``, some millions of tokens at a time."""
    ids, parts, held = [], [], 0
    for b in batches:
        for doc_id, text in zip(b.column("doc_id"), b.column("text"), strict=True):
            parts.append(token_hashes(text.as_py()))
            ids.append(doc_id.as_py())
            held += len(parts[-1])
            if held >= BLOCK_TOKENS:
                yield Block(ids, np.concatenate(parts), np.cumsum([len(p) for p in parts]))
                ids, parts, held = [], [], 0
    if ids:
        yield Block(ids, np.concatenate(parts), np.cumsum([len(p) for p in parts]))


class HashArrays:
    """Sorted hashes with their values, in files of one shard each, mapped into memory."""

    def __init__(self, files: dict[int, str], shards: int, fields: int):
        self.shards, self.fields = shards, fields
        self.maps = {shard: unpack(np.memmap(path, np.uint8, "r"), fields) for shard, path in files.items()}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Values for sorted ``keys``, a row for each field; zero for unknown ones."""
        out = np.zeros((self.fields, len(keys)))
        cuts = np.searchsorted(keys, shard_starts(self.shards))
        for s, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(keys)], strict=True)):
            if a < b and s in self.maps:
                stored, values = self.maps[s]
                at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
                out[:, a:b] = np.where(stored[at] == keys[a:b], values[:, at], 0)
        return out


def shard_starts(shards: int) -> np.ndarray:
    """The lowest hash of each shard: shards are equal ranges of the hash."""
    return np.array([(s << 64) // shards for s in range(shards)], np.uint64)


def value_type(fields: int) -> type:
    """Pair counts, the bulk of the model, take 4 bytes; the words' totals stay exact with 8."""
    return np.float32 if fields == 1 else np.float64


def pack(keys: np.ndarray, values: np.ndarray) -> bytes:
    return keys.tobytes() + np.ascontiguousarray(values, value_type(len(values))).tobytes()


def unpack(raw: np.ndarray, fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of packed bytes, which may end with a line break."""
    kind = np.dtype(value_type(fields))
    n = len(raw) // (8 + kind.itemsize * fields)
    return raw[: 8 * n].view(np.uint64), raw[8 * n : (8 + kind.itemsize * fields) * n].view(kind).reshape(fields, n)


def sum_sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their values (a row for each field)."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values[:, order], first, axis=1)


def deal(keys: np.ndarray, values: np.ndarray, shards: int) -> pa.RecordBatch:
    """Sorted keys with their values as one row for each shard that has any."""
    cuts = [*np.searchsorted(keys, shard_starts(shards)), len(keys)]
    full = [s for s in range(shards) if cuts[s] < cuts[s + 1]]
    blobs = [pack(keys[cuts[s] : cuts[s + 1]], values[:, cuts[s] : cuts[s + 1]]) for s in full]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(blobs, pa.binary())], ["shard", "part"])


def summed(parts: Iterator[tuple[np.ndarray, np.ndarray]], fields: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Sums over a task's blocks, dealt out whenever they hold some millions of keys."""
    nothing = np.empty(0, np.uint64), np.empty((fields, 0))
    kept = nothing
    for keys, values in parts:
        kept = sum_sorted(np.concatenate([kept[0], keys]), np.concatenate([kept[1], values], axis=1))
        if len(kept[0]) > HELD_KEYS:
            yield deal(*kept, shards)
            kept = nothing
    if len(kept[0]):
        yield deal(*kept, shards)


def word_sums(b: Block, pairs: HashArrays) -> tuple[np.ndarray, np.ndarray]:
    """What a block adds to the ``WORD_FIELDS`` of its words."""
    left = b.before
    keys, at = np.unique(pair_hash(left, b.tokens), return_inverse=True)
    n = pairs.find(keys)[0][at]
    one, none = np.ones(len(n)), np.zeros(len(n))
    as_right = np.stack([one, 1 / n, none, none, none])
    as_left = np.stack([none, none, (n < 1.5) / n, ((n > 1.5) & (n < 2.5)) / n, (n > 2.5) / n])
    starts = np.zeros((5, len(b.ends)))
    starts[0] = 1
    return sum_sorted(np.concatenate([b.tokens, left, np.full(len(b.ends), START)]), np.concatenate([as_right, as_left, starts], axis=1))


def write_shards(parts: DataFrame, path: str, fields: int, shards: int) -> None:
    """Merge the tasks' parts of each shard and write it as ``shard=N/``.

    Spark's text writer puts a single value and one line break in each file,
    on any storage, and commits only the files of tasks that succeeded.
    """

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        found = [unpack(np.frombuffer(x.as_py(), np.uint8), fields) for x in table.column("part")]
        keys, values = np.concatenate([k for k, _ in found]), np.concatenate([v for _, v in found], axis=1)
        keys, values = sum_sorted(keys, values.astype(np.float64))
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([pack(keys, values)], pa.binary())})

    merged = parts.repartition(shards, "shard").groupBy("shard").applyInArrow(merge, "shard int, part binary")
    merged.select("shard", F.col("part").cast("string").alias("part")).write.partitionBy("shard").text(path)


@dataclass
class Files:
    """Where the workers find a set of hash arrays."""

    root: str
    names: dict[int, str]
    shards: int
    fields: int
    copied: bool

    def open(self) -> HashArrays:
        top = SparkFiles.get(self.root) if self.copied else self.root
        return HashArrays({s: f"{top}/{n}" for s, n in self.names.items()}, self.shards, self.fields)


def locate(docs: DataFrame, path: str, shards: int, fields: int) -> Files:
    """List the files under ``path``.

    Storage that is mounted on the machines is mapped where it lies. Any
    other storage is copied to each executor once, by Spark.
    """
    spark = docs.sparkSession
    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path")
    names = ("/".join(r["path"].split("/")[-2:]) for r in found.collect())
    names = {int(n.removeprefix("shard=").partition("/")[0]): n for n in names}
    local = path.startswith(("file:", "/"))
    if not local:
        spark.sparkContext.addFile(path, recursive=True)
    root = "/" + path.removeprefix("file:").lstrip("/") if local else path.rstrip("/").split("/")[-1]
    return Files(root, names, shards, fields, not local)


@dataclass
class Model:
    """A trained model: its hash arrays and a few totals."""

    pairs: Files
    words: Files
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    tokens: int
    distinct: int
    pair_types: int
    word_kinds: tuple[float, float, float]

    def scores(self, block: Block, pairs: HashArrays, words: HashArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its log10 probability, that of the plain word model, and its training count."""
        keys, back = np.unique(pair_hash(block.before, block.tokens), return_inverse=True)
        joint = pairs.find(keys)[0][back]
        own, at = np.unique(np.concatenate([block.tokens, [START]]), return_inverse=True)
        count, lefts, once, twice, more = words.find(own)
        spare = sum(d * n for d, n in zip(self.word_discounts, self.word_kinds, strict=True)) / max(self.pair_types, 1)
        lefts = np.rint(lefts)
        single = np.maximum(lefts - discount(lefts, self.word_discounts), 0) / max(self.pair_types, 1)
        single += (spare if self.pair_types else 1.0) / (self.distinct + 1)
        weight = self.pair_discounts[0] * once + self.pair_discounts[1] * twice + self.pair_discounts[2] * more
        here = at[:-1]
        before = np.empty_like(here)
        before[1:], before[0] = here[:-1], at[-1]
        before[block.ends[:-1]] = at[-1]
        seen = count[before]
        p = single[here]
        high = np.maximum(joint - discount(joint, self.pair_discounts), 0) + weight[before] * p
        p = np.where(seen > 0, high / np.maximum(seen, 1), p)
        base = np.log10((count[here] + ADDED) / (self.tokens + ADDED * (self.distinct + 1)))
        return np.log10(p), base, count[here]


def discount(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.select([counts >= 2.5, counts >= 1.5, counts >= 0.5], [by[2], by[1], by[0]], 0.0)


def discounts(n1: float, n2: float, n3: float, n4: float) -> tuple[float, float, float]:
    """The three discounts from how many counts are 1, 2, 3 and 4; halves where the text is too small to tell."""
    if min(n1, n2, n3, n4) <= 0:
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.01), k + 0.99) for k, d in enumerate(found))


def train(docs: DataFrame) -> Model:
    """Learn from the ``text`` of every row; a null text is an empty one."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(LEAST_SHARDS, -(-size // SHARD_BYTES))
    pair_path, word_path = new_path(spark, "pair-counts"), new_path(spark, "word-counts")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (np.unique(pair_hash(b.before, b.tokens), return_counts=True) for b in blocks(batches))
        yield from summed(((keys, n[None].astype(float)) for keys, n in found), 1, shards)

    for path in (pair_path, word_path):
        remove_at_exit(spark, path)
    write_shards(texts.mapInArrow(count_pairs, "shard int, part binary"), pair_path, 1, shards)
    pairs = locate(docs, pair_path, shards, 1)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = pairs.open()
        yield from summed((word_sums(b, stored) for b in blocks(batches)), len(WORD_FIELDS), shards)

    write_shards(texts.mapInArrow(count_words, "shard int, part binary"), word_path, len(WORD_FIELDS), shards)
    words = locate(docs, word_path, shards, len(WORD_FIELDS))
    return Model(pairs, words, *_totals(docs, pairs, words))


def _totals(docs: DataFrame, pairs: Files, words: Files) -> tuple:
    """Discounts and totals, summed over the shards by one task each."""
    spark = docs.sparkSession

    def of_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joint, single = pairs.open().maps, words.open().maps
        for b in batches:
            rows = []
            for s in b.column("shard").to_pylist():
                n = joint[s][1][0] if s in joint else np.empty(0)
                keys, values = single.get(s, (np.empty(0, np.uint64), np.empty((len(WORD_FIELDS), 0))))
                lefts, own = np.rint(values[1]), keys != START
                rows.append([float((n == k).sum()) for k in (1, 2, 3, 4)] + [float((lefts == k).sum()) for k in (1, 2, 3, 4)]
                            + [float(len(n)), float(values[0][own].sum()), float((own & (values[0] > 0)).sum()), float((lefts >= 3).sum())])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in zip(*rows, strict=True)], [f"c{i}" for i in range(12)])

    ids = spark.range(pairs.shards, numPartitions=min(pairs.shards, 1000)).select(F.col("id").cast("int").alias("shard"))
    sums = ids.mapInArrow(of_shards, ", ".join(f"c{i} double" for i in range(12)))
    t = [x or 0.0 for x in sums.agg(*[F.sum(f"c{i}") for i in range(12)]).first()]
    return discounts(*t[:4]), discounts(*t[4:8]), int(t[9]), int(t[10]), int(t[8]), (t[4], t[5], t[11])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Scores are log10 probabilities of the whole text with its end; an empty
    or null text consists of the end alone. ``n_known`` counts the tokens
    that the training text has.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, words = model.pairs.open(), model.words.open()
        for b in blocks(batches):
            p, base, count = model.scores(b, pairs, words)
            starts = np.concatenate([[0], b.ends[:-1]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(b.ids, id_type),
                    pa.array(b.ends - starts, pa.int64()),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), starts), pa.int64()),
                    pa.array(np.full(len(starts), model.tokens), pa.int64()),
                    pa.array(np.add.reduceat(base, starts), pa.float64()),
                    pa.array(np.add.reduceat(p, starts), pa.float64()),
                ],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(of_batches, schema)


def perplexity(score: Column, n_tokens: Column) -> Column:
    """Perplexity of a text from its log10 probability."""
    return F.pow(F.lit(10.0), -score / n_tokens)
