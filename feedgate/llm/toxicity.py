"""Toxic documents, scored by boosted trees over a few dense features.

Labelled documents teach which words and word beginnings mark toxic texts;
beginnings cover inflected and compound forms. Together with the nearness of
a second person, capitals, punctuation and disguised spellings this lexicon
gives each text a short vector. Gradient-boosted trees learn from the vectors,
and an isotonic curve, fitted on rows that the trees have not seen, turns
their output into a probability.

Learning reads a bounded number of labelled rows. Scoring reads every text
whole, a batch at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedgate.operators.attach import broadcast_if_small
from feedgate.sources.staging import stage

#: Labelled rows to learn from at most; which ones is decided by a hash of their id.
TRAINING_ROWS = 20_000
LEXICON_TERMS = 2_000
#: Least log-likelihood ratio of a lexicon term; chance rarely gives as much.
LEAST_EVIDENCE = 25.0
STEMS = (4, 5, 6)
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti tuyo usted ustedes vosotros".split())
NEAR_WORDS = 5
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
INNER_SIGN = re.compile(r"[^\W\d_][\d@$!|*][^\W\d_]")
#: Distinct spellings that a task keeps the kind of.
STORED_WORDS = 500_000
SIGNS = ".,;:!?'\"()[]{}<>-–—…*"


def terms(word: str) -> list[str]:
    """What stands for a word in the lexicon: itself, and each of its beginnings with a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


class WordKinds(dict):
    """Maps a spelling to (weight in the lexicon, second person, disguised, all capitals)."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon

    def __missing__(self, spelled: str) -> tuple[float, bool, bool, bool]:
        if len(self) >= STORED_WORDS:
            self.clear()
        word = spelled.strip(SIGNS).lower()
        disguised = bool(INNER_SIGN.search(spelled))
        plain = word.translate(DISGUISES).replace("*", "") if disguised else word
        kinds = max(self.lexicon.get(t, 0.0) for t in terms(plain)), word in YOU, disguised, len(word) > 2 and spelled.isupper()
        self[spelled] = kinds
        return kinds


def features(text: str | None, kinds: WordKinds) -> list[float]:
    text = text or ""
    found = [kinds[w] for w in text.split()]
    n = max(len(found), 1)
    hits = [i for i, k in enumerate(found) if k[0]]
    you = [i for i, k in enumerate(found) if k[1]]
    close, j = 0, 0
    for i in hits:
        while j < len(you) and you[j] < i - NEAR_WORDS:
            j += 1
        close += j < len(you) and you[j] <= i + NEAR_WORDS
    size = max(len(text), 1)
    heaviest = sorted(k[0] for k in found)[-2:]
    return [
        max(heaviest, default=0.0),
        sum(heaviest),
        math.log1p(len(found)),
        math.log1p(len(hits)),
        len(hits) / n,
        close / max(len(hits), 1),
        len(you) / n,
        sum(k[2] for k in found) / n,
        sum(k[0] > 0 and k[2] for k in found) / n,
        sum(k[3] for k in found) / n,
        text.count("!") / size,
        text.count("?") / size,
        sum(map(text.count, ".,;:-")) / size,
    ]


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with ``features`` in place of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    others = [c for c in docs.columns if c not in ("text", "features")]
    rows = docs.select(*others, "text")
    schema = rows.drop("text").withColumn("features", F.array().cast("array<double>")).schema
    kinds_of = [to_arrow_type(f.dataType) for f in schema.fields]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = WordKinds(shared.value)
        for b in batches:
            vectors = [features(t.as_py(), kinds) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in others), pa.array(vectors, kinds_of[-1])], schema.names)

    return rows.mapInArrow(of_batches, schema)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms that stand in far more toxic texts than others, and after many different words there.

    The more such words, the larger a term's weight.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for toxic, text in zip(b.column("toxic").to_pylist(), b.column("text"), strict=True):
                own = {t for w in {w.strip(SIGNS).lower() for w in (text.as_py() or "").split()} if w for t in terms(w)}
                yield pa.RecordBatch.from_arrays([pa.array(sorted(own), pa.string()), pa.array([toxic] * len(own), pa.int32())], ["term", "toxic"])

    rows = labelled.select(F.col("toxic").cast("int").alias("toxic"), "text")
    size = rows.groupBy("toxic").count().collect()
    bad, good = (sum(r["count"] for r in size if r["toxic"] == k) for k in (1, 0))
    if not bad or not good:
        return {}
    counts = rows.mapInArrow(of_batches, "term string, toxic int").groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    whole, part = bad + good, F.col("a") + F.col("b")
    piece = lambda seen, expected: F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)
    evidence = piece(F.col("a"), part * bad / whole) + piece(F.col("b"), part * good / whole)
    evidence += piece(bad - F.col("a"), (whole - part) * bad / whole) + piece(good - F.col("b"), (whole - part) * good / whole)
    strong = (F.col("a") / bad > 5 * F.col("b") / good) & (evidence >= LEAST_EVIDENCE)
    likely = frozenset(r[0] for r in counts.where(strong).orderBy(evidence.desc(), "term").limit(LEXICON_TERMS).select("term").collect())

    def settings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text in b.column("text"):
                words = ["", *(w.strip(SIGNS).lower() for w in (text.as_py() or "").split())]
                own = {(t, before) for before, w in zip(words, words[1:], strict=False) if w for t in terms(w) if t in likely}
                pairs = list(zip(*own, strict=True)) or [(), ()]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in pairs], ["term", "before"])

    # Copies of one toxic text repeat all its words, but always after the same ones.
    places = rows.where("toxic = 1").select("text").mapInArrow(settings, "term string, before string").distinct().groupBy("term").count()
    enough = F.col("count") * 2 * math.log(whole / bad) >= LEAST_EVIDENCE
    return {r["term"]: math.log(r["count"]) for r in places.where(enough).collect()}


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    share: float


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``max_rows`` of the documents that ``labels`` marks (columns doc_id, toxic).

    Rows without a label or text are left out, a document that has both labels
    counts as toxic, and a row stored twice is learned from twice. If only one label
    occurs, the model gives every text the share of toxic ones. Only ids are
    shuffled to choose the rows. Seven tenths of them teach the trees and the others the
    curve that turns the trees' output into probabilities; the lexicon comes from all.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    marks = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = stage(docs.select("doc_id").distinct().join(marks, "doc_id").orderBy(order, "doc_id").limit(max_rows), "labelled-ids")
    known = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(broadcast_if_small(picked), "doc_id")
    rows = stage(known.withColumn("last", F.pmod(order, F.lit(10)) >= 7), "labelled-texts")
    found = rows.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    share = (found[1] or 0) / max(found[0], 1)
    lexicon = learn_lexicon(rows)
    vectors = stage(with_features(rows, lexicon), "labelled-features")
    vectors = vectors.select("last", F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features"))
    kinds = {(r["last"], r["label"]) for r in vectors.select("last", "label").distinct().collect()}
    if {(False, 0.0), (False, 1.0)} - kinds:
        return ToxicityModel(lexicon, None, None, share)
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(vectors.where("not last"))
    unseen = trees.transform(vectors.where("last")) if not {(True, 0.0), (True, 1.0)} - kinds else trees.transform(vectors)
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(unseen.select("label", vector_to_array("probability")[1].alias("raw")))
    return ToxicityModel(lexicon, trees, curve, share)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) in place of ``text``; null and empty texts are scored too."""
    if model.trees is None:
        return docs.drop("text").withColumn("toxicity", F.lit(model.share))
    kept = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*kept).alias("row"), "text")
    rows = with_features(packed, model.lexicon).withColumn("features", array_to_vector("features"))
    rows = model.trees.transform(rows).select("row", vector_to_array("probability")[1].alias("raw"))
    rows = model.curve.transform(rows)
    return rows.select("row.*", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("toxicity"))
