"""Benchmark text in a training corpus, found through a positional index.

Each benchmark item is cut into windows of consecutive words. A window can
only stand in a document that has its rarest word. If some words may differ,
one of its rarest words remains, of which it takes one more than may differ.
The index keeps the postings of those words alone: document, position, and
the words around it. Shifting a posting by the word's place in the window gives the only start the
window can have there; its other words are then compared in order of place.
Windows whose words stand close together but not as a phrase are reported as
proximity matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.text import letter_words, row_key
from feedgate.operators.attach import broadcast_if_small
from feedgate.sources.staging import stage

WINDOW_WORDS = 10
#: Rarest words that one scan of the corpus indexes; more take further scans.
TERMS_A_SCAN = 20_000


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(window, items): distinct runs of ``size`` words with the ids, as text, of the items that have them.

    A shorter item is one window; an item without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item"), letter_words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    runs = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    return runs.groupBy("window").agg(F.collect_set("item").alias("items"))


def with_rarest_words(windows: DataFrame, docs: DataFrame, near_share: float) -> DataFrame:
    """``windows`` with ``term`` and its first ``offset``, a row for each of their rarest words.

    A text with ``near_share`` of a window's different words has at least one
    of these. Words that no document has count among the rarest, but have no
    row.
    """
    terms = stage(windows.select(F.explode("window").alias("term")).distinct(), "benchmark-terms")
    found = docs.select(F.explode(F.array_distinct(letter_words("text"))).alias("term"))
    counts = found.join(broadcast_if_small(terms), "term").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    places = windows.select("window", "items", F.posexplode("window").alias("offset", "term")).where(F.array_position("window", F.col("term")) == F.col("offset") + 1)
    places = places.join(terms.join(counts, "term", "left"), "term")
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "offset", "term")))
    ranked = places.groupBy("window").agg(ranked.alias("ranked"), F.first("items").alias("items"))
    may_differ = F.size("ranked") - F.ceil(F.lit(near_share) * F.size("ranked"))
    rarest = F.slice("ranked", F.lit(1), (F.greatest(may_differ, F.lit(0)) + 1).cast("int"))
    return ranked.select("window", "items", F.explode(rarest).alias("key")).where("key.df > 0").select("window", "items", "key.term", "key.offset")


def index_words(docs: DataFrame, terms: list[str], reach: int) -> DataFrame:
    """(row, n_words, postings): for each row's key, where its text has ``terms``.

    A posting holds the term, its position, the position of the first of the
    surrounding words and those words, up to ``reach`` on either side.
    """
    rows = docs.select(row_key().alias("row"), letter_words("text").alias("words"))
    at = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(terms), i))) if terms else F.array().cast("array<int>")
    rows = rows.select("row", "words", at.alias("at"))
    posting = lambda i: F.struct(
        F.get("words", i).alias("term"),
        i.alias("position"),
        F.greatest(i - reach, F.lit(0)).alias("from"),
        F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, reach + 1 + F.least(i, F.lit(reach))).alias("around"),
    )
    return rows.select("row", F.size("words").cast("bigint").alias("n_words"), F.transform("at", posting).alias("postings"))


def find_benchmark(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, near_share: float = 0.8) -> DataFrame:
    """For every row of ``docs``: doc_id, n_words, n_hit, items, near_items.

    ``n_hit`` counts the words that lie in any occurrence of a window,
    ``items`` holds the sorted ids of the items found, and ``near_items``
    those of items with at least ``near_share`` of a window's different words
    within a window's reach of one of its rarest, in any order. Null and empty
    texts have no words and no hits, and an empty benchmark is found nowhere.
    Every row is judged by its own text, also without a doc_id or with one
    that other rows have.
    """
    windows = stage(benchmark_windows(items, size), "benchmark-windows")
    keyed = stage(with_rarest_words(windows, docs, near_share), "benchmark-keys")
    terms = [r[0] for r in keyed.select("term").distinct().sort("term").collect()]
    scans = [stage(index_words(docs, terms[i : i + TERMS_A_SCAN], size - 1), "postings") for i in range(0, max(len(terms), 1), TERMS_A_SCAN)]
    postings = scans[0]
    for more in scans[1:]:
        postings = postings.union(more)
    postings = postings.select("row", F.explode("postings").alias("p")).select("row", "p.*")
    pairs = postings.join(broadcast_if_small(keyed), "term").withColumn("start", F.col("position") - F.col("offset"))
    place = F.col("start") - F.col("from") + 1
    phrase = (place > 0) & (F.slice("around", F.greatest(place, F.lit(1)), F.size("window")) == F.col("window"))
    different = F.size(F.array_distinct("window"))
    close = F.size(F.array_intersect("around", "window")) >= F.ceil(F.lit(near_share) * different)
    pairs = pairs.select("row", "items", "start", F.size("window").alias("length"), phrase.alias("phrase"), "around", "window").where(F.col("phrase") | close)
    places = F.transform(F.collect_set(F.when(F.col("phrase"), F.struct("start", "length"))), lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    ids = lambda on: F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(on, F.col("items"))))))
    hits = pairs.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(places))).cast("bigint").alias("n_hit"), ids(F.col("phrase")).alias("items"), ids(~F.col("phrase")).alias("near_items")
    )
    none = F.array().cast("array<string>")
    rows = scans[0].select("row", "n_words").join(hits, "row", "left")
    return rows.select(
        "row.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")
    )
