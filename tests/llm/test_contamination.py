import plain
from pyspark.sql import functions as F

from feedgate.llm.contamination import find_benchmark

# Items made up for the test: one of several windows, equal ones, a short one, one without words, one found nowhere.
ITEMS = [
    (1, "Cat sat on the mat and looked at the dog that slept by"),
    (2, "cat sat on the MAT and looked at the dog that slept by"),
    (10, "two words"),
    (11, "..."),
    (12, None),
    (13, "x x x x x x x x x x x"),
    (14, "nothing like this stands in any of the given texts at all"),
]


def check(docs, texts, items):
    frame = docs.sparkSession.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_benchmark(docs, frame).collect()}
    assert got == {i: plain.benchmark(t, items) for i, t in enumerate(texts)}


def test_hits_match_a_plain_search(docs, texts):
    check(docs, texts, ITEMS)


def test_several_scans_give_the_same(docs, texts, monkeypatch):
    monkeypatch.setattr("feedgate.llm.contamination.TERMS_A_SCAN", 1)
    check(docs, texts, ITEMS)


def test_words_out_of_order_are_near(spark):
    docs = spark.createDataFrame([(0, "nine eight seven six five four three two one zero"), (1, "zero one two three four five six seven eight nine")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "zero one two three four five six seven eight nine")], "item_id long, text string")
    got = {r["doc_id"]: (r["items"], r["near_items"]) for r in find_benchmark(docs, items).collect()}
    assert got == {0: ([], ["7"]), 1: (["7"], [])}


def test_a_changed_rare_word_leaves_the_copy_near(spark):
    words = "zero one two three four five six rare eight nine ten eleven twelve thirteen fourteen"
    texts = [words.replace("rare", "other"), "a text with one rare word", words.replace("rare", "other").replace("six", "new").replace("eight", "more")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, words), (8, words.replace("rare", "unknown"))], "item_id long, text string")
    got = {r["doc_id"]: (r["items"], r["near_items"]) for r in find_benchmark(docs, items).collect()}
    assert got == {0: ([], ["7", "8"]), 1: ([], []), 2: ([], [])}


def test_empty_tables(docs, no_docs, texts):
    check(docs, texts, [(12, None)])
    assert find_benchmark(no_docs, docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
