import random

import pytest
from pyspark.sql import functions as F

from feedgate.llm.periodic import find_runs, runs_of

from plain import SPACED, runs


def some_words(some):
    """Words made up for the test, often with a phrase repeated in their midst."""
    word = lambda: some.randrange(some.choice((1, 2, 4, 9)))
    phrase = [word() for _ in range(some.randrange(1, 7))]
    return [word() for _ in range(some.randrange(20))] + phrase * some.randrange(7) + [word() for _ in range(some.randrange(9))]


def test_runs_equal_a_search_of_all_periods():
    some = random.Random(11)
    for _ in range(4000):
        words, least_words, least_repeats = some_words(some), some.choice((1, 6)), some.choice((2, 3, 4))
        assert runs_of(words, least_words, least_repeats) == runs(words, least_words, least_repeats)


def test_long_periods_and_runs_within_runs():
    some = random.Random(2)
    phrase = [some.randrange(500) for _ in range(900)] + ["no"] * 8
    words = ["before", *phrase * 5, "after"]
    assert runs_of(words) == sorted([(1, 5 * 908, 908), *((901 + 908 * i, 8, 1) for i in range(5))])


def test_every_document_keeps_its_columns(docs, texts):
    got = find_runs(docs.withColumn("Repeats", F.lit(0))).collect()
    assert len(got) == len(texts)
    for r in got:
        words = SPACED.findall(texts[r["doc_id"]] or "")
        want = runs(words, 6, 4)
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r["term"] == "x" and r["repeats"]["n_words"] == len(words)
        assert [tuple(x) for x in r["repeats"]["runs"]] == want
        assert r["repeats"]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_no_documents_and_wrong_parameters(docs, no_docs):
    assert find_runs(no_docs).count() == 0
    with pytest.raises(ValueError):
        find_runs(docs, least_repeats=1)
