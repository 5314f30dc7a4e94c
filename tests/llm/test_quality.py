import math
import random

import plain
from pyspark.sql import functions as F

from feedgate.llm.quality import jensen_shannon, judge


def test_counts_match_a_plain_count(docs, texts):
    got = {r["doc_id"]: r for r in judge(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain.quality(t)


def test_distance(spark):
    row = spark.range(1).select(
        jensen_shannon(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1.0))).alias("far"),
        jensen_shannon(F.array(F.lit(0.5), F.lit(0.5)), F.array(F.lit(0.5), F.lit(0.5))).alias("same"),
        jensen_shannon(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.5), F.lit(0.5))).alias("half"),
    ).first()
    assert row["far"] == 1 and row["same"] == 0
    assert math.isclose(row["half"], math.sqrt((math.log2(4 / 3) + 0.5 * math.log2(2 / 3) + 0.5) / 2))


def test_strange_texts_stand_out(spark):
    plain_text = "the story of a man that was in the house and went to the sea for fish. " * 10
    rows = [(i, plain_text + str(i), "en") for i in range(50)] + [(50, "QX7#" * 200, "en"), (51, "QX7#", "en")]
    got = {r["doc_id"]: r for r in judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [i for i, r in got.items() if not r["natural"]] == [50]
    assert got[51]["class_distance"] is None


def test_unnatural_words_and_lists_stand_out(spark):
    # Texts made up for the test, of common and other words in the proportions of prose.
    rng = random.Random(1)
    common = {"en": "the of and to in that was for", "es": "el los de y en las por con"}
    rare = ["house", "story", "river", "table", "garden", "winter", "letter", "stone", "morning", "road"]

    def text(lang, share=0.3, sep=" "):
        return sep.join(rng.choice(common[lang].split() if rng.random() < share else rare) for _ in range(300)) + "."

    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "es"] * 50)]
    rows += [(100, text("es"), "en"), (101, text("en", share=0), "en"), (102, text("en", sep=" | "), "en")]
    rows += [(200 + i, text("en", share=0) + " the" * (i % 3), "pl") for i in range(50)]
    got = {r["doc_id"]: r for r in judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert sorted(i for i, r in got.items() if not r["natural"]) == [100, 101, 102]
    assert all(got[i]["class_distance"] < 0.1 < got[i]["word_distance"] for i in (100, 101))
    assert got[102]["word_distance"] < 0.3


def test_no_documents(no_docs):
    assert judge(no_docs).count() == 0
