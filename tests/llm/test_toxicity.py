import random

from feedgate.llm import toxicity


def made_up(n, seed):
    """Texts of invented words; a third of them insult with invented words, too."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        if i % 3 == 0:
            for _ in range(rng.randint(1, 4)):
                text.insert(rng.randrange(len(text)), rng.choice(["Zquorg", "zquorging", "flonkish!", "flonk"]))
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up(900, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id % 5 <> 0"), labels)
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.score(docs, model).collect()}
    unseen = [(got[i] >= 0.5) == bool(t) for i, _, t in rows if i % 5 == 0]
    assert len(got) == len(rows) and sum(unseen) / len(unseen) > 0.97


def test_odd_texts_and_missing_labels(spark, docs, no_docs, texts):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for model in (toxicity.train(docs, none), toxicity.train(no_docs, none)):
        got = toxicity.score(docs, model).collect()
        assert len(got) == len(texts) and {r["toxicity"] for r in got} == {0.0} and got[0]["term"] == "x"


def test_features_of_odd_texts(texts):
    kinds = toxicity.WordKinds({"flonk*": 2.0})
    assert len({len(toxicity.features(t, kinds)) for t in texts}) == 1
    assert toxicity.features("you fl0nky thing", kinds)[0] == 2.0


def test_two_labels_and_repeated_rows(spark):
    rows = made_up(300, 2)
    docs = spark.createDataFrame([r[:2] for r in rows] * 2, "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(i, 0) for i, _, t in rows if t], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = toxicity.score(docs, model).collect()
    assert len(got) == 600 and sum((r["toxicity"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in got) > 580
