from math import isclose

import plain

from feedgate.llm import language_model


def test_scores_match_a_plain_model(docs, texts):
    known = [t for i, t in enumerate(texts) if i % 4]
    model = language_model.train(docs.where("doc_id % 4 <> 0"))
    got = {r["doc_id"]: r for r in language_model.score(docs, model).collect()}
    assert len(got) == len(texts)
    for i, (n, seen, base, score) in enumerate(plain.bigram_scores(known, texts)):
        r = got[i]
        assert (r["n_tokens"], r["n_known"]) == (n, seen)
        assert isclose(r["base_score"], base, rel_tol=1e-6) and isclose(r["score"], score, rel_tol=1e-4)


def test_small_blocks_give_the_same(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "LEAST_SHARDS", 3)
    model = language_model.train(docs)
    assert model.tokens == sum(n for n, *_ in plain.bigram_scores(texts, texts))


def test_no_training_text(docs, no_docs, texts):
    got = language_model.score(docs, language_model.train(no_docs)).collect()
    assert len(got) == len(texts) and {r["n_known"] for r in got} == {0}
