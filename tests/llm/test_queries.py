"""The digests, counts and labels that the queries derive from the operators' results, against plain versions."""

import hashlib
import zlib

import numpy as np
import pytest
import tiktoken

import plain
from feedgate.llm import queries
from feedgate.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from feedgate.llm.licenses import PHRASES

BENCHMARK = [("b1", "the cat sat on the mat and looked at the dog that slept"), (2, "two words"), ("b3", None), ("b4", "never seen anywhere")]
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
remainder = lambda i, by: zlib.crc32(str(i).encode()) % by


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(str(i), t) for i, t in BENCHMARK], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(0, 22)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows(query, spark, tables, texts):
    got = {r["doc_id"]: r for r in query(spark, tables).collect()}
    assert sorted(got) == list(range(len(texts)))
    return [(i, t, got[i]) for i, t in enumerate(texts)]


def test_language_model_scores(spark, tables, texts):
    train = [t for i, t in enumerate(texts) if remainder(i, 10)]
    total = sum(len(plain.SPACED.findall(t or "")) + 1 for t in train)
    for (i, _, r), want in zip(rows(queries.language_model_scores, spark, tables, texts), plain.bigram_scores(train, texts), strict=True):
        assert r["held_out"] == (not remainder(i, 10)) and r["train_tokens"] == total
        assert (r["n_tokens"], r["n_known"]) == want[:2] and (r["base_score"], r["score"]) == pytest.approx(want[2:], rel=1e-4)


def test_simhash_groups(spark, tables, texts):
    marks = {i: plain.simhash(t) for i, t in enumerate(texts)}
    roots = plain.groups(marks)
    for i, _, r in rows(queries.simhash_groups, spark, tables, texts):
        assert (r["fingerprint"], r["component_id"]) == (f"{marks[i]:016x}", roots[i])


def test_license_notices(spark, tables, texts):
    for _, text, r in rows(queries.license_notices, spark, tables, texts):
        n, places, labels = plain.phrases(text, PHRASES)
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (n, len(places), min(places, default=None), max(places, default=None))
        assert r["base_labels"] == ",".join(labels) and 0 <= r["score"] <= 1
        found = r["labels"].split(",") if r["labels"] else []
        assert set(labels) <= set(found) and found == sorted(set(found))


def test_token_ids(spark, tables, texts):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(spark, queries.rank_file()), special_tokens={})
    for _, text, r in rows(queries.token_ids, spark, tables, texts):
        ids = library.encode_ordinary(text or "")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r["decoded_sha256"] == sha(text or "")


def test_documents_without_boilerplate(spark, tables, texts):
    for _, text, r in rows(queries.documents_without_boilerplate, spark, tables, texts):
        assert r["text"] == text and r["n_dropped"] == 0 and r["term"] == "x"


def test_quality_verdicts(spark, tables, texts):
    for _, text, r in rows(queries.quality_verdicts, spark, tables, texts):
        n, chars, symbols, lines, repeats = plain.quality(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (n, chars, symbols, lines, repeats)
        assert r["base_failed"] == (n < 20 or 100 * repeats > 30 * n) and not (r["kept"] and r["base_failed"])


def test_toxicity_scores(spark, tables, texts):
    for i, _, r in rows(queries.toxicity_scores, spark, tables, texts):
        assert r["held_out"] == (not remainder(i, 5)) and 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)


def test_personal_data_spans(spark, tables, texts):
    for _, text, r in rows(queries.personal_data_spans, spark, tables, texts):
        want = plain.personal(text)
        assert r["base_sha256"] == sha(",".join(want)) and set(want) <= set(r["spans"].split(","))
        assert [r[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s.startswith(k) for s in want) for k in ("email", "ip", "card", "phone")]


def test_benchmark_overlap(spark, tables, texts):
    items = [(str(i), t) for i, t in BENCHMARK]
    for _, text, r in rows(queries.benchmark_overlap, spark, tables, texts):
        n, hit, found = plain.benchmark(text, items)
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (n, hit, len(found), sha(",".join(found)), hit > 0)
