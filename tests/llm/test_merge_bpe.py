import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedgate.llm.merge_bpe import Encoder, Vocabulary, decode, encode, read_vocabulary
from feedgate.llm.queries import merge_file, merged_token_ids

ids_of = lambda packed: np.frombuffer(packed, "<u4").tolist()


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark, merge_file())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(merge_file())


def test_ids_equal_the_library_and_decode_to_the_text(docs, texts, vocabulary, library):
    got = decode(encode(docs, vocabulary), vocabulary).collect()
    assert len(got) == len(texts) and got[0]["term"] == "x"
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert ids_of(r["token_ids"]) == library.encode(text, add_special_tokens=False).ids
        assert r["decoded"] == text


def test_words_of_any_length_and_added_tokens(vocabulary, library):
    encoder, some = Encoder(vocabulary), random.Random(5)
    words = ["".join(some.choice("etaoinshrdlu") for _ in range(some.randrange(1, 600))) for _ in range(150)]
    ends = ["<|endoftext|>", "a <|endoftext|>  b<|endoftext|><|endoftext|> ", "<|endoftext|", "  <|endoftext|>\n"]
    for text in words + ends + ["na" * 150, "z" * 999, "é" * 130, "日本語" * 90]:
        assert ids_of(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_short_and_long_words_merge_alike(vocabulary):
    encoder = Encoder(vocabulary)
    for word in (b"a", b"straightforwardness", b"zzzzzzz", "größenwahn".encode(), b"\xff\x00 \x80"):
        assert encoder.merge(word) == encoder.merge_long(word).tolist()


def test_any_ids_decode_as_the_library_does(spark, vocabulary, library):
    some = random.Random(7)
    lists = [[some.randrange(50257) for _ in range(some.randrange(9))] for _ in range(300)]
    rows = spark.createDataFrame([(i, np.array(x, "<u4").tobytes()) for i, x in enumerate(lists)] + [(-1, None)], "i int, token_ids binary")
    for r in decode(rows, vocabulary).collect():
        assert r["decoded"] == (library.decode(lists[r["i"]], skip_special_tokens=False) if r["i"] >= 0 else "")


def test_columns_with_the_names_of_results_are_replaced(docs, no_docs, vocabulary):
    clashing = docs.withColumns({"Token_IDs": F.lit(1), "decoded": F.lit(2)})
    got = decode(encode(clashing, vocabulary), vocabulary)
    assert got.columns == [*docs.columns, "token_ids", "decoded"] and got.count() == docs.count()
    assert decode(encode(no_docs, vocabulary), vocabulary).count() == 0


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.path.dirname(merge_file()), "word_bpe_49k.json")) as f, pytest.raises(ValueError):
        Vocabulary(f.read())


def test_digests(spark, docs, texts, library, tmp_path):
    import hashlib

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in merged_token_ids(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
