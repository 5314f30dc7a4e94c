import base64
import os

import numpy as np
import tiktoken

from feedgate.llm.byte_bpe import SPLIT_PATTERN, decode, encode, merge_piece, read_ranks


def ranks_of():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}


def test_ids_equal_the_library_and_decode_to_the_text(spark, docs, texts):
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert ranks == ranks_of()
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = decode(encode(docs, ranks), ranks).collect()
    assert len(got) == len(texts) and got[0]["term"] == "x"
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert r["decoded"].decode() == text


def test_long_and_short_pieces_merge_alike():
    ranks = ranks_of()
    known = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    for piece in ("abcabc" * 60, "na" * 150, "é" * 130, "straßenbahn", "zzzzzzz"):
        assert merge_piece(piece.encode(), ranks) == known.encode_ordinary(piece)


def test_no_documents(no_docs):
    assert encode(no_docs, ranks_of()).count() == 0


def test_columns_with_the_names_of_results_are_replaced(docs):
    from pyspark.sql import functions as F

    got = decode(encode(docs.withColumns({"token_ids": F.lit(1), "Decoded": F.lit(2)}), ranks_of()), ranks_of())
    assert got.columns == [*(c for c in docs.columns if c != "text"), "token_ids", "decoded"] and got.count() == docs.count()
