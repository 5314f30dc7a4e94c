"""Stages of the corpus pipeline on small made-up tables with repeated rows and shared or missing ids."""

import pytest

import corpus_pipeline

SEA = "the sea was calm that morning and the boats went out before the sun had reached the harbour wall"
HILL = "beyond the hill a narrow road leads past three farms to an old mill where nobody has lived for years"
FIRE = "sparks rose from the forge while the smith turned a long bar of iron over in the white hot coals"
KIND = "doc_id long, text string, source string, row int, words string"


@pytest.fixture
def docs(spark):
    rows = [(5, SEA, "a"), (2, SEA.upper(), "b"), (5, HILL, "a"), (7, FIRE, None), (7, FIRE, "c"), (None, FIRE, "d"), (None, None, None), (9, "", "a")]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], KIND).repartition(3)


def kept(rows):
    return sorted((r["doc_id"], r["text"] or "") for r in rows.collect() if r["doc_id"] is not None)


def test_one_document_of_each_group_stays(spark, docs):
    got = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    assert kept(got) == [(2, SEA.upper()), (5, HILL), (7, FIRE), (9, "")]
    assert got.count() == 4


def test_benchmark_text_goes_whatever_the_id(spark, docs, tmp_path):
    spark.createDataFrame([(1, FIRE[:80]), (2, HILL)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.reject_benchmark_text(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert kept(got) == [(2, SEA.upper()), (5, SEA), (9, "")]
    assert got.count() == 4
