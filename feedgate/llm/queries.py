"""Each operator applied to its whole table, with the results reduced to digests and counts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm import byte_bpe, contamination, language_model, licenses, line_dedup, merge_bpe, personal_data, quality, simhash, toxicity, warc
from feedgate.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MERGE_FILE = "byte_bpe_50k.json"


def rank_file(folder: str | None = None) -> str:
    """The rank file in the folder of public tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def merge_file(folder: str | None = None) -> str:
    """The tokenizer file with a list of merges, in the folder that :func:`rank_file` describes."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MERGE_FILE)


def remainder(doc_id: Column, by: int) -> Column:
    """A stable way to set rows aside: the checksum of the id as text, modulo ``by``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % by


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document under a model learned from nine tenths of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder(F.col("doc_id"), 10) == 0, F.lit(False))
    scores = language_model.score(docs, language_model.train(docs.where(~held_out)))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", language_model.perplexity(F.col("score"), F.col("n_tokens")).alias("perplexity")
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to web archives and read back, with the digest of its full payload."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    records = warc.decode_payloads(warc.reassemble(warc.read_archives(spark, warc.archive(pages, "page_id"))))
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d*)", 1).try_cast("bigint")
    revisit = F.col("record_type") == "revisit"
    return records.select(
        page(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type",
        F.when(revisit, page(F.col("refers_to"))).alias("refers_to"),
    )


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that every document names, by phrase or by a notice that nearly matches a template."""
    found = licenses.find_licenses(read_table(spark, tables, "documents"))
    labels = F.array_sort(F.array_union("phrase_labels", "template_labels"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        "score",
    )


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    ranks = byte_bpe.read_ranks(spark, rank_file())
    encoded = byte_bpe.encode(read_table(spark, tables, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def merged_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded by a tokenizer file's merges and decoded again, as digests of both."""
    vocabulary = merge_bpe.read_vocabulary(spark, merge_file())
    encoded = merge_bpe.encode(read_table(spark, tables, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return merge_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that stand on too many documents of its source."""
    return line_dedup.drop_boilerplate(read_table(spark, tables, "documents"), "source")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition counts of every document and whether it is kept."""
    found = quality.judge(read_table(spark, tables, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("natural")).alias("kept"), "class_distance", "word_distance"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is toxic, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    model = toxicity.train(docs.where(~held_out), read_table(spark, tables, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"))
    base = [k.name for k in personal_data.KINDS if k.always]
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), listed("spans").alias("spans"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Which benchmark items every document repeats, and how many of its words they cover."""
    found = contamination.find_benchmark(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
