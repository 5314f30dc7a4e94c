"""The corpus pipeline: documents in, token ids of the clean ones out.

Five stages run one after the other. Each reads what its predecessor kept and
writes its own result to shared storage, so a failure costs one stage.

1. toxicity: documents that the trained model finds toxic are rejected.
2. line_dedup: lines that stand on too many documents of a source are cut.
3. near_duplicates: one document of each group of near-duplicates stays.
4. decontamination: documents that repeat a benchmark item are rejected.
5. tokens: texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm import byte_bpe, contamination, line_dedup, simhash, toxicity
from feedgate.llm.queries import rank_file
from feedgate.llm.text import row_key
from feedgate.operators.attach import broadcast_if_small
from feedgate.sources.staging import stage
from feedgate.sources.tables import read_table


def without(docs: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose keys (column ``row``) stand in ``rows``."""
    gone = broadcast_if_small(stage(rows.select(F.col("row").alias("__row")), name))
    return docs.withColumn("__row", row_key()).join(gone, "__row", "left_anti").select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    scores = toxicity.score(docs.select(row_key().alias("row"), "text"), model)
    return without(docs, scores.where("toxicity >= 0.5"), "toxic")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines; ``n_chars`` follows the text."""
    cut = line_dedup.drop_boilerplate(docs, "source", counts=False)
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    If that document was stored several times, one of its rows stays.
    """
    rows = docs.select(row_key().alias("doc_id"), "text")
    groups = stage(simhash.near_duplicates(rows, shingle_words=3, max_bits=3).withColumnRenamed("doc_id", "row"), "groups")
    kept = without(docs, groups.where("row <> component_id"), "near-duplicates")
    again = groups.where("row = component_id").groupBy("row").count().where("count > 1")
    again = stage(again.select(F.col("row").alias("__row")), "repeated")
    keyed = kept.withColumn("__row", row_key())
    one_each = keyed.join(broadcast_if_small(again), "__row", "left_semi").dropDuplicates(["__row"])
    return keyed.join(broadcast_if_small(again), "__row", "left_anti").union(one_each).select(docs.columns)


def reject_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    rows = docs.select(row_key().alias("doc_id"), "text")
    found = contamination.find_benchmark(rows, read_table(spark, sf_dir, "benchmark"))
    return without(docs, found.where("n_hit > 0").withColumnRenamed("doc_id", "row"), "contaminated")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids (little-endian, 32 bits each) in place of the text."""
    encoded = byte_bpe.encode(docs, byte_bpe.read_ranks(spark, rank_file()))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", cut_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", reject_benchmark_text),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
