"""Cleans a text collection for language-model training, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import ranks_path, token_round_trip
from marquee.llm.decontamination import without_items
from marquee.llm.jaccard_join import first_of_groups
from marquee.llm.repetition import without_repetition
from marquee.llm.secret_scan import without_secrets
from marquee.session import read_table, run_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are very short or repeat themselves."""
    return without_repetition(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return first_of_groups(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without_items(docs, read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets; the length column follows the new text."""
    masked = without_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds token ids and keeps the documents whose text they decode to."""
    coded = token_round_trip(docs, ranks_path(), with_ids=True)
    return coded.where(F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secrets),
    ("token ids", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage is written to the shared folder and read by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
