"""Prepare documents for language-model training, from raw texts to token ids.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one
before it kept. ``run`` writes every stage's result below the shared folder and
reads it again, so a lost executor repeats no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import bpe, classifier, decontaminate, near_duplicates, quality, substrings
from shelfwatch.llm.queries import vocabulary_path
from shelfwatch.session import run_dir
from shelfwatch.sources.tables import read_table

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3
#: Documents with a larger share of benchmark words are dropped; of others only those passages go.
MOST_BENCHMARK = 0.5


def _with_text(docs: DataFrame, found: DataFrame, text: Column) -> DataFrame:
    """``docs`` with new texts, and with ``n_chars`` to match."""
    changed = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(classifier.score(docs, "text", model, quality.shape_grams) >= LEAST_QUALITY)


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, 80 % alike."""
    return near_duplicates.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that an earlier one has; those with nothing else go."""
    found = substrings.repeated_words(docs, name="_repeated")
    found = found.withColumn("text", F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(
        substrings.kept_text("text", "_repeated")))
    return _with_text(docs, found.where("_repeated is null or trim(text) <> ''"), F.col("text"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; those that mostly consist of them go."""
    hits = decontaminate.benchmark_hits("text", read_table(spark, tables_dir, "benchmark"))
    found = docs.withColumn("_hits", hits).withColumn("_hit", decontaminate.n_hit(F.col("_hits")))
    found = found.where(F.col("_hit") <= MOST_BENCHMARK * F.col("_hits.n_words"))
    return _with_text(docs, found, F.when(F.col("_hit") == 0, F.col("text")).otherwise(
        decontaminate.remove_hits("text", F.col("_hits"))))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with its id, language and source."""
    tokens = docs.withColumn("ids", bpe.encode(spark, "text", vocabulary_path()))
    return tokens.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_near_copy),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
