"""Each operator over its whole table: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import bpe, cap_filters, classifier, decontaminate, fingerprints, near_duplicates, quality, sequences, substrings, suffixes, toxicity, url_terms
from shelfwatch.llm.words import LARGE_PIECE_BYTES
from shelfwatch.session import run_dir
from shelfwatch.sources.tables import read_table


def vocabulary_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    ids = docs.select("doc_id", bpe.encode(spark, "text", vocabulary_path()).alias("ids"))
    decoded = ids.select("doc_id", "ids", bpe.decode(spark, "ids", vocabulary_path()).alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids as equal-length sequences, and report each document as read back."""
    docs = read_table(spark, tables_dir, "documents")
    index = sequences.write_sequences(docs, vocabulary_path(), run_dir(spark, "sequences"), end_id=2)
    found = sequences.read_documents(index).withColumn("ids_crc32", F.crc32("ids_le32")).drop("ids_le32")
    return sequences.corpus_starts(found).select("doc_id", "start", "n_tokens", "ids_crc32")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    host, path = url_terms.host_and_path(F.col("url"))
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", host.alias("host"), path.alias("path"), url_terms.term_hits("url").alias("hits"))
    by_terms = F.when(url_terms.rejected(F.col("hits")), "block").otherwise("allow")
    rule = url_terms.matching_rule(F.col("host"), F.col("path"))
    return pages.withColumn("fit", rule).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", by_terms).alias("verdict"), F.col("hits.strict").alias("strict_terms"),
        F.col("hits.soft").alias("soft_terms"))


def fold(count: int) -> Column:
    """The fold of each document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of each document's restored text; a quarter of all ids is held out of the fit."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    restorer = toxicity.Restorer(toxicity.letter_costs(toxicity.letter_counts(docs)), toxicity.frequent_words(docs))
    grams = toxicity.restored_grams(restorer)
    known = labels.where(fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    model = classifier.train(docs, known, grams, piece_bytes=LARGE_PIECE_BYTES, cost=0.1)
    return _scored(docs, classifier.score(docs, "text", model, grams, LARGE_PIECE_BYTES), fold(4) == 2)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of all ids is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train(docs, read_table(spark, tables_dir, "labels").where(fold(5) != 0))
    return _scored(docs, classifier.score(docs, "text", model, quality.shape_grams), fold(5) == 0)


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and those items."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    hits = docs.select("doc_id", decontaminate.benchmark_hits("text", items).alias("hits"))
    n_hit, found = decontaminate.n_hit(F.col("hits")), F.array_sort("hits.items")
    return hits.select(
        "doc_id", F.col("hits.n_words").alias("n_words"), n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited copy and to the next document."""
    docs = read_table(spark, tables_dir, "documents")
    lexicon = fingerprints.lexicon(docs)
    rows = fingerprints.with_next_text(docs, "doc_id", "text", fingerprints.described(F.col("text"), lexicon))
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next.text", F.lit(1), half))
    prints = rows.select(
        F.col("id").alias("doc_id"), n_chars.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        "text", edited.alias("edited_text"), F.col("next.text").alias("next_text"),
        F.col("extra").alias("own"), fingerprints.described(edited, lexicon).alias("edited"),
        F.col("next.extra").alias("next"))
    own = F.col("text"), F.col("own")
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("own.hashes")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited.hashes")).alias("edited_fingerprint"),
        fingerprints.text_likeness(*own, F.col("edited_text"), F.col("edited")).alias("near_edited"),
        fingerprints.text_likeness(*own, F.col("next_text"), F.col("next")).alias("near_next"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its 20-word windows that occur earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = substrings.repeated_words(docs)
    found = found.select("doc_id", "text", substrings.kept_text("text", "repeated").alias("kept"))

    def split(text: str) -> Column:
        return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")

    n_words = F.size(split("text")).cast("long")
    return found.select(
        "doc_id", n_words.alias("n_words"), (n_words - F.size(split("kept"))).alias("n_removed"),
        F.sha2(F.array_join(split("kept"), " "), 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without all 400-byte strings that occur elsewhere too."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = suffixes.repeated_bytes(docs)
    found = found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         suffixes.kept_bytes("text", "repeated").alias("kept"))
    return found.select("doc_id", "n_bytes", F.col("kept.n_removed").alias("n_removed"), F.col("kept.n_spans").alias("n_spans"),
                        F.sha2(F.col("kept.bytes"), 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of each document among those whose two-word shingles are at least 80 % alike."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicates(docs, size=2).select("doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of each embedding among those of its label with a cosine of at least 0.98."""
    return cap_filters.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
