"""Loading listings into the raw history, and tables kept beside it.

``load_messages`` is the consumer: one batch of messages is decoded once,
its rejects are written, and only states the history has not stored are
appended.  ``load_items`` does the same for items parsed from landed pages.
``upsert_current`` and ``refresh_fact`` keep derived tables in step with
the history without rebuilding them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.pyjson import fingerprint_from_typed
from shelfwatch.operators.facts import history_order, price_facts, time_chunk
from shelfwatch.operators.ordering import last_row, order_key
from shelfwatch.operators.sequence import neighbour_values, position_in_sequence
from shelfwatch.schemas import HISTORY_COLUMNS
from shelfwatch.session import cut_lineage
from shelfwatch.sources import messages as msg
from shelfwatch.sources.history import append_new, open_history, product_bucket

STATE_COLUMNS = [c for c in HISTORY_COLUMNS if c != "inserted_at"]

# Columns that identify a typed state of a product (the hashed values).
TYPED_STATE = ["product_id", "title", "price", "original_price", "stock", "seller_id",
               "condition", "free_shipping"]


def split_batch(messages: DataFrame, distinct: bool = True) -> tuple[DataFrame, DataFrame]:
    """Decode a batch once and split it into (valid messages, rejects).

    Without ``distinct`` re-landed copies stay among the valid messages, which saves a shuffle of all values.
    """
    decoded = cut_lineage(msg.decode_messages(messages, distinct))
    rejects = msg.contract_rejects(decoded)
    return msg.valid_messages(decoded), rejects if distinct else rejects.dropDuplicates(["partition", "offset"])


def load_messages(spark: SparkSession, messages: DataFrame, history_path: str, rejects_path: str,
                  seed: DataFrame | None = None) -> DataFrame:
    """Load one batch of messages; return the states it appended.

    Refused messages are kept whole, with their reason, and overwrite ``rejects_path``, so
    a replayed batch rewrites the same rows.  Valid messages are reduced to the
    first arrival of each (product_id, record_hash) and appended when the
    history does not hold that key, stamped with the load time.  The history
    is created when absent (from ``seed`` when given).
    """
    decoded = msg.with_reason(msg.decode_messages(messages, keep=("key", "value")))
    decoded = cut_lineage(decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))
    valid = decoded.where(F.col("reason").isNull())
    msg.quarantined(decoded).write.mode("overwrite").parquet(rejects_path)
    open_history(spark, history_path, seed)
    return append_new(spark, valid.select(*STATE_COLUMNS, *msg.ARRIVAL), history_path, msg.ARRIVAL)


def load_items(spark: SparkSession, items: DataFrame, history_path: str, rejects_path: str,
               seed: DataFrame | None = None) -> DataFrame:
    """Load flattened, fingerprinted catalog items; return the states appended.

    Items without an id go to ``rejects_path``.  Among the rest the first
    item of each (product_id, record_hash) by (collected_at, crawl_id,
    page_number, position) is appended when the history lacks the key.
    """
    items.where(F.col("product_id").isNull()).select(
        "crawl_id", "page_number", "position", F.lit("missing_product_id").alias("reason")
    ).write.mode("overwrite").parquet(rejects_path)
    keyed = items.where(F.col("product_id").isNotNull())
    open_history(spark, history_path, seed)
    order = ("collected_at", "crawl_id", "page_number", "position")
    return append_new(spark, cut_lineage(keyed.select(*STATE_COLUMNS, *order[1:])), history_path, order)


def rehash(states: DataFrame) -> DataFrame:
    """One row per typed state, re-fingerprinted from typed values.

    States that differ only in how a number was written collapse into the
    earliest one (ties by old digest); the new digest is equal exactly when
    the eight hashed values are equal.
    """
    others = [c for c in HISTORY_COLUMNS if c not in TYPED_STATE]
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct("collected_at", "record_hash"))
    grouped = states.groupBy(*TYPED_STATE).agg(picked.alias("_r")).select(*TYPED_STATE, "_r.*")
    digest = fingerprint_from_typed({c: F.col(c) for c in TYPED_STATE})
    return grouped.withColumn("record_hash", digest).select(*HISTORY_COLUMNS)


CURRENT_COLUMNS = ["product_id", "record_hash", "title", "price", "original_price", "stock", "seller_id",
                   "seller_name", "free_shipping", "condition", "collected_at"]


def current_rows(states: DataFrame) -> DataFrame:
    """Each product's last state (digest as final tie-break) and its number of states."""
    return (states.groupBy("product_id")
            .agg(last_row(CURRENT_COLUMNS[1:], with_digest=True).alias("_r"), F.count(F.lit(1)).alias("states"))
            .select("product_id", "_r.*", "states"))


def upsert_current(current: DataFrame | None, batch: DataFrame, history: DataFrame) -> DataFrame:
    """The current-state table after merging ``batch`` (already in ``history``).

    Products the batch touches are recomputed from the history, limited by a
    semi-join to those products; every other product keeps its row.  The
    result does not depend on how the history was split into batches, a
    repeated batch changes nothing, and a late state older than the current
    one cannot replace it.
    """
    touched = batch.select("product_id").distinct()
    fresh = current_rows(history.join(touched, "product_id", "left_semi"))
    if current is None:
        return fresh
    return current.join(touched, "product_id", "left_anti").unionByName(fresh)


def state_intervals(states: DataFrame) -> DataFrame:
    """Every state with the interval until the product's next state."""
    order = history_order()
    nxt = neighbour_values(states, ["product_id"], order, time_chunk(), ["collected_at"], "next",
                           {"collected_at": "valid_to"}, order_key=order_key(with_digest=True))
    ranked = position_in_sequence(nxt, ["product_id"], order, time_chunk(), "version")
    return ranked.select("product_id", "record_hash", "price", "stock", "seller_id",
                         F.col("collected_at").alias("valid_from"), "valid_to",
                         F.col("valid_to").isNull().alias("is_current"), "version")


def write_fact(facts: DataFrame, path: str, buckets: int) -> None:
    """Write the price fact partitioned by product bucket."""
    (facts.withColumn("product_bucket", product_bucket(buckets))
     .write.mode("overwrite").partitionBy("product_bucket").parquet(path))


def refresh_fact(spark: SparkSession, fact_path: str, history: DataFrame, new_states: DataFrame,
                 buckets: int) -> None:
    """Rewrite the fact only for products that received new states.

    Affected products are recomputed from their whole history (a late state
    changes its successor's sales); other products in the same buckets keep
    their stored rows.  Only the affected buckets are overwritten, through
    dynamic partition overwrite; the new bucket contents are materialised
    first because they are read from the folders being replaced.
    """
    affected = new_states.select("product_id").distinct()
    recomputed = price_facts(history.join(affected, "product_id", "left_semi"))
    stored = spark.read.parquet(fact_path)
    hit = affected.select(product_bucket(buckets).alias("product_bucket")).distinct()
    kept = (stored.join(hit, "product_bucket", "left_semi")
            .join(affected, "product_id", "left_anti").drop("product_bucket"))
    rows = cut_lineage(kept.unionByName(recomputed).withColumn("product_bucket", product_bucket(buckets)))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("product_bucket").parquet(fact_path))

