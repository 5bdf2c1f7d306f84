"""Monitors over the message stream: hourly metrics, price alerts, current
prices and feed volume.

Messages that an earlier batch has read are told by the ledger of offsets read so
far, which never expires, and windows on collection time never close, so a message
that is read or collected late still counts once in its window.
Aggregates are written per micro-batch as mergeable partial rows; the
final tables are exact merges of those partials.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.times import clock_hour
from shelfwatch.operators.loads import split_batch
from shelfwatch.operators.sequence import neighbour_values
from shelfwatch.session import cut_lineage
from shelfwatch.sources import messages as msg
from shelfwatch.streaming import ledger
from shelfwatch.streaming.consumer import earlier_batches, write_batch


def _run(stream: DataFrame, fn, checkpoint: str) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _run_partials(stream: DataFrame, partials: Callable[[DataFrame], DataFrame], path: str, checkpoint: str) -> StreamingQuery:
    """Write the partial aggregates of each batch's new messages, then enter them into the ledger beside ``path``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        read = f"{path}_read"
        fresh = cut_lineage(ledger.unread(batch, ledger.last_version(batch.sparkSession, read, batch_id)))
        write_batch(partials(fresh), path, batch_id)
        ledger.note_batch(fresh, batch_id, read)

    return _run(stream, step, checkpoint)


# ---- hourly collection metrics -------------------------------------------------

def metrics_partials(batch: DataFrame) -> DataFrame:
    """Per (collection hour, product): messages, price sum, priced count, min, max.

    Copies are dropped once the messages are decoded, when only short fields are left to shuffle.
    """
    valid, _ = split_batch(batch, distinct=False)
    once = valid.dropDuplicates(["partition", "offset"])
    return once.groupBy(clock_hour(F.col("collected_at")).alias("window_start"), "product_id").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("price").alias("price_sum"),
        F.count("price").alias("priced"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def collection_metrics(spark: SparkSession, stream: DataFrame, partials_path: str,
                       checkpoint: str) -> StreamingQuery:
    """Start the hourly-metrics stream, writing partial aggregates per batch."""
    return _run_partials(stream, metrics_partials, partials_path, checkpoint)


def merge_collection_metrics(partials: DataFrame) -> DataFrame:
    """Final hourly metrics from the partials: exact counts and distinct products."""
    return partials.groupBy("window_start").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.count_distinct("product_id").alias("products"),
        F.try_divide(F.sum("price_sum").cast("double"), F.sum("priced").cast("double")).alias("avg_price"),
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"))


# ---- feed volume ------------------------------------------------------------------

def volume_partials(batch: DataFrame) -> DataFrame:
    """Per (partition, arrival hour, key): messages and value bytes, malformed included."""
    return batch.groupBy("partition", clock_hour(F.col("timestamp")).alias("window_start"), "key").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.octet_length("value")).alias("bytes"))


def feed_volume(spark: SparkSession, stream: DataFrame, partials_path: str, checkpoint: str) -> StreamingQuery:
    """Start the feed-volume stream, writing partial counts per batch."""
    return _run_partials(stream, volume_partials, partials_path, checkpoint)


def merge_feed_volume(partials: DataFrame) -> DataFrame:
    """Per (partition, hour): messages, bytes, distinct keys and the top key's share."""
    per_key = partials.groupBy("partition", "window_start", "key").agg(
        F.sum("messages").alias("n"), F.sum("bytes").alias("b"))
    return per_key.groupBy("partition", "window_start").agg(
        F.sum("n").cast("bigint").alias("messages"), F.sum("b").cast("bigint").alias("bytes"),
        F.count("key").alias("keys"),
        (F.max("n").cast("double") / F.sum("n").cast("double")).alias("top_key_share"))


# ---- price change alerts ----------------------------------------------------------

def price_alert_batch(batch: DataFrame, batch_id: int, alerts_path: str, priced_path: str) -> None:
    """Compare each priced message of a batch with the product's previous one.

    ``priced_path`` keeps the first arrival of every distinct priced message, which
    is the state that outlives a restart: a re-sent copy (equal key and value) is
    neither compared nor compared with. Of earlier batches, a product's rows are read
    back from the last one before the batch on, so a message that is read late meets
    its true predecessor, and the message after it is compared again.  What is written
    for a message replaces what earlier batches wrote (``read_alerts``).
    """
    spark, arrival = batch.sparkSession, F.struct(*msg.ARRIVAL)
    columns = ["product_id", "price", "collected_at", *msg.ARRIVAL]
    decoded = msg.decode_messages(batch.withColumn("text_mark", msg.digest("key", "value")), distinct=False, keep=("text_mark",))
    priced = cut_lineage(msg.valid_messages(decoded).where("price is not null").select("text_mark", *columns))
    earlier = earlier_batches(spark, priced_path, batch_id)
    write_batch(msg.first_unseen(priced, earlier, "text_mark"), priced_path, batch_id)

    fresh = spark.read.parquet(f"{priced_path}/batch_id={batch_id}").select(columns)
    rows = fresh.withColumn("fresh", F.lit(True))
    if earlier is not None:
        begins = fresh.groupBy("product_id").agg(F.min(arrival).alias("begin"))
        known = earlier.select(columns).join(begins, "product_id")
        before = known.where(arrival < F.col("begin")).groupBy("product_id").agg(
            F.max_by(F.struct(*columns), arrival).alias("row")).select("row.*")
        since = known.where(arrival >= F.col("begin")).select(columns)
        rows = rows.unionByName(before.unionByName(since).withColumn("fresh", F.lit(False)))
    compared = neighbour_values(rows, ["product_id"], [F.col(c) for c in msg.ARRIVAL], clock_hour(F.col("timestamp")),
                                ["price", "fresh"], names={"price": "old_price", "fresh": "after_fresh"}, order_key=arrival)
    write_batch(compared.where("fresh and old_price <> price or not fresh and after_fresh").select(
        "product_id", "partition", "offset", "old_price", F.col("price").alias("new_price"), "collected_at"),
        alerts_path, batch_id)


def price_alerts(spark: SparkSession, stream: DataFrame, alerts_path: str, priced_path: str,
                 checkpoint: str) -> StreamingQuery:
    """Start the stream of price changes between a product's consecutive messages."""
    return _run(stream, lambda df, bid: price_alert_batch(df, bid, alerts_path, priced_path), checkpoint)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The price changes, each message as last compared; changes that a late message undid are left out."""
    newest = Window.partitionBy("partition", "offset").orderBy(F.desc("batch_id"))
    rows = spark.read.parquet(alerts_path).withColumn("_turn", F.row_number().over(newest))
    return rows.where("_turn = 1 and old_price <> new_price").drop("_turn", "batch_id")


# ---- current price per product ------------------------------------------------------

CURRENT_PRICE_COLUMNS = ["product_id", "price", "stock", "seller_id", "collected_at", "partition", "offset"]


def _latest(df: DataFrame) -> DataFrame:
    best = F.max_by(F.struct(*[F.col(c) for c in CURRENT_PRICE_COLUMNS[1:]]),
                    F.struct("collected_at", "timestamp", "partition", "offset"))
    return df.groupBy("product_id").agg(best.alias("_r"), F.max(F.struct(
        "collected_at", "timestamp", "partition", "offset")).alias("_k")).select("product_id", "_r.*", "_k")


def current_price_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Merge one batch into the current-price table (a new version per batch).

    The products a batch touches are merged with their current rows; the
    greatest (collected_at, arrival) wins, so a late message never replaces
    a newer row.  Version ``batch_id`` is rewritten on replay.
    """
    spark = batch.sparkSession
    valid, _ = split_batch(batch)
    fresh = _latest(valid.select(*CURRENT_PRICE_COLUMNS, "timestamp"))
    previous = earlier_batches(spark, table_path, batch_id)
    if previous is not None:
        last_version = previous.agg(F.max("batch_id")).first()[0]
        current = previous.where(F.col("batch_id") == last_version).drop("batch_id")
        candidates = current.unionByName(fresh)
        best = F.max_by(F.struct(*[F.col(c) for c in CURRENT_PRICE_COLUMNS[1:]], "_k"), F.col("_k"))
        fresh = candidates.groupBy("product_id").agg(best.alias("_r")).select("product_id", "_r.*")
    write_batch(fresh, table_path, batch_id)


def current_prices(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Start the stream that upserts the current-price table by product."""
    return _run(stream, lambda df, bid: current_price_batch(df, bid, table_path), checkpoint)


def read_current_prices(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest version of the current-price table."""
    versions = spark.read.parquet(table_path)
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == last).select(*CURRENT_PRICE_COLUMNS)
