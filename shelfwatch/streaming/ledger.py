"""A ledger of the messages read so far: unbroken spans of offsets for each topic and partition.

Spans stay few however long a feed runs, so they can tell a repeated message from a
new one for good, and they show which messages are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.streaming.consumer import earlier_batches, write_batch

_PLACE = ["topic", "partition"]
#: Offsets that are joined to spans at once; a partition's spans of all blocks are joined afterwards.
_BLOCK = 1 << 16


def _joined(spans: DataFrame, *keys: str) -> DataFrame:
    """Spans that touch or overlap made one, within ``keys``."""
    by_start = Window.partitionBy(*keys).orderBy("first_offset", "last_offset")
    reach = F.max("last_offset").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("_begins", F.coalesce(F.col("first_offset") > reach + 1, F.lit(True)).cast("int"))
    numbered = begins.withColumn("_span", F.sum("_begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_span").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")).drop("_span")


def spans_of(messages: DataFrame) -> DataFrame:
    """The unbroken spans of a batch of messages, in any order and with repetitions."""
    offsets = messages.groupBy(*_PLACE, "offset").agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    single = offsets.select(*_PLACE, F.floor(F.col("offset") / _BLOCK).alias("_block"), F.col("offset").alias("first_offset"),
                            F.col("offset").alias("last_offset"), "first_time", "last_time")
    return _joined(_joined(single, *_PLACE, "_block").drop("_block"), *_PLACE)


def last_version(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The ledger as batches before ``batch_id`` left it (None if there are none)."""
    earlier = earlier_batches(spark, path, batch_id)
    newest = None if earlier is None else earlier.agg(F.max("batch_id")).first()[0]
    return None if newest is None else earlier.where(F.col("batch_id") == newest).drop("batch_id")


def unread(batch: DataFrame, read: DataFrame | None) -> DataFrame:
    """Messages of a batch outside the ledger's spans, each once."""
    batch = batch.dropDuplicates([*_PLACE, "offset"])
    if read is None:
        return batch
    spans = read.select(*[F.col(c).alias(f"_{c}") for c in (*_PLACE, "first_offset", "last_offset")])
    known = (F.col("topic").eqNullSafe(F.col("_topic")) & (F.col("partition") == F.col("_partition"))
             & F.col("offset").between(F.col("_first_offset"), F.col("_last_offset")))
    return batch.join(spans, known, "left_anti")


def note_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write the ledger's next version, with the spans of ``batch``; a replayed batch writes the same again."""
    spans, before = spans_of(batch), last_version(batch.sparkSession, path, batch_id)
    write_batch(spans if before is None else _joined(before.unionByName(spans), *_PLACE), path, batch_id)


def keep_ledger(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Start the stream that enters every message it reads into the ledger at ``path``, then stops."""
    return (stream.writeStream.foreachBatch(lambda df, bid: note_batch(df, bid, path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the ledger, with the messages of each span and those missing before it."""
    spans = last_version(spark, path, 2**62)
    gap = F.col("first_offset") - F.lag("last_offset").over(Window.partitionBy(*_PLACE).orderBy("first_offset")) - 1
    return spans.select(*_PLACE, "first_offset", "last_offset", (F.col("last_offset") - F.col("first_offset") + 1).alias("messages"),
                        F.coalesce(gap, F.lit(0)).alias("missing_before"), "first_time", "last_time")
