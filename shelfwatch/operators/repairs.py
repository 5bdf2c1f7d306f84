"""Repair messages that the raw history refused, so that one bad field doesn't lose a price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from shelfwatch.functions.casts import only_value
from shelfwatch.functions.pyjson import FINGERPRINT_FIELDS, fingerprint_from_variants
from shelfwatch.operators.loads import STATE_COLUMNS
from shelfwatch.schemas import HISTORY_KEY
from shelfwatch.session import cut_lineage
from shelfwatch.sources import messages as msg
from shelfwatch.sources.history import append_new


def repaired(quarantine: DataFrame) -> DataFrame:
    """Quarantined messages with what can be told: their typed fields, a time and a digest.

    A value that doesn't cast is NULL, a missing collection time is the message's own time, and a missing digest
    is computed from the message's fields as sent.  ``repairable`` is false for values that are no JSON object and
    for messages without a product.
    """
    sent = only_value(msg.value_text(F.col("value")), VariantType())
    fields = {name: F.try_variant_get("_sent", f"$.{name}", "variant") for name in FINGERPRINT_FIELDS}
    decoded = msg.decode_messages(quarantine.withColumn("_sent", sent), distinct=False, keep=("reason", "_sent"))
    repairable = ~F.col("malformed") & F.col("product_id").isNotNull()
    return decoded.withColumns({
        "repairable": repairable,
        "record_hash": F.when(repairable, F.coalesce("record_hash", fingerprint_from_variants(**fields))),
        "collected_at": F.when(repairable, F.coalesce("collected_at", "timestamp")),
        "product_id": F.when(repairable, F.col("product_id")),
    }).drop("_sent")


def repair(spark: SparkSession, quarantine_path: str, history_path: str, left_path: str) -> DataFrame:
    """Load the repairable messages of a quarantine into the history; return the outcome of each message.

    ``stored`` messages are appended.  A message is ``known`` if the history, or a repaired one that arrived before
    it, has its product and digest.  ``unrepairable`` ones are written to ``left_path`` as they came.  A second run
    stores nothing.
    """
    quarantine = spark.read.parquet(quarantine_path)
    rows = cut_lineage(repaired(quarantine))
    firsts = msg.first_seen(rows.where("repairable").select(*STATE_COLUMNS, *msg.ARRIVAL))
    fresh = append_new(spark, firsts.select(*STATE_COLUMNS), history_path)
    place = ["partition", "offset"]
    quarantine.join(rows.where("not repairable").select(place), place, "left_semi").write.mode("overwrite").parquet(left_path)
    stored = firsts.join(fresh.select(HISTORY_KEY), HISTORY_KEY, "left_semi").select(*place, F.lit("stored").alias("stored"))
    outcome = F.when(~F.col("repairable"), F.lit("unrepairable")).otherwise(F.coalesce("stored", F.lit("known")))
    return rows.join(stored, place, "left").select(*place, "reason", outcome.alias("outcome"), "product_id", "record_hash", "collected_at")
