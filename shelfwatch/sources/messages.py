"""Listing messages: decode, validate, deduplicate and encode.

A message is a Kafka-shaped row (key, value, topic, partition, offset,
timestamp).  Values are flat JSON objects with 18 listing fields.  Decoding
keeps every message and marks what failed; the raw-history contract then
splits messages into valid states and rejects, each reject with one reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from shelfwatch.functions import casts
from shelfwatch.functions.casts import only_value
from shelfwatch.schemas import HISTORY_KEY, MESSAGE_FIELDS, MESSAGE_FIELD_NAMES, MESSAGE_WIRE_SCHEMA

# Arrival order of the feed: broker time, then partition, then offset.
ARRIVAL = ("timestamp", "partition", "offset")

# Reasons a message is refused by the raw history, in the order they are tested.
REJECT_REASONS = ("malformed", "missing_product_id", "missing_record_hash",
                  "missing_collected_at", "bad_value")

DECODED_COLUMNS = (["partition", "offset", "timestamp", "malformed", "cast_errors"]
                   + MESSAGE_FIELD_NAMES)



def value_text(value: Column) -> Column:
    """The value as text, NULL when it is not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_values(messages: DataFrame) -> DataFrame:
    """Parse each value once into leaves, one column per field.

    The parse sits inside a generator (``inline`` of a one-element array),
    which filters cannot be pushed through, so later tests on the parsed
    fields never re-run the JSON parser.  Adds ``malformed`` (value not
    UTF-8 or not a JSON object) and ``_w_<field>``, the field's leaf, NULL
    for a malformed value and for an absent or null field.
    """
    text = value_text(F.col("value"))
    is_object = F.coalesce(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.lit(False))
    parsed = messages.select("*", F.inline(F.array(F.struct(
        only_value(text, MESSAGE_WIRE_SCHEMA).alias("_wire"), is_object.alias("_is_object")))))
    malformed = ~F.col("_is_object") | F.col("_wire").isNull()
    leaves = []
    for field in MESSAGE_WIRE_SCHEMA:
        leaf = F.col("_wire")[field.name]
        there = ~malformed & ~F.is_variant_null(leaf) if field.dataType == VariantType() else ~malformed
        leaves.append(F.when(there, leaf).alias(f"_w_{field.name}"))
    return parsed.select(
        *[c for c in messages.columns],
        F.inline(F.array(F.struct(malformed.alias("malformed"), *leaves))))


def decode_messages(messages: DataFrame, distinct: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed listing fields for every message.

    Adds ``malformed``, the 18 typed fields, ``cast_errors`` (sorted names
    of present values that did not cast), ``key_text`` and presence flags
    for the three required fields.  With ``distinct`` exact re-landed copies
    (same partition and offset) count once; they are dropped before anything
    is parsed. ``keep`` names further input columns to carry along.
    """
    parsed = parse_values(messages.dropDuplicates(["partition", "offset"]) if distinct else messages)
    cols = [
        F.col("partition"), F.col("offset"), F.col("timestamp"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        F.col("malformed"),
        *[F.col(c) for c in keep],
    ]
    errors = []
    for name, dtype in MESSAGE_FIELDS:
        leaf = F.col(f"_w_{name}")
        value = casts.from_leaf(leaf, dtype)
        errors.append(F.when(leaf.isNotNull() & value.isNull(), F.lit(name)))
        cols.append(value.alias(name))
    for name in ("product_id", "record_hash", "collected_at"):
        cols.append(F.col(f"_w_{name}").isNotNull().alias(f"has_{name}"))
    cols.append(F.array_sort(F.array_compact(F.array(*errors))).alias("cast_errors"))
    return parsed.select(*cols)


def message_decode(messages: DataFrame) -> DataFrame:
    """Public decode projection: one row per distinct (partition, offset)."""
    return decode_messages(messages).select(*DECODED_COLUMNS)


def reject_reason(decoded: DataFrame) -> Column:
    """The first contract rule a decoded message breaks, or NULL."""
    return (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(~F.col("has_product_id"), F.lit("missing_product_id"))
        .when(~F.col("has_record_hash"), F.lit("missing_record_hash"))
        .when(~F.col("has_collected_at"), F.lit("missing_collected_at"))
        .when(F.size("cast_errors") > 0, F.lit("bad_value"))
    )


def with_reason(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("reason", reject_reason(decoded))


def contract_rejects(decoded: DataFrame) -> DataFrame:
    """Messages the raw history refuses: partition, offset, key, reason."""
    return (with_reason(decoded).where(F.col("reason").isNotNull())
            .select("partition", "offset", F.col("key_text").alias("key"), "reason"))


def quarantined(decoded: DataFrame) -> DataFrame:
    """Refused messages as they came, with the reason; ``decoded`` still has the columns ``key`` and ``value``."""
    return (with_reason(decoded).where(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "key", "value", "reason"))


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Messages that satisfy the raw history's contract."""
    return with_reason(decoded).where(F.col("reason").isNull()).drop("reason")


def first_seen(valid: DataFrame, keys=tuple(HISTORY_KEY), order=ARRIVAL) -> DataFrame:
    """The first arrival of each key, whole.

    An aggregate (``min_by`` over the arrival order) rather than a ranking
    window: partial aggregation collapses repeats map-side, so a product
    that floods the feed does not pile up in one task.
    """
    keys = list(keys)
    others = [c for c in valid.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return (valid.groupBy(*keys).agg(picked.alias("_first"))
            .select(*keys, *[F.col("_first")[c].alias(c) for c in others]))


def digest(*columns: str) -> Column:
    """128 bits of SHA-256 that stand for the values of ``columns``, NULLs included, and are far shorter to shuffle."""
    parts = [F.coalesce(F.sha2(F.col(c).cast("string"), 256), F.lit("")) for c in columns]
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def first_unseen(batch: DataFrame, done: DataFrame | None, mark: str, order=ARRIVAL) -> DataFrame:
    """The first arrival of each ``mark`` (a digest) of ``batch``, whole, unless ``done`` has that mark.

    Copies in the batch and marks seen before fall away in one aggregate, so whole rows are
    shuffled once and earlier ones only as marks.  Those are first cut down to the batch's
    own, which needs no shuffle of them when the batch is small.
    """
    others = [c for c in batch.columns if c not in (mark, *order)]
    rows = batch.select(mark, F.struct(*order, *others).alias("_row"))
    if done is not None:
        known = done.select(mark).join(batch.select(mark).distinct(), mark, "left_semi")
        rows = rows.unionByName(known, allowMissingColumns=True)
    firsts = rows.groupBy(mark).agg(F.min("_row").alias("_first"), F.bool_or(F.col("_row").isNull()).alias("_known"))
    return firsts.where("not _known").select(mark, "_first.*").select(batch.columns)


def unseen(batch: DataFrame, stored: DataFrame, keys=tuple(HISTORY_KEY)) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``stored``.

    The stored side is first cut down to the keys the batch touches (a semi
    join that adaptive execution turns into a broadcast of the batch keys
    when they are small), so a small batch never shuffles the full history.
    """
    keys = list(keys)
    batch_keys = batch.select(*keys).distinct()
    touched = stored.select(*keys).join(batch_keys, keys, "left_semi")
    return batch.join(touched, keys, "left_anti")
