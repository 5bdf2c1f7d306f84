"""Declared schemas of every input and stored table."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

# Raw listing history: one row per distinct (product_id, record_hash).
HISTORY_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("record_hash", T.StringType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("original_price", MONEY),
    T.StructField("discount_pct", MONEY),
    T.StructField("price_final", MONEY),
    T.StructField("stock", T.IntegerType()),
    T.StructField("rating", MONEY),
    T.StructField("reviews_count", T.IntegerType()),
    T.StructField("free_shipping", T.BooleanType()),
    T.StructField("condition", T.StringType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("seller_name", T.StringType()),
    T.StructField("seller_state", T.StringType()),
    T.StructField("collected_at", T.TimestampNTZType(), False),
    T.StructField("inserted_at", T.TimestampNTZType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
HISTORY_KEY = ["product_id", "record_hash"]

# The 18 fields of a listing message, with the type each is decoded to.
MESSAGE_FIELDS = [
    ("product_id", T.LongType()),
    ("title", T.StringType()),
    ("category", T.StringType()),
    ("brand", T.StringType()),
    ("price", MONEY),
    ("original_price", MONEY),
    ("discount_pct", MONEY),
    ("price_final", MONEY),
    ("stock", T.IntegerType()),
    ("rating", MONEY),
    ("reviews_count", T.IntegerType()),
    ("free_shipping", T.BooleanType()),
    ("condition", T.StringType()),
    ("seller_id", T.LongType()),
    ("seller_name", T.StringType()),
    ("seller_state", T.StringType()),
    ("collected_at", T.TimestampNTZType()),
    ("record_hash", T.StringType()),
]
MESSAGE_FIELD_NAMES = [name for name, _ in MESSAGE_FIELDS]

# Wire schema of a message value: every leaf is cast afterwards, so one bad leaf
# never hides the others.  Integers keep their JSON kind, other leaves their text.
MESSAGE_WIRE_SCHEMA = T.StructType([
    T.StructField(name, T.VariantType() if isinstance(dtype, (T.LongType, T.IntegerType)) else T.StringType())
    for name, dtype in MESSAGE_FIELDS
])

# Kafka-shaped message rows, as landed in a topic folder.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Landed catalog responses.
PAGE_ROW_SCHEMA = T.StructType([
    T.StructField("crawl_id", T.StringType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

_V = T.VariantType()

# One catalog item; leaves are VARIANT to keep their JSON kind.
ITEM_SCHEMA = T.StructType([
    T.StructField("id", _V),
    T.StructField("attributes", T.StructType([
        T.StructField("title", _V),
        T.StructField("menu", _V),
        T.StructField("manufacturer", T.StructType([T.StructField("name", _V)])),
        T.StructField("price", _V),
        T.StructField("old_price", _V),
        T.StructField("discount_percentage", _V),
        T.StructField("price_with_discount", _V),
        T.StructField("stock", _V),
        T.StructField("score_of_ratings", _V),
        T.StructField("number_of_ratings", _V),
        T.StructField("has_free_shipping", _V),
        T.StructField("marketplace", T.StructType([
            T.StructField("seller_id", _V),
            T.StructField("seller_name", _V),
            T.StructField("state", _V),
        ])),
    ])),
])
ITEMS_SCHEMA = T.ArrayType(ITEM_SCHEMA)

# Listing fields in message order (the 17 fields before record_hash).
LISTING_FIELDS = MESSAGE_FIELD_NAMES[:-1]
