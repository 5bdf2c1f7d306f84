"""Staging: drop accessories and shape the stored history for the marts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import ACCESSORY_KEYWORDS, condition_of, contains_any_lower

STAGING_COLUMNS = [
    "product_id", "title", "brand", "price", "original_price", "seller_id", "seller_name",
    "condition", "free_shipping", "stock", "collected_at", "discount_value", "discount_pct",
]


def drop_accessories(states: DataFrame, keywords=ACCESSORY_KEYWORDS) -> DataFrame:
    """Keep rows whose title exists and contains no accessory keyword.

    Plain substring tests on the lower-cased title: accent-sensitive and
    without word boundaries, so 'capa' also drops 'Alta Capacidade'.
    """
    return states.where(F.col("title").isNotNull() & ~contains_any_lower("title", keywords))


def with_condition(df: DataFrame, marker: str = "usado") -> DataFrame:
    """Classify each listing as 'new' or 'used' from its title."""
    return df.withColumn("condition", condition_of("title", marker))


def staged_wide(states: DataFrame, keywords=ACCESSORY_KEYWORDS) -> DataFrame:
    """Staging columns plus the history columns later steps may carry."""
    kept = drop_accessories(states, keywords)
    return kept.withColumns({
        "discount_value": (F.col("price") - F.col("original_price")).cast("decimal(19,4)"),
        "discount_pct": (F.coalesce(F.col("discount_pct"), F.lit(Decimal(0)))
                         / F.lit(Decimal(100))).cast("decimal(22,8)"),
    })


def stage(states: DataFrame, keywords=ACCESSORY_KEYWORDS) -> DataFrame:
    """The staging relation: 13 columns, one row per kept history row."""
    return staged_wide(states, keywords).select(*STAGING_COLUMNS)
