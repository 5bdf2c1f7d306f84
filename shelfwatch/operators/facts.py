"""The price fact: staged rows with previous stock and estimated units sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import clock_hour
from shelfwatch.operators.ordering import order_key
from shelfwatch.operators.sequence import neighbour_values
from shelfwatch.operators.staging import staged_wide

FACT_COLUMNS = [
    "product_id", "title", "brand", "seller_id", "collected_at", "price", "original_price",
    "discount_pct", "stock", "free_shipping", "condition", "prev_stock", "sales_estimated",
]


def product_order() -> list[Column]:
    """Total order of a product's rows: time, then a fixed tie-break.

    Equal times are ordered by stock (highest first), then title, price,
    original price, seller, shipping flag and condition, NULLs last.
    """
    return [
        F.col("collected_at").asc_nulls_last(),
        F.col("stock").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("price").asc_nulls_last(),
        F.col("original_price").asc_nulls_last(),
        F.col("seller_id").asc_nulls_last(),
        F.col("free_shipping").asc_nulls_last(),
        F.col("condition").asc_nulls_last(),
    ]


def history_order() -> list[Column]:
    """``product_order`` with the digest as the final tie-break."""
    return product_order() + [F.col("record_hash").asc_nulls_last()]


def time_chunk(col: str = "collected_at") -> Column:
    """The clock hour of a row: a chunk of a product's sequence for ``neighbour_values``."""
    return clock_hour(F.col(col))


def with_previous_stock(staged: DataFrame) -> DataFrame:
    """Add ``prev_stock``: the stock of the product's previous row in time."""
    return neighbour_values(staged, ["product_id"], product_order(), time_chunk(), ["stock"],
                            "previous", {"stock": "prev_stock"}, order_key=order_key())


def estimated_sales(stock: Column, prev_stock: Column) -> Column:
    """Units sold between two sightings: the fall in stock, 0 after a rise.

    A NULL stock after a known one gives NULL (not 0).
    """
    return (F.when(prev_stock.isNull(), F.lit(0))
            .when(stock > prev_stock, F.lit(0))
            .otherwise(prev_stock - stock)).cast("int")


def with_sales(staged: DataFrame) -> DataFrame:
    """Staged rows with the previous stock and the units sold since then."""
    return with_previous_stock(staged).withColumn("sales_estimated", estimated_sales(F.col("stock"), F.col("prev_stock")))


def fact_wide(states: DataFrame) -> DataFrame:
    """Fact rows with the history columns still attached (seller state...)."""
    return with_sales(staged_wide(states))


def price_facts(states: DataFrame) -> DataFrame:
    """The price fact, one row per staged listing."""
    return fact_wide(states).select(*FACT_COLUMNS)
