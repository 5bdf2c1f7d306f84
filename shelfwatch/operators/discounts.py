"""Crossed-out prices against the prices that a product really had."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import DAY, clock_micros

#: A product's rows are handled in pieces of so long, so that no product is one task.
PIECE = DAY // 4


def highest_prices(prices: DataFrame, times: DataFrame, days: int) -> DataFrame:
    """``highest_price`` of each (``product_id``, ``at``) of ``times``: the highest in force in the ``days`` before.

    Those are the prices from ``days`` before that time up to it, and the last one earlier still.  ``prices`` has
    ``product_id``, ``at`` (microseconds) and ``price``.  The first and the last piece of a span are looked up row by
    row, the whole pieces between them in a table with one row for each product and piece.
    """
    span, piece = days * DAY, F.floor(F.col("at") / PIECE)
    last = F.max_by("price", F.struct("at", "price"))
    marks = times.withColumn("of", F.col("at"))
    rows = prices.select("product_id", "at", "price", F.lit(None).cast("long").alias("of"), F.lit(None).cast("string").alias("end")).unionByName(
        marks.withColumn("end", F.lit("last")), True).unionByName(
        marks.withColumn("at", F.col("at") - span).withColumn("end", F.lit("first")), True).withColumn("piece", piece)
    by_time = Window.partitionBy("product_id", "piece").orderBy("at")
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("product_id", "piece").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    seen = rows.where("end is not null or price is not null").select(
        "product_id", "of", "end", F.max("price").over(earlier).alias("before"), F.max("price").over(later).alias("after"),
        F.max_by("price", F.when(F.col("price").isNotNull(), F.struct("at", "price"))).over(earlier).alias("last"))

    def at_end(end: str, value: str) -> Column:
        return F.max(F.when(F.col("end") == end, F.col(value)))

    ends = seen.where("of is not null").groupBy("product_id", F.col("of").alias("at")).agg(
        F.greatest(at_end("last", "before"), at_end("first", "after")).alias("near"), at_end("first", "last").alias("last"))
    pieces = prices.groupBy("product_id", piece.alias("piece")).agg(F.max("price").alias("most"), last.alias("last_of_piece"))
    by_piece, width = Window.partitionBy("product_id").orderBy("piece"), span // PIECE
    pieces = pieces.select(
        "product_id", "piece", F.max("most").over(by_piece.rangeBetween(1 - width, -1)).alias("between"),
        F.max_by("last_of_piece", "piece").over(by_piece.rangeBetween(Window.unboundedPreceding, -1 - width)).alias("long_before"))
    return ends.withColumn("piece", piece).join(pieces, ["product_id", "piece"]).select(
        "product_id", "at", F.greatest("near", "between", F.coalesce("last", "long_before")).alias("highest_price"))


def inflated_discounts(facts: DataFrame, days: int = 30) -> DataFrame:
    """Discounted rows with the highest price in force in the ``days`` before, and whether the crossed-out one is higher."""
    prices = facts.where("price > 0").withColumn("at", clock_micros(F.col("collected_at")))
    discounted = prices.where("original_price > price")
    highest = highest_prices(prices.select("product_id", "at", "price"), discounted.select("product_id", "at").distinct(), days)
    return discounted.join(highest, ["product_id", "at"]).select(
        "product_id", "seller_id", "collected_at", "price", "original_price", "highest_price",
        (F.col("original_price") > F.col("highest_price")).alias("inflated"))
