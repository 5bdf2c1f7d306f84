"""What sellers lose while a phone is out of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import DAY, clock_micros
from shelfwatch.operators.facts import product_order, time_chunk, with_sales
from shelfwatch.operators.ordering import PRODUCT_ORDER, order_key
from shelfwatch.operators.promotions import sales_around
from shelfwatch.operators.sequence import neighbour_values
from shelfwatch.operators.staging import drop_accessories
from shelfwatch.session import cut_lineage


def stockout_losses(observations: DataFrame, days: int = 7) -> DataFrame:
    """Each time a product sold out, until it was back: hours, and the units and revenue probably lost.

    Units are lost at the rate at which the product sold in the ``days`` before. Observations without a stock
    are passed over. An outage that hasn't ended lasts until the latest observation. Repeated observations change nothing.
    """
    sales = cut_lineage(with_sales(drop_accessories(observations)).select(
        "product_id", "prev_stock", "sales_estimated", *[name for name, _ in PRODUCT_ORDER]))

    def neighbour(rows: DataFrame, column: str, direction: str, name: str) -> DataFrame:
        return neighbour_values(rows, ["product_id"], product_order(), time_chunk(), [column], direction, {column: name}, order_key())

    # a stock that stays above 0, or stays at 0, starts and ends nothing, so only the others are compared
    moved = sales.where("stock is not null and (prev_stock is null or (stock > 0) <> (prev_stock > 0))")
    # selling out and coming back take turns, so an outage ends at the next turn
    turns = neighbour(moved, "stock", "previous", "before").where(
        "(stock = 0 and before > 0) or (stock > 0 and before <= 0)")
    outages = neighbour(turns, "collected_at", "next", "ended_at").where("stock = 0")
    latest = sales.agg(F.max(clock_micros(F.col("collected_at"))).alias("latest"))
    # besides sales, only times at which an outage may start matter; without a sale it follows an unknown stock
    counted = sales.where("sales_estimated > 0 or (stock = 0 and prev_stock is null)")
    rate = sales_around(counted, days).select("product_id", "at", F.col("before").alias("sold"))
    found = outages.drop("before").withColumn("at", clock_micros(F.col("collected_at"))).join(
        rate.hint("merge"), ["product_id", "at"]).crossJoin(F.broadcast(latest))
    length = F.coalesce(clock_micros(F.col("ended_at")), "latest") - F.col("at")
    lost = length * F.col("sold") / F.lit(float(days * DAY))
    return found.select(
        "product_id", "seller_id", F.col("collected_at").alias("started_at"), "ended_at",
        (length / F.lit(DAY / 24)).alias("hours"), lost.alias("lost_units"), (lost * F.col("price").cast("double")).alias("lost_revenue"))
