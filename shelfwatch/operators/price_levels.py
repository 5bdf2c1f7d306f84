"""How phone prices move as a whole, and how they fall after launch.

Both compare a product with itself on other days, so products that come and go don't shift the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.offers import standing_offers
from shelfwatch.operators.ordering import first_row


def recent_prices(facts: DataFrame) -> DataFrame:
    """Each product's price above 0 at the end of each ``day``, unless last seen over a week before."""
    span = facts.agg(F.to_date(F.max("collected_at")).alias("last"))
    return standing_offers(facts, span, values=["price"]).where("price > 0")


def price_index(facts: DataFrame) -> DataFrame:
    """Per calendar day, the mean price change since the day before, and the price level it leads to.

    The change is the geometric mean over products priced on both days. The level begins at 100 and stays
    where there is nothing to compare.
    """
    own = Window.partitionBy("product_id").orderBy("day")
    price = F.ln(F.col("price").cast("double"))
    prices = recent_prices(facts).select("product_id", "day", price.alias("price"))
    moved = F.when(F.lag("day").over(own) == F.date_sub("day", 1), F.col("price") - F.lag("price").over(own))
    changes = prices.select("day", moved.alias("moved")).groupBy("day").agg(
        F.count("moved").alias("products"), F.avg("moved").alias("moved"))
    day = F.to_date("collected_at")
    days = facts.agg(F.min(day).alias("first"), F.max(day).alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each calendar day
    level = 100 * F.exp(F.sum(F.coalesce("moved", F.lit(0.0))).over(so_far))
    return days.join(changes, "day", "left").select(
        "day", F.coalesce("products", F.lit(0)).alias("products"), F.exp("moved").alias("change"), level.alias("price_index"))


def launch_price_decay(facts: DataFrame, opening_days: int = 7) -> DataFrame:
    """Per brand and weeks since launch, what new phones cost as a share of their price on the launch day.

    Products already there in the first ``opening_days`` dates may be older and are left out.
    """
    opening = facts.select(F.to_date("collected_at").alias("day")).distinct().orderBy("day").limit(opening_days)
    first = facts.groupBy("product_id").agg(first_row(["collected_at", "brand", "condition"]).alias("_f"))
    launches = first.crossJoin(F.broadcast(opening.agg(F.max("day").alias("opening")))).select(
        "product_id", "_f.brand", F.to_date("_f.collected_at").alias("launch"), "opening", "_f.condition",
    ).where("condition = 'new' and launch > opening")
    age = F.date_diff("day", "launch")
    weekly = recent_prices(facts).join(launches, "product_id").where(age % 7 == 0).withColumn("week", (age / 7).cast("int"))
    start = F.first(F.struct("week", "price")).over(Window.partitionBy("product_id").orderBy("week"))
    priced = weekly.withColumn("start", start).where("start.week = 0")
    ratio = F.col("price").cast("double") / F.col("start.price").cast("double")
    return priced.groupBy("brand", "week").agg(
        F.count("*").alias("products"), F.median(ratio).alias("median_ratio"),
        F.avg((F.col("price") < F.col("start.price")).cast("int")).alias("cheaper_share"))
