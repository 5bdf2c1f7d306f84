"""Dashboard analyses over the price fact."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import clock_hour
from shelfwatch.operators.marts import mean, seller_names


def price_summary(facts: DataFrame) -> DataFrame:
    """Overall mean, min and max price, priced rows and all rows."""
    return facts.agg(
        mean("price").alias("avg_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.count("price").alias("priced_rows"),
        F.count(F.lit(1)).alias("rows"),
    )


def price_trend(facts: DataFrame, grain: str = "day") -> DataFrame:
    """Collection metrics per calendar day (or per hour with ``grain='hour'``)."""
    if grain == "day":
        bucket = F.to_date("collected_at").alias("day")
    else:
        bucket = clock_hour(F.col("collected_at")).alias("hour")
    return facts.groupBy(bucket).agg(
        mean("price").alias("avg_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), mean("discount_pct").alias("avg_discount"),
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct("product_id").alias("products"),
    )


def price_histogram(facts: DataFrame, width: int = 500) -> DataFrame:
    """Rows per half-open price bin ``[k*width, (k+1)*width)``; NULL prices left out."""
    w = F.lit(Decimal(width))
    start = (F.floor(F.col("price") / w) * w).cast("decimal(18,4)")
    return (facts.where(F.col("price").isNotNull()).groupBy(start.alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("rows")))


def top_sellers(scores: DataFrame, dimension: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with most estimated units, each with one name.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged once; the
    name join then touches only ``k`` rows.
    """
    top = scores.orderBy(F.col("total_sales_estimated").desc_nulls_last(),
                         F.col("seller_id").asc_nulls_last()).limit(k)
    named = top.join(seller_names(dimension.where(F.col("seller_id").isNotNull())), "seller_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("total_sales_estimated").desc_nulls_last(),
                                              F.col("seller_id").asc_nulls_last()))
    return named.select(rank.cast("int").alias("rank"), "seller_id", "seller_name",
                        "total_sales_estimated", "receita_esperada", "score_normalizado")


def shipping_effect(facts: DataFrame) -> DataFrame:
    """Mean price, rows and units for free, paid and unknown shipping."""
    return facts.groupBy("free_shipping").agg(
        mean("price").alias("avg_price"), F.count(F.lit(1)).alias("rows"),
        F.sum("sales_estimated").cast("bigint").alias("units"))


def discount_sales_correlation(facts: DataFrame) -> DataFrame:
    """Pearson's r of discount fraction and estimated units; NULL if undefined."""
    x = F.col("discount_pct").cast("double")
    y = F.col("sales_estimated").cast("double")
    both = facts.where(F.col("discount_pct").isNotNull() & F.col("sales_estimated").isNotNull())
    stats = both.agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("cov"),
                     F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"))
    r = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
               F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    return stats.select(r.alias("r"), F.col("n"))


def calendar(facts: DataFrame) -> DataFrame:
    """One row per date from the first to the last collection day."""
    days = facts.select(F.to_date("collected_at").alias("date"))
    span = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    grid = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    seen = days.distinct().withColumn("has_data", F.lit(True))
    iso = (F.weekday("date") + 1).cast("int")
    return grid.join(seen, "date", "left").select(
        "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), F.dayofmonth("date").alias("day_of_month"),
        iso.alias("iso_weekday"), (iso >= 6).alias("is_weekend"),
        F.coalesce("has_data", F.lit(False)).alias("has_data"))


def brand_price_trend(facts: DataFrame) -> DataFrame:
    """Daily mean price, rows and distinct products per brand."""
    return facts.groupBy("brand", F.to_date("collected_at").alias("day")).agg(
        mean("price").alias("avg_price"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_id").alias("products"))


def condition_price_gap(facts: DataFrame) -> DataFrame:
    """Per brand, mean price of new versus used listings (priced, non-zero rows)."""
    priced = facts.where(F.col("price").isNotNull() & (F.col("price") != 0))
    is_new = F.col("condition") == "new"
    is_used = F.col("condition") == "used"
    agg = priced.groupBy("brand").agg(
        mean(F.when(is_new, F.col("price"))).alias("avg_new"),
        mean(F.when(is_used, F.col("price"))).alias("avg_used"),
        F.count_if(is_new).alias("rows_new"), F.count_if(is_used).alias("rows_used"))
    gap = F.try_divide(F.col("avg_new") - F.col("avg_used"), F.col("avg_new"))
    return agg.select("brand", "avg_new", "avg_used", gap.alias("gap_pct"), "rows_new", "rows_used")


def seller_state_summary(fact_rows: DataFrame) -> DataFrame:
    """Sellers, products, mean price and units per seller state.

    Takes fact rows that still carry the listing's ``seller_state``
    (``facts.fact_wide``), so no join back to the history is needed.
    """
    return fact_rows.groupBy("seller_state").agg(
        F.count_distinct("seller_id").alias("sellers"),
        F.count_distinct("product_id").alias("products"),
        mean("price").alias("avg_price"),
        F.sum("sales_estimated").cast("bigint").alias("units"))
