"""Sales, price and seller analyses over the price fact and the history.

Everything here is grouping, windows over bounded partitions (one product's
days, one day's sellers) and neighbour values from ``sequence``; no step
gathers a whole product's rows or a whole day's rows into one task unless
the partition is bounded by the calendar.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.text import is_accessory
from shelfwatch.functions.times import clock_micros
from shelfwatch.operators.facts import product_order, time_chunk
from shelfwatch.operators.ordering import first_row, last_row, order_key
from shelfwatch.operators.sequence import neighbour_values

US_PER_DAY = 86_400 * 1_000_000


def _day(col: str = "collected_at") -> Column:
    return F.to_date(F.col(col))


def _units() -> Column:
    return F.coalesce(F.sum("sales_estimated"), F.lit(0)).cast("bigint")


def _revenue() -> Column:
    amount = F.col("sales_estimated").cast("decimal(10,0)") * F.col("price")
    return F.sum(amount).cast("decimal(38,4)")


def daily_sales_by_seller(facts: DataFrame) -> DataFrame:
    """Units, revenue (units times price per row) and rows per seller and day."""
    return facts.groupBy("seller_id", _day().alias("day")).agg(
        _units().alias("units"), _revenue().alias("revenue"), F.count(F.lit(1)).alias("rows"))


def daily_sales_by_brand(facts: DataFrame) -> DataFrame:
    """Units, revenue and distinct products per brand and day."""
    return facts.groupBy("brand", _day().alias("day")).agg(
        _units().alias("units"), _revenue().alias("revenue"),
        F.count_distinct("product_id").alias("products"))


def seller_market_share(daily: DataFrame) -> DataFrame:
    """Each seller's share of the day's units and its dense rank that day.

    The window is partitioned by day, so a partition holds one day's
    sellers: bounded by the number of sellers, not by the data.
    """
    day = Window.partitionBy("day")
    total = F.sum("units").over(day)
    share = F.when(total != 0, F.try_divide(F.col("units").cast("double"), total.cast("double")))
    rank = F.dense_rank().over(day.orderBy(F.col("units").desc()))
    return daily.select("seller_id", "day", "units", share.alias("share"), rank.cast("int").alias("rank"))


def with_previous_price(facts: DataFrame) -> DataFrame:
    """Add the previous row's price and time, in product order."""
    return neighbour_values(facts, ["product_id"], product_order(), time_chunk(), ["price", "collected_at"],
                            "previous", {"price": "prev_price", "collected_at": "prev_collected_at"},
                            order_key=order_key())


def price_drop_events(facts: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Consecutive rows of a product where the price fell by ``threshold`` or more."""
    keep = Decimal(1) - Decimal(str(threshold))
    pairs = with_previous_price(facts)
    old, new = F.col("prev_price"), F.col("price")
    event = old.isNotNull() & new.isNotNull() & (old > 0) & (new <= old * F.lit(keep))
    drop = F.try_divide((old - new).cast("double"), old.cast("double"))
    return pairs.where(event).select(
        "product_id", "seller_id", F.col("prev_collected_at").alias("from_time"),
        F.col("collected_at").alias("to_time"), old.alias("old_price"), new.alias("new_price"),
        drop.alias("drop_pct"))


def top_price_drops_daily(drops: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` deepest drops of each day; ranking with a limit plans a per-task top-k."""
    day = F.to_date("to_time")
    w = Window.partitionBy("day").orderBy(F.col("drop_pct").desc_nulls_last(), F.col("product_id").asc(),
                                          F.col("to_time").asc())
    ranked = drops.withColumn("day", day).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int"), "product_id", "old_price", "new_price", "drop_pct")


def stockout_events(facts: DataFrame) -> DataFrame:
    """Rows where a product with stock is seen at zero."""
    return facts.where((F.col("stock") == 0) & (F.col("prev_stock") > 0)).select(
        "product_id", "seller_id", "collected_at", "prev_stock", "price")


def restock_events(facts: DataFrame) -> DataFrame:
    """Rows where stock rose, with the units added."""
    return facts.where(F.col("stock") > F.col("prev_stock")).select(
        "product_id", "seller_id", "collected_at", "prev_stock", "stock",
        (F.col("stock") - F.col("prev_stock")).cast("int").alias("added"))


def daily_price_snapshot(facts: DataFrame) -> DataFrame:
    """Price and stock of each product at the end of every day, carried forward.

    One aggregate picks each product's last row of each day; a grid of days
    from the product's first day to the last day of the table is filled by
    carrying the last known row forward.  The carrying window is
    partitioned by product and holds one row per calendar day, so its size
    is bounded by the span of the data, not by the number of observations.
    """
    cols = ["price", "stock", "seller_id", "collected_at"]
    daily = facts.groupBy("product_id", _day().alias("day")).agg(last_row(cols).alias("_last"))
    first = daily.groupBy("product_id").agg(F.min("day").alias("_first"))
    end = daily.agg(F.max("day").alias("_end"))
    grid = first.crossJoin(F.broadcast(end)).select(
        "product_id", F.explode(F.sequence("_first", "_end")).alias("day"))
    w = (Window.partitionBy("product_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = grid.join(daily, ["product_id", "day"], "left").withColumn(
        "_row", F.last("_last", ignorenulls=True).over(w))
    return filled.select("product_id", "day", F.col("_row.price").alias("price"),
                         F.col("_row.stock").alias("stock"), F.col("_row.seller_id").alias("seller_id"),
                         F.col("_row.collected_at").alias("as_of"))


def rolling_avg_price(facts: DataFrame, days: int = 7) -> DataFrame:
    """Mean price over the trailing ``days`` calendar days, per product and observed day.

    Rows are first reduced to one per (product, day) with exact sums and
    counts, so the range window runs over days, not over observations.
    """
    per_day = facts.groupBy("product_id", _day().alias("day")).agg(
        F.sum("price").alias("_sum"), F.count("price").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    w = (Window.partitionBy("product_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), Window.currentRow))
    total, n = F.sum("_sum").over(w), F.sum("_n").over(w)
    return per_day.select(
        "product_id", "day",
        F.try_divide(total.cast("double"), n.cast("double")).alias("avg_price_7d"),
        F.sum("_rows").over(w).cast("bigint").alias("rows_7d"))


def price_change_frequency(facts: DataFrame) -> DataFrame:
    """Per product: adjacent price changes, rises, falls, rows and time span."""
    pairs = with_previous_price(facts)
    old, new = F.col("prev_price"), F.col("price")
    both = old.isNotNull() & new.isNotNull()
    return pairs.groupBy("product_id").agg(
        F.count_if(both & (old != new)).alias("changes"),
        F.count_if(both & (new > old)).alias("increases"),
        F.count_if(both & (new < old)).alias("decreases"),
        F.count(F.lit(1)).alias("rows"),
        F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"))


def delisted_products(states: DataFrame, absent_days: int = 7) -> DataFrame:
    """Products last seen more than ``absent_days`` before the latest collection."""
    per_product = states.groupBy("product_id").agg(
        F.max("collected_at").alias("last_seen"),
        last_row(["price", "stock"], with_digest=True).alias("_last"))
    latest = states.agg(F.max("collected_at").alias("_t"))
    gap_us = clock_micros(F.col("_t")) - clock_micros(F.col("last_seen"))
    return (per_product.crossJoin(F.broadcast(latest))
            .where(F.col("last_seen") < F.col("_t") - F.expr(f"INTERVAL {absent_days * 24} HOURS"))
            .select("product_id", "last_seen",
                    F.floor(gap_us / F.lit(US_PER_DAY)).cast("int").alias("days_absent"),
                    F.col("_last.price").alias("last_price"), F.col("_last.stock").alias("last_stock")))


def new_products_per_day(states: DataFrame) -> DataFrame:
    """Products first seen on each day, and how many of them are accessories."""
    firsts = states.groupBy("product_id").agg(first_row(["collected_at", "title"], with_digest=True).alias("_f"))
    return firsts.groupBy(F.to_date("_f.collected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("new_products"),
        F.count_if(is_accessory(F.col("_f.title"))).alias("new_accessories"))


def seller_rename_history(states: DataFrame) -> DataFrame:
    """Each (seller, name) with when it was first and last seen, and the seller's name count.

    The name count is a window over the grouped table, whose partitions hold
    one seller's names.
    """
    named = states.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "seller_name").agg(
        F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"))
    return named.withColumn("names", F.count(F.lit(1)).over(Window.partitionBy("seller_id")))


def approx_price_quantiles(facts: DataFrame, slack: float = 0.01) -> DataFrame:
    """Daily median and 90th-percentile price, each one of the day's prices.

    Prices are first counted per (day, price): money has few distinct values
    a day, so the running count that follows is a window over a day's
    distinct prices, not over its rows.  For quantile q the answer is the
    smallest price whose at-or-below count reaches ``(q - slack) n``, which
    is within ``slack`` of q, and a true quantile where prices tie.
    """
    counted = (facts.where(F.col("price").isNotNull())
               .groupBy(_day().alias("day"), "price").agg(F.count(F.lit(1)).alias("_c")))
    running = Window.partitionBy("day").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.select("day", "price", F.sum("_c").over(running).alias("_at_or_below"),
                            F.sum("_c").over(Window.partitionBy("day")).alias("n"))

    def pick(q):
        return F.min(F.when(F.col("_at_or_below") >= F.lit(q - slack) * F.col("n"), F.col("price")))

    return ranked.groupBy("day").agg(pick(0.5).alias("p50"), pick(0.9).alias("p90"),
                                     F.first("n").cast("bigint").alias("n"))


def price_anomalies(facts: DataFrame, spread: float = 5.0) -> DataFrame:
    """Rows with a missing or zero price, or far from the product's median.

    The median and the median absolute deviation are exact per product;
    Spark's exact percentile aggregates keep value counts, so a product's
    memory grows with its distinct prices, not with its rows.
    """
    priced = facts.where(F.col("price").isNotNull() & (F.col("price") != 0))
    med = priced.groupBy("product_id").agg(F.median(F.col("price").cast("double")).alias("median_price"))
    dev = (priced.join(med, "product_id")
           .groupBy("product_id")
           .agg(F.median(F.abs(F.col("price").cast("double") - F.col("median_price"))).alias("_mad")))
    stats = med.join(dev, "product_id")
    joined = facts.join(stats, "product_id", "left")
    far = ((F.col("_mad") > 0)
           & (F.abs(F.col("price").cast("double") - F.col("median_price")) > F.lit(spread) * F.col("_mad")))
    reason = (F.when(F.col("price").isNull(), F.lit("null_price"))
              .when(F.col("price") == 0, F.lit("zero_price"))
              .when(far, F.lit("far")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("product_id", "collected_at", "price", "median_price", "reason"))


def discount_sales_regression(facts: DataFrame) -> DataFrame:
    """Least-squares line of units sold on the discount fraction.

    One pass of built-in moment aggregates; slope and r2 are NULL when the
    discount is constant or fewer than two rows exist.
    """
    x = F.col("discount_pct").cast("double")
    y = F.col("sales_estimated").cast("double")
    both = facts.where(F.col("discount_pct").isNotNull() & F.col("sales_estimated").isNotNull())
    m = both.agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
                 F.var_pop(y).alias("vy"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.try_divide(F.col("cxy"), F.col("vx")))
    r2 = F.when(ok & (F.col("vy") > 0),
                F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy")))
    return m.select(slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    r2.alias("r2"), "n")

