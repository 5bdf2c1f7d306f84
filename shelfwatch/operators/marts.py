"""Seller and price marts over the price fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean(c) -> Column:
    """Mean of the non-NULL values as a double: exact sum over the count.

    Summing decimals exactly and dividing once keeps results identical
    across engines; NULL when there is no value.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def seller_dimension(staged: DataFrame) -> DataFrame:
    """Distinct (seller_id, seller_name) pairs, NULLs included."""
    return staged.select("seller_id", "seller_name").distinct()


def seller_names(dimension: DataFrame) -> DataFrame:
    """One row per seller id with its greatest name, for safe joins."""
    return dimension.groupBy("seller_id").agg(F.max("seller_name").alias("seller_name"))


def repriced_products(facts: DataFrame) -> DataFrame:
    """Products with at least two distinct non-NULL prices."""
    return (facts.groupBy("product_id")
            .agg(F.count_distinct("price").alias("distinct_prices"))
            .where(F.col("distinct_prices") > 1))


def repriced_history(facts: DataFrame) -> DataFrame:
    """Every fact row of a repriced product, NULL prices included."""
    changed = (facts.groupBy("product_id")
               .agg(F.min("price").alias("_lo"), F.max("price").alias("_hi"))
               .where(F.col("_lo") < F.col("_hi")).select("product_id"))
    return (facts.join(changed, "product_id", "left_semi")
            .select("product_id", "price", "collected_at", "stock", "sales_estimated"))


def price_changes(facts: DataFrame) -> DataFrame:
    """Price range, time span and relative variation of repriced products.

    One aggregate: a product is repriced exactly when its min price is below
    its max price, so no self-join is needed.
    """
    agg = facts.groupBy("product_id").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min("collected_at").alias("first_date"), F.max("collected_at").alias("last_date"),
    ).where(F.col("min_price") < F.col("max_price"))
    variation = (F.col("max_price") - F.col("min_price")).cast("decimal(19,4)")
    return agg.select(
        "product_id", "min_price", "max_price", "first_date", "last_date",
        variation.alias("price_variation"),
        F.try_divide(variation.cast("double"), F.col("min_price").cast("double")).alias("variation_pct"),
    )


def seller_totals(facts: DataFrame) -> DataFrame:
    """Units (sum of estimated sales) and mean price per seller; NULL seller is a group."""
    return facts.groupBy("seller_id").agg(
        F.sum("sales_estimated").cast("bigint").alias("total_sales_estimated"),
        mean("price").alias("avg_price"),
    )


def seller_scores(facts: DataFrame) -> DataFrame:
    """Expected revenue per seller and its share of the best seller's."""
    return with_score(seller_totals(facts).withColumn(
        "receita_esperada", F.col("total_sales_estimated").cast("double") * F.col("avg_price")))


def with_score(totals: DataFrame) -> DataFrame:
    """Add each row's share of the largest expected revenue.

    The global maximum is a one-row aggregate joined to every seller as a
    broadcast (its size is one row by construction), instead of an
    unpartitioned window that would pull all sellers into one task.
    """
    best = totals.agg(F.max("receita_esperada").alias("_best"))
    return (totals.crossJoin(F.broadcast(best))
            .withColumn("score_normalizado",
                        F.when(F.col("_best") != 0, F.try_divide(F.col("receita_esperada"), F.col("_best"))))
            .drop("_best"))


def collection_metrics(facts: DataFrame) -> DataFrame:
    """Price and discount summary per exact collection timestamp."""
    return facts.groupBy("collected_at").agg(
        mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        mean("discount_pct").alias("avg_discount"),
        F.count(F.lit(1)).alias("total_products"),
    )
