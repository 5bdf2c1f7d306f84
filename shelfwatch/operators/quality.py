"""The declared data-quality checks: failing rows and a failure report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW_COLUMNS = ("product_id", "collected_at", "seller_name")
_ROW_TYPES = {"product_id": "bigint", "collected_at": "timestamp_ntz", "seller_name": "string"}


def null_rows(df: DataFrame, column: str, model: str) -> DataFrame:
    """Rows where ``column`` is NULL, labelled with model and column."""
    cols = [F.lit(model).alias("model"), F.lit(column).alias("column")]
    for c in _ROW_COLUMNS:
        src = F.col(c) if c in df.columns else F.lit(None)
        cols.append(src.cast(_ROW_TYPES[c]).alias(c))
    return df.where(F.col(column).isNull()).select(*cols)


def duplicate_values(df: DataFrame, column: str, model: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring more than once, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column"),
                    F.col(column).cast("bigint").alias("value"), F.col("count").alias("occurrences")))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    parents = parent.where(F.col(field).isNotNull()).select(F.col(field).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")


def not_null_failures(staged: DataFrame, dimension: DataFrame, facts: DataFrame) -> DataFrame:
    parts = [
        null_rows(staged, "product_id", "stg_smartphones"),
        null_rows(staged, "price", "stg_smartphones"),
        null_rows(dimension, "seller_id", "dim_sellers"),
        null_rows(facts, "product_id", "fct_smartphone_prices"),
        null_rows(facts, "seller_id", "fct_smartphone_prices"),
    ]
    return reduce(DataFrame.unionByName, parts)


def unique_failures(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    return duplicate_values(staged, "product_id", "stg_smartphones").unionByName(
        duplicate_values(dimension, "seller_id", "dim_sellers"))


def relationship_failures(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    return orphan_rows(facts, "seller_id", dimension, "seller_id").select(
        "product_id", "collected_at", "seller_id")


def check_report(staged: DataFrame, dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """Failure counts of the eight declared checks, zero counts included.

    Not-null counts are conditional counts in one pass per relation; unique
    and relationship counts come from the failing-row queries above.
    """
    def nulls(df, model, cols):
        return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).select(
            F.explode(F.array(*[
                F.struct(F.lit(model).alias("model"), F.lit(c).alias("column"),
                         F.lit("not_null").alias("check"), F.col(c).cast("bigint").alias("failures"))
                for c in cols])).alias("r")).select("r.*")

    def uniques(df, model, column):
        return (duplicate_values(df, column, model).agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit(model).alias("model"), F.lit(column).alias("column"),
                        F.lit("unique").alias("check"), F.col("failures").cast("bigint")))

    rel = (relationship_failures(facts, dimension).agg(F.count(F.lit(1)).alias("failures"))
           .select(F.lit("fct_smartphone_prices").alias("model"), F.lit("seller_id").alias("column"),
                   F.lit("relationships").alias("check"), F.col("failures").cast("bigint")))
    parts = [
        nulls(staged, "stg_smartphones", ["product_id", "price"]),
        uniques(staged, "stg_smartphones", "product_id"),
        nulls(dimension, "dim_sellers", ["seller_id"]),
        uniques(dimension, "dim_sellers", "seller_id"),
        nulls(facts, "fct_smartphone_prices", ["product_id", "seller_id"]),
        rel,
    ]
    return reduce(DataFrame.unionByName, parts)
