"""Sales of a day as they stood at its end, against what rows stored later made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.facts import estimated_sales, product_order, time_chunk, with_previous_stock, with_sales
from shelfwatch.operators.ordering import order_key
from shelfwatch.operators.sequence import running_count
from shelfwatch.operators.staging import staged_wide


def _daily(rows: DataFrame, rows_name: str, units_name: str) -> DataFrame:
    return rows.groupBy("day").agg(F.count("*").alias(rows_name), F.coalesce(F.sum("sales_estimated"), F.lit(0)).alias(units_name))


def first_known_sales(staged: DataFrame) -> DataFrame:
    """Rows stored on the day they were collected, with sales estimated from what was stored by its midnight.

    A row stored in time is known to all later rows of its product.  One stored late can only matter to the next
    row stored in time, and only if it was there by that row's midnight.  So each late row is looked up once, by the
    number of rows in time before it, and no day is rebuilt.
    """
    stored = F.to_date(F.coalesce("inserted_at", "collected_at"))
    rows = staged.withColumns({"day": F.to_date("collected_at"), "stored_day": stored})
    rows = rows.withColumn("in_time", F.col("stored_day") <= F.col("day"))
    rows = running_count(rows, ["product_id"], product_order(), time_chunk(), F.col("in_time"), "_before")
    in_time = with_previous_stock(rows.where("in_time"))
    late = rows.where("not in_time").select(
        "product_id", "_before", F.col("stored_day").alias("_late_day"), F.struct(order_key().alias("key"), "stock").alias("_late"))
    keys = ["product_id", "_before"]
    known = late.join(in_time.select(*keys, "day"), keys).where("_late_day <= day").groupBy(*keys).agg(
        F.max_by(F.struct(F.col("_late.stock").alias("stock")), "_late.key").alias("_late"))
    prev = F.when(F.col("_late").isNotNull(), F.col("_late.stock")).otherwise(F.col("prev_stock"))
    return in_time.join(known, keys, "left").withColumn("sales_estimated", estimated_sales(F.col("stock"), prev))


def daily_sales_restatement(states: DataFrame) -> DataFrame:
    """Per day: rows and estimated units as first known and as of now, and the difference in units."""
    staged = staged_wide(states)
    final = _daily(with_sales(staged).withColumn("day", F.to_date("collected_at")), "final_rows", "final_units")
    first = _daily(first_known_sales(staged), "first_rows", "first_units")
    none = [F.coalesce(c, F.lit(0)).alias(c) for c in ("first_rows", "first_units")]
    return final.join(first, "day", "left").select(
        "day", none[0], "final_rows", none[1], "final_units", (F.col("final_units") - F.coalesce("first_units", F.lit(0))).alias("restated_units"))
