"""A product's sales before and after a moment, such as a price drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import DAY, clock_micros
from shelfwatch.operators.sequence import running_totals


def sales_around(facts: DataFrame, days: int = 7) -> DataFrame:
    """Units a product sold in the ``days`` up to each time ``at`` (microseconds) of its rows, and in those after.

    Each time's units enter a running total and leave it ``days`` later, so the work grows with the
    product's rows, however many of them lie within ``days``.
    """
    span, at, units = days * DAY, F.col("at"), F.col("units")
    sold = facts.groupBy("product_id", clock_micros(F.col("collected_at")).alias("at")).agg(
        F.sum(F.coalesce("sales_estimated", F.lit(0))).cast("long").alias("units"))
    steps = sold.where("at is not null").select("product_id", F.inline(F.array(*[
        F.struct(time.alias("at"), F.lit(own).alias("own"), before.alias("before"), after.alias("after"))
        for time, own, before, after in ((at, True, units, -units), (at + span, False, -units, F.lit(0)), (at - span, False, F.lit(0), units))])))
    # of steps at one time its own comes last, so its total holds them all
    return running_totals(steps, ["product_id"], [at, F.col("own")], F.floor(at / DAY), ["before", "after"]).where("own").drop("own")


def promotion_lift(facts: DataFrame, drops: DataFrame, days: int = 7) -> DataFrame:
    """Per product, units sold in the ``days`` after its price drops against the days before.

    A drop's own row counts what sold before it. Drops nearer than ``days`` to the product's first or last
    row aren't measured.
    """
    span, time = days * DAY, clock_micros(F.col("collected_at"))
    ends = facts.groupBy("product_id").agg(F.min(time).alias("first"), F.max(time).alias("last"))
    found = drops.select("product_id", clock_micros(F.col("to_time")).alias("at")).join(
        sales_around(facts, days), ["product_id", "at"]).join(ends, "product_id")
    measured = (F.col("first") <= F.col("at") - span) & (F.col("last") >= F.col("at") + span)
    total = lambda name: F.sum(F.when(measured, F.col(name)).otherwise(0)).cast("long").alias(f"units_{name}")
    lift = found.groupBy("product_id").agg(
        F.count("*").alias("drops"), F.count_if(measured).alias("measured"), total("before"), total("after"))
    return lift.withColumn("lift", F.try_divide(F.col("units_after").cast("double"), F.col("units_before").cast("double")) - 1)
