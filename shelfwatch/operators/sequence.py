"""Neighbour values along an ordered sequence, safe for very hot keys.

``F.lag`` over ``Window.partitionBy(key)`` sends every row of a key to one
task.  When one product holds a large share of all rows that task becomes
the whole job.  These helpers split each key's sequence into chunks (a
column that never decreases along the order, such as the calendar day),
take neighbours inside each chunk with a window partitioned by
(key, chunk), and stitch chunk borders with a small per-chunk table: the
last row of each chunk is carried into the first row of the next one.
The stitch table has one row per (key, chunk), and the join back reuses the
window's partitioning, so only that small side is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour_values(df: DataFrame, keys: list[str], order: list[Column], chunk: Column,
                     cols: list[str], direction: str = "previous",
                     names: dict[str, str] | None = None, order_key: Column | None = None) -> DataFrame:
    """Add each row's previous (or next) values of ``cols`` within its key.

    ``order`` must sort rows totally within a key for a defined result, and
    ``chunk`` must be non-decreasing along ``order``.  NULL values are passed
    on, not skipped.  ``names`` maps a column to its output name (default
    ``prev_<col>`` or ``next_<col>``).  ``order_key`` is a struct that sorts
    like ``order``; with it each chunk's border row is found by an
    aggregate (partial, no sort) instead of a second window pass.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = "prev_" if direction == "previous" else "next_"
    names = {c: (names or {}).get(c, prefix + c) for c in cols}
    step = F.lag if direction == "previous" else F.lead

    d = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    # The row at the chunk's open end has no neighbour inside the chunk.
    d = d.withColumn("_open", step(F.lit(1)).over(in_chunk).isNull())
    for c in cols:
        d = d.withColumn(f"_in_{c}", step(F.col(c)).over(in_chunk))

    # The border row of each chunk: last for 'previous', first for 'next'.
    if order_key is not None:
        pick = F.max_by if direction == "previous" else F.min_by
        edge = (df.withColumn("_chunk", chunk).groupBy(*keys, "_chunk")
                .agg(pick(F.struct(*[F.col(c) for c in cols]), order_key).alias("_e"))
                .select(*keys, "_chunk", *[F.col(f"_e.{c}").alias(f"_edge_{c}") for c in cols]))
    else:
        other_end = (F.lead if direction == "previous" else F.lag)(F.lit(1)).over(in_chunk).isNull()
        edge = d.where(other_end).select(*keys, "_chunk", *[F.col(c).alias(f"_edge_{c}") for c in cols])
    across = Window.partitionBy(*keys).orderBy("_chunk")
    carry = edge.select(*keys, "_chunk",
                        *[step(F.col(f"_edge_{c}")).over(across).alias(f"_carry_{c}") for c in cols])

    d = d.join(carry, [*keys, "_chunk"], "left")
    for c in cols:
        d = d.withColumn(names[c], F.when(F.col("_open"), F.col(f"_carry_{c}")).otherwise(F.col(f"_in_{c}")))
    helper = ["_chunk", "_open"] + [f"_in_{c}" for c in cols] + [f"_carry_{c}" for c in cols]
    return d.drop(*helper)


def position_in_sequence(df: DataFrame, keys: list[str], order: list[Column], chunk: Column,
                         name: str = "version") -> DataFrame:
    """1-based position of each row in its key's order, chunked as above.

    Row numbers are taken per (key, chunk) and offset by the running total of
    earlier chunk sizes, computed on the small per-chunk table.
    """
    d = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    d = d.withColumn("_pos", F.row_number().over(in_chunk))
    sizes = d.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    d = d.join(offsets, [*keys, "_chunk"], "left")
    return d.withColumn(name, (F.col("_pos") + F.col("_offset")).cast("int")).drop("_chunk", "_pos", "_offset")


def running_count(df: DataFrame, keys: list[str], order: list[Column], chunk: Column, counted: Column, name: str) -> DataFrame:
    """The number of rows before each row in its key's order for which ``counted`` holds, chunked as above."""
    d = df.withColumns({"_chunk": chunk, "_one": F.when(counted, 1).otherwise(0)})
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = d.groupBy(*keys, "_chunk").agg(F.sum("_one").alias("_n")).select(*keys, "_chunk", F.sum("_n").over(before).alias("_offset"))
    d = d.withColumn("_inside", F.sum("_one").over(in_chunk)).join(offsets, [*keys, "_chunk"])
    return d.withColumn(name, F.coalesce("_inside", F.lit(0)) + F.coalesce("_offset", F.lit(0))).drop("_chunk", "_one", "_inside", "_offset")


def running_totals(df: DataFrame, keys: list[str], order: list[Column], chunk: Column, cols: list[str]) -> DataFrame:
    """Each of ``cols`` replaced by its total up to and including the row, in its key's order, chunked as above."""
    d = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = d.groupBy(*keys, "_chunk").agg(*[F.sum(c).alias(f"_sum_{c}") for c in cols])
    offsets = sums.select(*keys, "_chunk", *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_offset_{c}") for c in cols])
    d = d.join(offsets.hint("merge"), [*keys, "_chunk"], "left")
    return d.select(*[(F.sum(c).over(in_chunk) + F.col(f"_offset_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns])
