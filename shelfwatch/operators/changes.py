"""Rows of a published relation that are new or differ from its earlier version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The marts that a dashboard keeps a copy of, each with its key.
MART_KEYS = {"mart_sellers": "seller_id", "mart_products_price_changed": "product_id", "metrics": "collected_at"}
#: Doubles this near to each other, as a share of the larger, are equal: sums depend on the order of rows.
TOLERANCE = 1e-12


def _differs(name: str, kind: str) -> Column:
    new, old = F.col(name), F.col(f"_old.{name}")
    if kind != "double":
        return ~new.eqNullSafe(old)
    apart = F.abs(new - old) > TOLERANCE * F.greatest(F.abs(new), F.abs(old))
    return F.coalesce(apart, new.isNull() != old.isNull())


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` whose ``key`` is not in ``old`` or whose values differ there.

    Adds ``change`` (``added`` or ``changed``) and ``changed_columns``, sorted by name. NULL is a key and a value like any other.
    """
    before = old.select(F.col(key).alias("_key"), F.struct(*old.columns).alias("_old"))
    names = [F.when(_differs(name, kind), F.lit(name)) for name, kind in sorted(new.dtypes) if name != key]
    added = F.col("_old").isNull()
    columns = F.when(added, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*names)))
    compared = new.join(before, F.col(key).eqNullSafe(F.col("_key")), "left").withColumns({
        "change": F.when(added, "added").otherwise("changed"), "changed_columns": columns})
    return compared.where((F.col("change") == "added") | (F.size("changed_columns") > 0)).drop("_key", "_old")


def mart_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Keys of all new and changed mart rows; each stands in its own column, and the other key columns are NULL."""
    def keys(relation: str, key: str) -> DataFrame:
        return changed_rows(old[relation], new[relation], key).select(F.lit(relation).alias("relation"), key, "change", "changed_columns")

    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [keys(*item) for item in MART_KEYS.items()])
    return rows.select("relation", *MART_KEYS.values(), "change", "changed_columns")
