"""Connected components, and sellers linked by the products that passed between them.

Components are found by alternating large-star and small-star steps. Each step is a
grouped minimum and a join over the edges, and the edges are checkpointed to the shared
folder after each round, so the plan stays short and a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it or itself."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    return down.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of its component, ``label``, for each ``node`` of the edges (``a``, ``b``).

    Steps alternate until no edge changes; then every edge leads to its component's smallest node. The
    number of steps grows with the logarithm of the graph's size. Loops and repeated edges do no harm.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    current, before = cut_lineage(edges.where("a <> b").distinct()), None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
        current = cut_lineage(_small_star(_large_star(current)).where("a <> b").distinct())
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def seller_edges(facts: DataFrame) -> DataFrame:
    """Each known seller of a product with the product's smallest one."""
    pairs = facts.where(F.col("seller_id").isNotNull()).select("product_id", "seller_id").distinct()
    least = pairs.groupBy("product_id").agg(F.min("seller_id").alias("b"))
    return pairs.join(least, "product_id").select(F.col("seller_id").alias("a"), "b").distinct()


def seller_components(facts: DataFrame) -> DataFrame:
    """One row per seller: the smallest seller id of its component and the component size."""
    labels = components(seller_edges(facts)).toDF("seller_id", "component")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("seller_id", "component", "size")
