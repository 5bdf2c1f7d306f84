"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector passes it if the angle between them is small
enough. Vectors that are nearly parallel pass the same filters, others hardly ever do.
The directions are random product codes: each code turns the space at random, halves
it and pairs every direction of the first half with every one of the second, so that
a vector's filters are decoded from two short lists. Vectors that share a filter are
compared with each other, each pair in the first filter that it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.vectors import all_finite, matrix
from shelfwatch.operators.components import components
from shelfwatch.session import run_dir

#: Independent codes, and filters of each that a vector passes on average.
CODES, PASSED = 24, 2
#: Vectors in any direction that pass one filter, on average.
COMPANY = 0.25
#: Vectors of one filter that are compared at once with as many others.
TILE_ROWS = 1024
#: Shorter vectors are padded with zeros, for filters lie too close to each other in few dimensions.
LEAST_DIMENSIONS = 16
_CHUNK = 1 << 22


def cap_height(dimensions: int, share: float) -> float:
    """The least cosine to a fixed direction of this share of all directions."""
    cosines = np.cos(np.linspace(0, np.pi / 2, 200_001))
    inner = (1 - cosines**2) ** ((dimensions - 2) / 2)  # density by angle
    outside = np.cumsum(inner) / (2 * inner.sum())
    return float(cosines[np.searchsorted(outside, share)])


@lru_cache(maxsize=4)
def _codes(dimensions: int, size: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], float]:
    """For each code, ``size`` directions of either half of the space; and the height of all caps."""
    rng, half, codes = np.random.default_rng([dimensions, size]), dimensions // 2, []
    for _ in range(CODES):
        turn = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        sides = []
        for part in (turn[:, :half], turn[:, half:]):
            own = rng.standard_normal((part.shape[1], size))
            sides.append((part @ (own / np.linalg.norm(own, axis=0)) / np.sqrt(2)).astype(np.float32))
        codes.append((sides[0], sides[1]))
    return codes, cap_height(dimensions, PASSED / size**2)


def passed_filters(vectors: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) of all filters that the rows of a matrix pass, sorted; rows have length 1."""
    missing = max(LEAST_DIMENSIONS - vectors.shape[1], 0)
    vectors = np.pad(vectors, ((0, 0), (0, missing))).astype(np.float32)
    codes, height = _codes(vectors.shape[1], size)
    rows, filters, step = [], [], max(1, _CHUNK // size)
    for first in range(0, len(vectors), step):
        part = vectors[first : first + step]
        for number, sides in enumerate(codes):
            a, b = (part @ side for side in sides)
            row_a, i = np.nonzero(a >= height - b.max(1, keepdims=True))
            row_b, j = np.nonzero(b >= height - a.max(1, keepdims=True))
            # every direction of a row's first list with every one of its second
            begins = np.searchsorted(row_b, np.arange(len(part) + 1))
            counts = np.diff(begins)[row_a]
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - begins[row_a], counts)
            row, i, j = np.repeat(row_a, counts), np.repeat(i, counts), j[at]
            near = a[row, i] + b[row, j] >= height
            rows.append(row[near] + first)
            filters.append((number * size + i[near]) * size + j[near])
    row, found = np.concatenate(rows), np.concatenate(filters)
    order = np.lexsort((found, row))
    return row[order], found[order]


def _with_filters(nodes: DataFrame, size: int) -> DataFrame:
    """Add ``filters``, a sorted array, to each row of ``nodes``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                vectors = matrix(own["vector"])
                vectors = vectors / np.abs(vectors).max(1, keepdims=True)
                row, filters = passed_filters(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), size)
                bounds = np.searchsorted(row, np.arange(len(own) + 1)).astype(np.int32)
                yield own.append_column("filters", pa.ListArray.from_arrays(bounds, pa.array(filters, pa.int64())))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.mapInArrow(find, f"{schema}, filters array<long>")


def _shares_earlier(filters: pa.ListArray, this: int) -> np.ndarray:
    """For each two rows, whether they share a filter before ``this`` one."""
    lengths = filters.value_lengths().to_numpy()
    row, values = np.repeat(np.arange(len(filters)), lengths), filters.flatten().to_numpy()
    row, values = row[values < this], values[values < this]
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    often = count[column] > 1
    _, column = np.unique(column[often], return_inverse=True)
    passes = np.zeros((len(filters), int(column.max(initial=-1)) + 1), np.float32)
    passes[row[often], column] = 1
    return passes @ passes.T > 0


def _components_of(linked: np.ndarray) -> np.ndarray:
    """The first row of each row's component, from a matrix of links."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label, len(label)).min(1, initial=len(label)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare(rows: pa.Table, least: float) -> pa.Table | None:
    """Links of each row within a tile, its weighted number and the component that they lead to."""
    vectors = matrix(rows["vector"])
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    lengths = np.linalg.norm(vectors, axis=1)
    linked = vectors @ vectors.T / np.outer(lengths, lengths) >= least
    np.fill_diagonal(linked, False)
    if rows["i"][0].as_py() != rows["j"][0].as_py():  # else of two blocks, which are compared with each other only
        block = rows["block"].to_numpy()
        linked &= block[:, None] != block
    some = np.flatnonzero(linked.any(1))
    if not len(some):
        return None
    rows, linked = rows.take(some), linked[np.ix_(some, some)]
    first = linked & ~_shares_earlier(rows["filters"].combine_chunks(), rows["filter"][0].as_py())
    nodes = rows["node"].to_numpy()
    return pa.table({"node": nodes, "links": first @ rows["copies"].to_numpy(), "root": nodes[_components_of(linked)]})


def _links(nodes: DataFrame, least: float) -> DataFrame:
    """``node``, ``links`` and ``root`` of each node in each filter where it has a link."""
    passed = nodes.select("kind", "node", F.explode("filters").alias("filter"))
    shared = passed.groupBy("kind", "filter").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / TILE_ROWS).cast("int")
    members = passed.join(shared, ["kind", "filter"]).withColumn("block", F.pmod(F.hash("node"), blocks))
    tiles = members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "kind", "filter", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node")
    keys = ["kind", "filter", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # tiles arrive one after another, and one may begin in a batch and end in a later one
        waiting, current = [], None
        for batch in batches:
            columns = [batch[k].to_numpy() for k in keys]
            cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], 0)) + 1
            out = []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                key = tuple(c[a] for c in columns)
                if key != current:
                    out.append(_compare(pa.Table.from_batches(waiting), least) if waiting else None)
                    waiting, current = [], key
                waiting.append(batch.slice(a, b - a))
            yield from (part for table in out if table for part in table.to_batches())
        if waiting and (table := _compare(pa.Table.from_batches(waiting), least)):
            yield from table.to_batches()

    rows = tiles.join(nodes.drop("kind"), "node")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "node long, links long, root long")


def near_duplicate_vectors(rows: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """Classes of vectors of one label that are linked, directly or through others.

    Two vectors are linked if their cosine is at least ``least`` and their labels and lengths are equal. Returns for
    each row the id, ``n_links`` (rows that it is linked with), ``component_id`` (the class's smallest id) and
    ``kept`` (whether it is the row's own id). Rows with a null label, or whose vector is null, zero or has a null or
    non-finite component, are linked with nothing. Equal vectors are compared once and count as often as they occur.

    Links with a cosine below ``least`` are never made. Of those at 0.98, about one in 30,000 shares no filter and
    is missed; of closer ones fewer.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "near-vectors")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    usable = F.col(label_col).isNotNull() & all_finite(vector_col) & F.exists(vector_col, lambda x: x != 0)
    kind = F.xxhash64(label_col, F.size(vector_col))
    marked = rows.select(F.col(id_col).alias("id"), F.when(usable, F.xxhash64(kind, vector_col)).alias("node"),
                         kind.alias("kind"), F.col(vector_col).alias("vector"))
    nodes = marked.where("node is not null").groupBy("node").agg(
        F.first("kind").alias("kind"), F.first("vector").alias("vector"), F.count("*").alias("copies"))
    nodes = written(nodes, "nodes")
    size = int(np.ceil(np.sqrt(PASSED * max(nodes.count(), 1) / COMPANY)))
    nodes = written(_with_filters(nodes, size), "filters")
    links = written(_links(nodes, least), "links")
    labels = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")).distinct())
    found = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = nodes.select("node", "copies").join(found, "node", "left").join(labels.withColumnRenamed("label", "class"), "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("class", "node").alias("class"))
    placed = marked.select("id", "node").join(found, "node", "left")
    smallest = placed.where("class is not null").groupBy("class").agg(F.min("id").alias("least"))
    return placed.join(smallest, "class", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("least", "id").alias("component_id")).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
