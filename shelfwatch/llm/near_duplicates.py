"""Near-duplicate documents by MinHash, confirmed on their whole shingle sets.

Texts with equal shingle sets are one node. Each node's set has ``BANDS`` times
``ROWS`` minima of universal hashes, and nodes that agree on all minima of a band
are in one bucket. A bucket of any size is resolved without comparing all pairs:

1. every member is compared with two hubs of its bucket, and links are joined to
   components;
2. where a bucket still has several components, members outside its largest one
   are compared with all others, in blocks, first by their signatures.

So every two nodes that share a bucket are either compared or known to be connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfwatch.llm.seeds import bits_of, noted, row_keys
from shelfwatch.llm.words import SPACED_LOWER, mix, pieces, words
from shelfwatch.operators.components import components
from shelfwatch.session import run_dir

BANDS, ROWS = 32, 5
#: Signatures of sets that are 80 % alike agree on fewer than this share in two of a thousand million pairs.
LEAST_AGREEMENT = 0.6
BLOCK_ROWS = 1024

_random = np.random.default_rng(90210)
_FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``size`` words; a shorter text is one run."""
    found = words(column, SPACED_LOWER)
    runs = found.hashes
    for k in range(1, size):
        runs = runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + found.hashes[k:]
    runs, sets = mix(runs), []
    for a, b in zip(found.first.tolist(), found.first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        else:
            whole = hashlib.blake2b(found.hashes[a:b].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(whole if b > a else b"", np.uint64))
    return sets


def node_of(shingles: np.ndarray) -> int:
    """One number for all texts with this set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minima of all hashes, a row for each set; none may be empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in zip(_FACTORS, _SHIFTS)], 1)


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(minima), 1))
    for row in range(ROWS):
        keys = mix(keys * np.uint64(3) + minima[:, row::ROWS])
    return keys.view(np.int64)


def _nodes(rows: DataFrame, size: int) -> DataFrame:
    """``id``, set size, ``node`` and ``bands`` of each row; texts without words have no node."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, piece in pieces(batch.column(1)):
                sets = shingle_sets(piece, size)
                filled = [s for s in sets if len(s)]
                keys = _band_keys(signatures(filled)) if filled else np.zeros((0, BANDS), np.int64)
                counts = np.array([BANDS if len(s) else 0 for s in sets])
                yield pa.record_batch({
                    "id": batch.column(0).slice(at, len(piece)), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                    "bands": pa.ListArray.from_arrays(np.cumsum([0, *counts]).astype(np.int32), keys.ravel())})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(find, f"id {kind}, n_shingles long, node long, bands array<long>")


def _contents(rows: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``signature`` (the low 16 bits of each minimum) and whole set of the wanted nodes."""
    bits = rows.sparkSession.sparkContext.broadcast(bits_of(wanted, "node"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for _, piece in pieces(batch.column(1)):
                own = {node_of(s): s for s in shingle_sets(piece, size) if len(s)}
                nodes = np.array(list(own), np.int64)
                nodes = [n for n in nodes[noted(bits.value, nodes)].tolist() if n not in done] if len(nodes) else []
                done.update(nodes)
                if nodes:
                    brief = signatures([own[n] for n in nodes]).astype(np.uint16)
                    yield pa.record_batch({"node": nodes, "signature": pa.array([b.tobytes() for b in brief], pa.binary()),
                                           "shingles": pa.array([own[n].tobytes() for n in nodes], pa.binary())})

    found = rows.mapInArrow(find, "node long, signature binary, shingles binary")
    return found.dropDuplicates(["node"])


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets' intersection is at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _alike(percent: int) -> Column:
    @F.arrow_udf("boolean")
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        sets = ((np.frombuffer(v.as_buffer(), np.uint64) for v in pair) for pair in zip(a, b))
        return pa.array([alike(x, y, percent) for x, y in sets], pa.bool_())

    return check("shingles_a", "shingles_b")


def _links(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are alike."""
    sets = contents.select("node", "shingles")
    return pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b").where(
        _alike(percent)).select("a", "b")


def _bridges(members: DataFrame, labels: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Pairs of components (``a``, ``b``) with a link between nodes that share a bucket.

    Nodes outside a bucket's largest component ask all others. Both sides are dealt to blocks, so that a task never
    has more than two blocks at once. Signatures are compared first, and only nodes with a likely partner bring their sets.
    """
    placed = members.select("band", "node").join(labels, "node")
    sizes = placed.groupBy("band", "label").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("size"), F.max("n").alias("most"),
        F.count("*").alias("parts")).where("parts > 1 and size > 2")
    blocks, ask_blocks = (F.ceil(n / BLOCK_ROWS).cast("int") for n in (F.col("size"), F.col("size") - F.col("most")))
    rows = placed.join(main, "band").select(
        "band", "node", "label", (F.col("label") != F.col("main")).alias("outside"), blocks.alias("blocks"), ask_blocks.alias("ask_blocks"))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def tiles(rows: DataFrame) -> GroupedData:
        columns = [c for c in rows.columns if c not in ("outside", "blocks", "ask_blocks")]
        block = F.pmod(F.hash("node"), F.col("blocks")).alias("block")
        ask_block = F.pmod(F.hash(F.col("node"), F.lit(1)), F.col("ask_blocks")).alias("ask_block")
        told = rows.select(*columns, F.lit(False).alias("asks"), block, every("ask_blocks").alias("ask_block"))
        asking = rows.where("outside").select(*columns, F.lit(True).alias("asks"), every("blocks").alias("block"), ask_block)
        return told.union(asking).groupBy("band", "block", "ask_block")

    def likely(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Each asking row with the rows of other components whose signatures are close."""
        asks, label = table["asks"].to_numpy(), table["label"].to_numpy()
        brief = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(label), -1)
        # a pair that shares several buckets is compared in the first of them only
        band = int(np.argmax((brief == brief[0]).reshape(-1, BANDS, ROWS).all((0, 2))))
        for i in np.flatnonzero(asks).tolist():
            near = np.flatnonzero(~asks & (label != label[i]))
            same = brief[near] == brief[i]
            first = same.reshape(-1, BANDS, ROWS).all(2).argmax(1) == band
            yield i, near[first & (same.mean(1) >= LEAST_AGREEMENT)]

    def partners(table: pa.Table) -> pa.Table:
        found = [np.append(near, i) for i, near in likely(table) if len(near)]
        rows = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return table.select(["band", "node"]).take(rows)

    def compare(table: pa.Table) -> pa.Table:
        label = table["label"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        found: set[tuple[int, int]] = set()
        for i, near in likely(table):
            for j in near.tolist():
                pair = (min(label[i], label[j]), max(label[i], label[j]))
                if pair not in found and alike(sets[i], sets[j], percent):
                    found.add(pair)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    brief = contents.select("node", "signature")
    wanted = tiles(rows.join(brief, "node")).applyInArrow(partners, "band long, node long").distinct()
    return tiles(rows.join(wanted, ["band", "node"]).join(contents, "node")).applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Classes of documents that are linked, directly or through others.

    Two documents are linked if their sets of ``size``-word shingles have an intersection of at least
    ``percent`` of their union. Returns for each row the id, ``n_shingles``, ``content`` (equal for equal
    sets), ``component_id`` (the class's smallest id) and ``kept`` (whether it is the row's own id). Null and
    empty texts are linked with nothing.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    nodes = written(_nodes(rows, size), "nodes")
    banded = nodes.where("node is not null").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = written(banded.join(shared, "band").distinct(), "members")
    contents = written(_contents(rows, members, size), "contents")
    hubs = members.select("node", F.explode(F.array("low", "high")).alias("hub")).where("node <> hub")
    pairs = hubs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = written(_links(pairs, contents, percent), "links")
    # nodes without links take part as their own component
    alone = members.select(F.col("node").alias("a"), F.col("node").alias("b")).distinct()
    labels = written(components(links.union(alone)), "labels")
    bridges = written(_bridges(members, labels, contents, percent), "bridges")
    merged = components(bridges).toDF("label", "final")
    labels = labels.join(merged, "label", "left").select("node", F.coalesce("final", "label").alias("label"))

    labelled = nodes.drop("bands").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("id").alias("least"))
    return labelled.join(smallest, "label", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.col("node").alias("content"),
        F.coalesce("least", "id").alias("component_id")).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their class; of wholly equal ids and texts, one row.

    Texts without words stay.
    """
    keys = row_keys(id_col, text_col)
    rows = docs.select(F.struct(F.col(id_col).alias("id"), *keys).alias("_row"), F.col(text_col).alias("_text"))
    kept = near_duplicates(rows, size, percent, "_row", "_text").where("kept").select("_row._key", "_row._check").distinct()
    return docs.select("*", *keys).join(kept, ["_key", "_check"], "left_semi").dropDuplicates(["_key", "_check"]).select(docs.columns)
