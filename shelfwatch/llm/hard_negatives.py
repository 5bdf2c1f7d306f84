"""Hard negatives for anchors: rows of other labels that score nearly as high as a positive.

Candidates are dealt to blocks, and each block grows a cover tree. One more component
lifts its vectors to a common length, so that the highest inner products belong to the
nearest points and a node's covering radius bounds the scores of all points below it.
An anchor descends from the best node on, passes over nodes whose bounds lie outside its
score windows, and scores the points of leaves exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.vectors import all_finite, matrix
from shelfwatch.session import run_dir

#: Components of a tree's candidates, and of the anchors that visit it together (8,192 vectors of 64).
BLOCK_VALUES = 1 << 19
#: Nodes of so few points are leaves; so many covers are tried a level, and what lies outside them is a leaf too.
LEAF_ROWS, MOST_COVERS = 64, 48

_NODES = "centre array<long>, radius array<double>, children array<long>, first array<long>, start array<long>, stop array<long>"


class Tree(NamedTuple):
    """A block's points in leaf order, and its nodes; node 0 is the root and children lie side by side."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    length: float  # of every lifted vector
    centre: np.ndarray  # point of each node
    radius: np.ndarray  # farthest point below a node
    children: np.ndarray  # their number; 0 for a leaf
    first: np.ndarray  # child
    start: np.ndarray  # of a leaf's points
    stop: np.ndarray


def _apart(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - centre).sum(1))


def plant(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """The cover tree of a block; a node's covers reach half as far as the node."""
    squares = np.square(vectors, dtype=np.float64).sum(1)
    length = float(np.sqrt(squares.max(initial=0)))
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(length**2 - squares, 0))])
    nodes, order, waiting = [[0, 0.0, 0, 0, 0, 0]], [], [(0, np.arange(len(ids)), True)]
    while waiting:
        node, members, divide = waiting.pop()
        reach = _apart(lifted[members], lifted[members[0]])
        nodes[node][:2] = members[0], float(reach.max())
        covers, rest, alone = [], members, []
        while divide and len(members) > LEAF_ROWS and reach.max() > 0 and len(rest) and len(covers) + len(alone) < MOST_COVERS:
            near = _apart(lifted[rest], lifted[rest[0]]) <= reach.max() / 2
            (covers if near.sum() >= LEAF_ROWS // 8 else alone).append(rest[near])
            rest = rest[~near]
        if not covers:
            nodes[node][4:] = len(order), len(order) + len(members)
            order.extend(members.tolist())
            continue
        outside = np.concatenate([rest, *alone])
        parts = [(c, True) for c in covers] + ([(outside, False)] if len(outside) else [])
        nodes[node][2:4] = len(parts), len(nodes)
        for part, again in parts:
            waiting.append((len(nodes), part, again))
            nodes.append([0, 0.0, 0, 0, 0, 0])
    centre, radius, children, first, start, stop = (np.array(c) for c in zip(*nodes))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Tree(ids[order], labels[order], vectors[order], length, place[centre], radius, children, first, start, stop)


def bounds(tree: Tree, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each anchor can have with a point below each node."""
    reach = np.linalg.norm(anchors.astype(np.float64), axis=1)[:, None] * tree.length
    scores = anchors.astype(np.float64) @ tree.vectors[tree.centre].T.astype(np.float64)
    angle = np.arccos(np.clip(scores / np.maximum(reach, 1e-300), -1, 1))
    wide = 2 * np.arcsin(np.clip(tree.radius / max(2 * tree.length, 1e-300), 0, 1))
    slack = 1 + 1e-6 * reach  # more than all rounding errors
    return np.cos(np.minimum(angle + wide, np.pi)) * reach - slack, np.cos(np.maximum(angle - wide, 0)) * reach + slack


def best_in_windows(tree: Tree, anchor: np.ndarray, least: np.ndarray, most: np.ndarray, windows: list[tuple[int, int]],
                    allowed: Callable[[slice], np.ndarray], count: int) -> list[list[tuple[int, int]]]:
    """For each window of scores (low, high) the ``count`` best points as (-score, id), ties by smaller id.

    ``least`` and ``most`` are the anchor's bounds of all nodes; ``allowed`` says which points of a slice take part.
    """
    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    top = max(high for _, high in windows)
    heap = [(-most[0], 0)]
    while heap:
        bound, node = heappop(heap)
        floor = min(low if len(own) < count else max(low, -own[-1][0]) for (low, _), own in zip(windows, best))
        if -bound < floor:
            break  # all other nodes are worse still
        if least[node] > top:
            continue
        if tree.children[node]:
            for child in range(tree.first[node], tree.first[node] + tree.children[node]):
                heappush(heap, (-most[child], child))
            continue
        points = slice(tree.start[node], tree.stop[node])
        scores = tree.vectors[points] @ anchor
        fit = np.flatnonzero((scores >= floor) & (scores <= top) & allowed(points))
        ids, scores = tree.ids[points][fit], scores[fit].astype(np.int64)
        order = np.lexsort((ids, -scores))
        ids, falling = ids[order], -scores[order]
        for own, (low, high) in zip(best, windows):
            at = np.searchsorted(falling, -high)
            own += [(s, i) for s, i in zip(falling[at : at + count].tolist(), ids[at : at + count].tolist()) if -s >= low]
            own.sort()
            del own[count:]
    return best


def _visit(trees: DataFrame, anchors: DataFrame, blocks: int, tiles: int, count: int, same_label: bool) -> DataFrame:
    """(``anchor``, ``window``, ``id``, ``score``) of each anchor's best points in each tree."""

    def search(keys: tuple, tree: pa.Table, visitors: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, int]] = []
        if tree.num_rows and visitors.num_rows:
            row = {name: tree[name].combine_chunks().flatten().to_numpy() for name in tree.column_names if pa.types.is_list(tree.schema.field(name).type)}
            row["vectors"] = row["vectors"].reshape(len(row["ids"]), -1 if len(row["vectors"]) else 0)
            own = Tree(length=tree["length"][0].as_py(), **row)
            vectors = matrix(visitors["vector"], np.int64)
            least, most = bounds(own, vectors)
            if own.length * np.linalg.norm(vectors.astype(np.float64), axis=1).max() < 2**53:  # then exact as floats, which are faster
                own, vectors = own._replace(vectors=own.vectors.astype(np.float64)), vectors.astype(np.float64)
            columns = (visitors[name].to_pylist() for name in ("id", "label", "windows"))
            for at, (anchor, label, windows) in enumerate(zip(*columns)):
                spans = [(w["low"], w["high"]) for w in windows]
                allowed = (lambda p: (own.labels[p] == label) & (own.ids[p] != anchor)) if same_label else (lambda p: own.labels[p] != label)
                found = best_in_windows(own, vectors[at], least[at], most[at], spans, allowed, count)
                out += [(anchor, w["of"], i, -s) for w, part in zip(windows, found) for s, i in part]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else ((), (), (), ()))], ["anchor", "of", "id", "score"])

    keys = ["size", "block", "tile"]
    left = trees.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    right = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "anchor long, of long, id long, score long")
    order = Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor's best rows of its own label, the best rows of others with ``percent`` to 100 % of their score.

    A score is the inner product with the anchor of components times ``scale``, rounded down to whole numbers; it has
    to fit into 64 bits. Higher scores come first, and of equal ones the smaller id. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id or label, a null vector or a null or non-finite component take no part. Of wholly equal rows
    one does, and rows that share the anchor's id are never its positives; of several anchors with one id, the smallest
    row asks. Vectors are compared with equally long ones.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "hard-negatives")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & all_finite(vector_col)
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    points = written(rows.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.size(vector_col).alias("size"),
        whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).distinct(), "points")
    values = F.col("size") + 1
    blocks, tiles = (max(1, -(-(n or 0) // BLOCK_VALUES)) for n in points.agg(F.sum(values), F.sum(F.when(F.col("asks"), values))).first())

    def grow(block: pa.Table) -> pa.Table:
        tree = plant(block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"], np.int64))
        lists = {name: [np.ravel(value)] for name, value in tree._asdict().items() if name != "length"}
        return pa.table({"size": block["size"][:1], "block": block["block"][:1], **lists, "length": [tree.length]})

    part = F.pmod(F.hash("id", "vector"), F.lit(blocks))
    trees = written(points.drop("asks").withColumn("block", part).groupBy("size", "block").applyInArrow(
        grow, f"size int, block int, ids array<long>, labels array<long>, vectors array<long>, {_NODES}, length double"), "trees")
    anchors = points.where("asks").groupBy("id").agg(F.min(F.struct("size", "label", "vector")).alias("row")).select(
        "id", "row.*", F.pmod(F.hash("id"), F.lit(tiles)).alias("tile"))

    def window(low: Column, high: Column, of: Column) -> Column:
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"), of.cast("long").alias("of"))

    every = F.array(window(F.lit(-(2**63)), F.lit(2**63 - 1), F.lit(0)))
    best = written(_visit(trees, anchors.withColumn("windows", every), blocks, tiles, positives, True), "positives")
    # a positive below zero has no window, for its share lies above it
    spans = best.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(window(F.expr(f"(score * {percent} + 99) div 100"), F.col("score"), F.col("id"))).alias("windows"))
    found = _visit(trees, anchors.join(spans, "id"), blocks, tiles, negatives, False)
    scores = best.select("anchor", F.col("id").alias("of"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor", "of"]).select(
        F.col("anchor").alias("anchor_id"), F.col("of").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
