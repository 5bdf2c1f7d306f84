"""Near-duplicate vectors and hard negatives against brute force, on small rows made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import cap_filters, hard_negatives

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, node string, score int"


def made_up_rows(seed: int, dimensions: int) -> list[tuple]:
    """Groups of near copies under two labels, scattered vectors, copies, and vectors that can't be compared."""
    rng = np.random.default_rng(seed)
    rows = []
    for group in range(6):
        centre = rng.standard_normal(dimensions)
        for _ in range(12):
            near = centre + rng.standard_normal(dimensions) * 0.1 * rng.random() * np.linalg.norm(centre) / np.sqrt(dimensions) * 2
            rows.append((near * rng.choice([0.5, 1, 3]), int(rng.integers(2))))
    rows += [(rng.standard_normal(dimensions), int(rng.integers(3))) for _ in range(80)]
    rows += [rows[3], rows[3], rows[50], (-rows[3][0], rows[3][1]), (rows[7][0] * 1e15, rows[7][1])]
    found = [(i * 3 + 1, [float(x) for x in np.float32(v)], label, "x", 1) for i, (v, label) in enumerate(rows)]
    odd = [None, [], [0.0] * dimensions, [None] + [1.0] * (dimensions - 1), [NAN] + [1.0] * (dimensions - 1), [INF] * dimensions, [1.0] * (dimensions + 1)]
    return found + [(9000 + i, v, 1, "x", 1) for i, v in enumerate(odd)] + [(9100, found[0][1], None, "x", 1)]


def comparable(row: tuple) -> bool:
    return row[2] is not None and row[1] is not None and all(x is not None and np.isfinite(x) for x in row[1])


@pytest.mark.parametrize("dimensions", [1, 2, 7, 64])
def test_near_duplicate_vectors_equal_brute_force(spark, dimensions):
    rows = made_up_rows(dimensions, dimensions)
    links: dict[int, set[int]] = {r[0]: set() for r in rows}
    usable = [r for r in rows if comparable(r) and any(r[1])]
    for a in usable:
        for b in usable:
            if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1]), np.array(b[1])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    links[a[0]].add(b[0])
    least = {}
    for start in sorted(links):
        waiting = [start]
        while waiting:
            if (i := waiting.pop()) not in least:
                least[i] = start
                waiting += links[i]
    found = cap_filters.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {tuple(r) for r in found} == {(i, len(links[i]), least[i], least[i] == i) for i in links}
    assert len(found) == len(rows)


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(cap_filters, "TILE_ROWS", 16)
    rng = np.random.default_rng(8)
    centre = rng.standard_normal(32)
    rows = [(i, [float(x) for x in centre + rng.standard_normal(32) * 0.02], 1, "x", 1) for i in range(150)]
    found = cap_filters.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(149, 0)}


def test_cap_height_is_the_share_of_random_directions():
    rng = np.random.default_rng(4)
    for dimensions in (3, 16, 64):
        points = rng.standard_normal((200_000, dimensions))
        cosines = points[:, 0] / np.linalg.norm(points, axis=1)
        assert abs((cosines >= cap_filters.cap_height(dimensions, 0.01)).mean() - 0.01) < 0.001


def expected_negatives(rows: list[tuple], every: int) -> set[tuple]:
    whole = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label, *_ in filter(comparable, rows)]
    out = set()
    for anchor, vector, label in whole:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in whole if len(v) == len(vector))
        for s, positive, _ in [r for r in scored if r[2] == label and r[1] != anchor][:5]:
            fit = [r for r in scored if r[2] != label and -80 * s <= -100 * r[0] <= -100 * s][:5]
            out |= {(anchor, positive, rank + 1, i, -s, -score) for rank, (score, i, _) in enumerate(fit)}
    return out


@pytest.mark.parametrize("dimensions, block", [(1, 1 << 19), (3, 100), (64, 2000), (64, 1 << 19)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, dimensions, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    rows = [r for r in made_up_rows(dimensions + 9, dimensions) if r[1] is None or not any(abs(x or 0) > 1e9 and np.isfinite(x) for x in r[1])]
    df = spark.createDataFrame(rows + rows[:4], SCHEMA).repartition(3)  # wholly equal rows count once
    found = [tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_negatives(rows, 5)


def test_bounds_hold_for_all_points_below_a_node():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((9, 12)) * 400
    vectors = (centres[rng.integers(0, 9, 900)] + rng.standard_normal((900, 12)) * 20).astype(np.int64)
    tree = hard_negatives.plant(np.arange(900), np.zeros(900, np.int64), vectors)
    anchors = vectors[::50]
    least, most = hard_negatives.bounds(tree, anchors)
    assert tree.children.max() > 1

    def points(node: int) -> list[int]:
        if not tree.children[node]:
            return list(range(tree.start[node], tree.stop[node]))
        return [p for c in range(tree.first[node], tree.first[node] + tree.children[node]) for p in points(c)]

    assert sorted(points(0)) == list(range(900))
    for node in range(len(tree.centre)):
        scores = anchors @ tree.vectors[points(node)].T
        assert (least[:, node] <= scores.min(1)).all() and (scores.max(1) <= most[:, node]).all()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cap_filters.near_duplicate_vectors(empty).count() == 0
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 5 == 0).count() == 0
