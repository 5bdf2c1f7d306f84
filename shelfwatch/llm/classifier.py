"""A linear text classifier on Naive Bayes support vectors.

A text is the set of its hashed n-grams. Each n-gram indicator is scaled by its
class log-count ratio, and a linear model with hinge loss is fitted to the scaled
indicators by dual coordinate descent. Margins become scores between 0 and 1
through a logistic curve, fitted to margins of rows that their model hasn't seen.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.words import PIECE_BYTES, pieces

#: Hashed n-grams fall into so many bins.
BINS = 1 << 20
#: The model is fitted to at most so many labelled rows, chosen by a hash of their ids.
SAMPLE_ROWS = 10_000

#: The row and the bin of each n-gram of a piece of a text column; n-grams may repeat.
Grams = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class Model(NamedTuple):
    """Weight of each bin, the margin of a text without n-grams, and the curve from margins to scores."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, rows: np.ndarray, bins: np.ndarray, n: int) -> np.ndarray:
        """Margins of n texts: each of a text's different n-grams counts once."""
        weighted = self.weights[bins] != 0
        seen = np.unique(rows[weighted].astype(np.int64) * BINS + bins[weighted])
        return self.bias + np.bincount(seen // BINS, self.weights[seen % BINS], minlength=n)

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def fit_linear(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12, least: int = 2) -> Model:
    """Fit the scaled indicators; n-grams of fewer than ``least`` rows have no weight."""
    weights = np.zeros(BINS, np.float32)
    positive = labels == 1
    n, n_positive = len(labels), int(positive.sum())
    if not 0 < n_positive < n:  # one class only: every text belongs to it
        return Model(weights, 1.0 if n_positive else -1.0)
    everything = np.concatenate(rows)
    mine = np.repeat(positive, [len(r) for r in rows])
    ones, zeros = (np.bincount(everything[m], minlength=BINS) for m in (mine, ~mine))
    ratio = np.log((ones + 1) / (n_positive + 2)) - np.log((zeros + 1) / (n - n_positive + 2))
    ratio[ones + zeros < least] = 0
    own = [r[ratio[r] != 0] for r in rows]
    scaled = [ratio[r] for r in own]
    norms = [float(x @ x) + 1 for x in scaled]
    # both classes weigh the same, however rare one is
    bounds = np.where(positive, cost * n / (2 * n_positive), cost * n / (2 * (n - n_positive))).tolist()
    sides = np.where(positive, 1.0, -1.0).tolist()
    dual, model, bias = [0.0] * n, np.zeros(BINS), 0.0
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(n).tolist():
            side = sides[i]
            gradient = side * (float(model[own[i]] @ scaled[i]) + bias) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), bounds[i])
            if new != dual[i]:
                step, dual[i] = (new - dual[i]) * side, new
                model[own[i]] += step * scaled[i]
                bias += step
    return Model((model * ratio).astype(np.float32), bias)


def fit(rows: list[np.ndarray], labels: np.ndarray, folds: int = 3, **options) -> Model:
    """Fit a model to sets of n-gram bins, and its curve to the margins of held-out folds."""
    model = fit_linear(rows, labels, **options)
    fold, margins = np.arange(len(labels)) % folds, np.zeros(len(labels))
    for k in range(folds if len(labels) >= 2 * folds else 0):
        part = fit_linear([r for r, f in zip(rows, fold) if f != k], labels[fold != k], **options)
        for i in np.flatnonzero(fold == k).tolist():
            margins[i] = part.margins(np.zeros(len(rows[i]), np.int64), rows[i], 1)[0]
    # logistic regression on one variable by Newton steps, lightly held to a slope of 1
    slope, offset = 1.0, 0.0
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        spread = p * (1 - p)
        gradient = np.array([((p - labels) * margins).sum() + (slope - 1), (p - labels).sum() + offset])
        curve = np.array([[(spread * margins**2).sum() + 1, (spread * margins).sum()], [(spread * margins).sum(), spread.sum() + 1]])
        slope, offset = np.array([slope, offset]) - np.linalg.solve(curve, gradient)
    return model._replace(slope=max(float(slope), 1e-3), offset=float(offset))


def gram_sets(text: str | Column, grams: Grams, piece_bytes: int = PIECE_BYTES) -> Column:
    """The different n-gram bins of each text."""

    @F.arrow_udf("array<int>")
    def sets(column: pa.Array) -> pa.Array:
        out = []
        for _, piece in pieces(column, piece_bytes):
            rows, bins = grams(piece)
            seen = np.unique(rows.astype(np.int64) * BINS + bins)
            offsets = np.searchsorted(seen, np.arange(len(piece) + 1) * BINS).astype(np.int32)
            out.append(pa.ListArray.from_arrays(offsets, (seen % BINS).astype(np.int32)))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return sets(text)


def train(docs: DataFrame, labels: DataFrame, grams: Grams, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "label", sample_rows: int = SAMPLE_ROWS, piece_bytes: int = PIECE_BYTES, **options) -> Model:
    """Fit a model to labelled texts.

    ``labels`` has an id and a label of 0 or 1. Rows without either are left out; an id with both labels
    gets the more frequent one, 1 on a tie. The sample's ids are small enough to send to every task, so
    no text is shuffled. ``grams`` gets about ``piece_bytes`` of text at once.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("_id")).agg((F.avg(label_col) >= 0.5).cast("int").alias("_label"))
    sample = known.orderBy(F.xxhash64(F.col("_id")), "_id").limit(sample_rows)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id")
    # rows arrive in no fixed order; sorting them makes the fit repeatable
    table = rows.select("_id", "_label", gram_sets("_text", grams, piece_bytes).alias("_grams")).toArrow().sort_by("_id")
    values = table["_grams"].combine_chunks()
    sets = np.split(values.flatten().to_numpy(), values.offsets.to_numpy()[1:-1] - values.offsets[0].as_py()) if len(values) else []
    return fit(sets, table["_label"].to_numpy(), **options) if sets else Model(np.zeros(BINS, np.float32), 0.0)


def score(docs: DataFrame, text: str | Column, model: Model, grams: Grams, piece_bytes: int = PIECE_BYTES) -> Column:
    """Score of each text, from 0 to 1; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        out = [shared.value.scores(shared.value.margins(*grams(p), len(p))) for _, p in pieces(column, piece_bytes)]
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return scores(text)
