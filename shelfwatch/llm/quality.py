"""N-grams that tell well-formed prose from junk: word shapes, repetition and punctuation.

A word's shape keeps its punctuation and writes letters and digits as classes,
each run once: ``Hello,`` and ``World,`` are both ``Aa,``. A word equal to the one
before it has a shape of its own, so loops of any word look alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import classifier
from shelfwatch.llm.classifier import BINS
from shelfwatch.llm.words import SPACED, mix, powers, row_of, words

_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = 48, 65, 97, 97
_VALUE = mix(np.arange(256, dtype=np.uint64) + np.uint64(1)) | np.uint64(1)
LONGEST = 3


def shape_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and bins of all runs of one to three word shapes."""
    found = words(column, SPACED)
    if not len(found.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    shape = _SHAPE[found.data]
    fresh = np.append(True, shape[1:] != shape[:-1])
    fresh[found.starts] = True
    inside = np.zeros(len(shape) + 1, np.int8)
    inside[found.starts] += 1
    np.subtract.at(inside, found.ends, 1)
    fresh &= np.cumsum(inside[:-1], dtype=np.int8) > 0
    starts = (np.cumsum(fresh) - 1)[found.starts]
    up, down = powers(int(fresh.sum()))
    shapes = np.add.reduceat(_VALUE[shape[fresh].astype(np.int64)] * up, starts) * down[starts]
    row = row_of(found.first)
    again = np.append(False, (found.hashes[1:] == found.hashes[:-1]) & (row[1:] == row[:-1]))
    shapes = mix(shapes + again * np.uint64(0x5DEECE66D))
    rows, bins, run = [row], [shapes % np.uint64(BINS)], shapes
    for size in range(2, LONGEST + 1):
        run = mix(run[:-1] * np.uint64(3) + shapes[size - 1 :])
        whole = row[size - 1 :] == row[: len(run)]
        rows.append(row[: len(run)][whole])
        bins.append((run % np.uint64(BINS))[whole])
    return np.concatenate(rows), np.concatenate(bins).astype(np.int64)


def train(docs: DataFrame, labels: DataFrame) -> classifier.Model:
    """Fit word shapes to the ``quality`` labels (0 or 1) of documents."""
    return classifier.train(docs, labels.select("doc_id", F.col("quality").alias("label")), shape_grams)
