"""Stretches of windows that may recur, found by their seeds.

A window's seed is its smallest hashed gram. Equal windows have equal seeds, and
most neighbouring windows share theirs, so a text falls into few stretches. Only
stretches whose seed occurs more than once in the corpus can hold a repeated
window, and only they need to be compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that note repeated seeds, the same number for every corpus (16 MB). Seeds that share a bit are compared for nothing.
BITS = 1 << 27
_BITMAP = 32768


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if size < width else values


def stretches(grams: np.ndarray, first: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed, start and number of windows of each stretch of neighbouring windows with one seed.

    ``grams[i]`` is the hash of the gram that begins at unit i; ``first`` says where each row's units begin.
    """
    width = window - gram + 1
    if len(grams) < width:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none
    seeds = sliding_minimum(grams, width)
    valid = np.zeros(len(seeds) + 1, np.int32)
    long = np.diff(first) >= window
    np.add.at(valid, first[:-1][long], 1)
    np.subtract.at(valid, np.minimum(first[1:][long] - window + 1, len(seeds)), 1)
    valid = np.cumsum(valid[:-1]) > 0
    fresh = valid.copy()
    fresh[1:] &= (seeds[1:] != seeds[:-1]) | ~valid[:-1]
    begins = first[(first > 0) & (first < len(seeds))]
    fresh[begins] = valid[begins]
    starts = np.flatnonzero(fresh)
    counts = np.add.reduceat(valid, starts, dtype=np.int64) if len(starts) else starts
    return seeds[starts], starts, counts


def seed_places(grams: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray], gram: int, window: int) -> np.ndarray:
    """How often each stretch has its seed; more than once where a text loops, so that windows may recur inside."""
    seeds, starts, counts = found
    lengths = counts + window - gram
    ends = np.cumsum(lengths)
    if not len(ends):
        return ends
    at = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
    return np.add.reduceat(grams[at] == np.repeat(seeds, lengths), ends - lengths, dtype=np.int64)


def seed_rows(grams: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray], gram: int, window: int) -> np.ndarray:
    """The seeds to count: one for each stretch, two if windows may recur inside it."""
    return np.repeat(found[0], np.minimum(seed_places(grams, found, gram, window), 2)).view(np.int64)


def bits_of(values: DataFrame, column: str) -> np.ndarray:
    """Bits of all values of a 64-bit column."""
    bits = values.select(F.pmod(column, F.lit(BITS)).alias("bit"))
    parts = bits.groupBy(F.floor(F.col("bit") / _BITMAP).alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit") % _BITMAP).alias("bits")).toArrow()
    found = np.zeros((BITS // _BITMAP, _BITMAP // 8), np.uint8)
    for part, own in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        found[part] = np.frombuffer(own, np.uint8)
    return found.ravel()


def repeated_seeds(seeds: DataFrame) -> np.ndarray:
    """Bits of all values that occur more than once in the column ``seed``."""
    return bits_of(seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1"), "seed")


def noted(bits: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Whether each seed may be a repeated one."""
    at = seeds.astype(np.int64) % BITS
    return bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1


def row_keys(id_col: str, text_col: str) -> list[Column]:
    """Two columns that tell rows apart by id and text; only wholly equal rows share them."""
    text = F.coalesce(text_col, F.lit(""))
    return [F.xxhash64(id_col, text).alias("_key"), F.hash(text).alias("_check")]


def join_spans(docs: DataFrame, marks: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """Add each row's marked spans (``_key``, ``_check``, ``start``, ``stop``) as an array column ``name``."""
    spans = marks.groupBy("_key", "_check").agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))
    keyed = docs.drop(name).select("*", *row_keys(id_col, text_col))
    return keyed.join(spans, ["_key", "_check"], "left").withColumn(name, F.col("_spans")).drop("_key", "_check", "_spans")
