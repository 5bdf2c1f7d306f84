"""Stretches of a text that repeat a few words over and over.

A run of period q has its words equal to those q before, for at least ``REPEATS``
rounds. Periods are searched in classes from 2**j to 2**(j+1) - 1. Every run of a
class holds a gram of 3 * 2**j words that recurs one period later, and no nearer, so
a class's grams are indexed and each is paired with the one before it in the same
text. The first pair of a run is extended as far as the words agree; a table of how
far each lag is covered passes over the other pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.llm.words import SPACED, mix, pieces, row_of, without_words, words

#: A run has at least so many words, and its period fits into it so many times.
LEAST_WORDS, REPEATS = 6, 4
_STEP = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start:int,length:int,period:int>>"
_RUN = pa.struct({"start": pa.int32(), "length": pa.int32(), "period": pa.int32()})


def _agreement(units: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on whose unit differs from the one ``lag`` before."""
    step = 64
    while at < len(units):
        part = units[at : at + step]
        same = part == units[at - lag : at - lag + len(part)]
        if not same.all():
            return at + int(same.argmin())
        at, step = at + len(part), step * 2
    return at


def find_runs(units: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run in rows of hashed units that lie one after another.

    ``lengths`` has the number of units of each row; equal units of different rows must differ.
    """
    found, places, size = [], np.arange(len(units)), 1
    grams = units[:-2] * _STEP * _STEP + units[1:-1] * _STEP + units[2:] if len(units) > 2 else units[:0]
    grams = mix(np.append(grams, np.arange(min(2, len(units)), dtype=np.uint64)))
    while True:
        long = lengths >= max(LEAST_WORDS, REPEATS * size)
        stay = np.repeat(long, lengths)
        grams, places, lengths = grams[stay], places[stay], lengths[long]
        if not len(grams):
            return found
        order = np.argsort(grams, kind="stable")
        lags = np.diff(order)
        close = (grams[order[1:]] == grams[order[:-1]]) & (lags >= size) & (lags < 2 * size)
        seeds = order[1:][close]
        by_place = np.argsort(seeds)
        covered: dict[int, int] = {}
        for place, lag in zip(places[seeds[by_place]].tolist(), lags[close][by_place].tolist()):
            if place < covered.get(lag, 0):
                continue
            stop = covered[lag] = _agreement(units, place, lag)
            length = stop - place + lag
            if length >= max(LEAST_WORDS, REPEATS * lag):
                found.append((place - lag, length, lag))
        span = 3 * size
        grams = mix(np.append(grams[:-span] * _STEP + grams[span:], grams[len(grams) - span :] ^ _STEP))
        size *= 2


def _runs(column: pa.Array) -> pa.Array:
    out = []
    for _, piece in pieces(column):
        found = words(piece, SPACED)
        rows = row_of(found.first).astype(np.uint64)
        runs = sorted(find_runs(mix(found.hashes + rows * _STEP), np.diff(found.first)), key=lambda run: (run[0], run[2]))
        starts, lengths, periods = np.array(runs, np.int64).reshape(-1, 3).T
        row = np.searchsorted(found.first, starts, "right") - 1
        values = [pa.array(v.astype(np.int32)) for v in (starts - found.first[row], lengths, periods)]
        bounds = np.searchsorted(row, np.arange(len(piece) + 1)).astype(np.int32)
        out.append(pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(values, fields=list(_RUN))))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(_RUN))


def periodic_runs(text: str | Column) -> Column:
    """The runs of a text, by start and then period; words are counted from 0.

    A run is a longest stretch of words with one smallest period, which fits into it at least four times, and
    has at least six words. Runs may overlap. Null and empty texts have none. Declared non-deterministic, so
    that reading the result twice doesn't search twice.
    """
    return F.arrow_udf(_runs, RUNS).asNondeterministic()(text)


def _collapse(column: pa.Array, runs: pa.Array) -> pa.Array:
    values = runs.flatten()
    start, length, period = (values.field(name).to_numpy() for name in ("start", "length", "period"))
    spans = pa.StructArray.from_arrays([pa.array(start + period), pa.array(start + length)], ["start", "stop"])
    bounds = np.append(0, np.cumsum(runs.value_lengths().fill_null(0).to_numpy())).astype(np.int32)
    return without_words(column, pa.ListArray.from_arrays(bounds, spans), SPACED)


def collapsed(text: str | Column, runs: str | Column) -> Column:
    """The text with only the first round of each of its runs; null texts become empty."""
    return F.arrow_udf(_collapse, "string").asNondeterministic()(text, runs)
