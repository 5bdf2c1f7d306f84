"""Words of whole Arrow text columns as NumPy arrays: byte spans and 64-bit hashes.

The kernel reads an Arrow string column's buffers in place. All word classes it
serves are decided byte by byte in UTF-8, because their separators are ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
#: Where each distinct word of a piece costs much, pieces are larger.
LARGE_PIECE_BYTES = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def _fold(separators: bytes, lower: bool) -> np.ndarray:
    """Byte table: 0 for separators, else the byte, with A-Z lower-cased on request."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words between spaces and the control characters from tab to carriage return.
SPACED = _fold(b"\x20\x09\x0a\x0b\x0c\x0d", lower=False)
SPACED_LOWER = _fold(b"\x20\x09\x0a\x0b\x0c\x0d", lower=True)
#: Words of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased.
ALNUM_LOWER = _fold(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


class Words(NamedTuple):
    """Words of a piece of a column: byte spans in ``data``, hashes, and where each row's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # of each row, and the total at the end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _BASE
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random odd value for each byte; NUL has one too, separators are masked out."""
    return np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, PIECE_BYTES + 1024)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def rows_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column without nulls, and each row's offset in them."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a text column of about ``size`` bytes, nulls as empty texts.

    A row longer than ``size`` is a slice of its own. Yields each slice's first row.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("") if column.null_count else column
    _, bounds = rows_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, column.slice(row, end - row)
        row = end


def words(column: pa.Array, fold: np.ndarray) -> Words:
    """Spans and hashes of all words of a text column; no word crosses two rows."""
    data, bounds = rows_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64))
    folded = fold[data]
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.not_equal(folded, 0, out=inside[1:-1])
    begins, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(data, starts, ends, np.zeros(0, np.uint64), first)
    up, down = powers(len(data))
    values = _letters()[folded]
    values *= up
    values *= inside[1:-1]
    hashes = np.add.reduceat(values, starts) * down[starts]
    return Words(data, starts, ends, mix(hashes), first)


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of each word, from where each row's words begin."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


SPANS = "array<struct<start:int,stop:int>>"


def spans_of(marked: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Maximal runs of marked words in each row, as (start, stop) counted from the row's first word."""
    rows = len(first) - 1
    if not marked.any():
        return pa.array([[]] * rows, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})))
    cuts = np.zeros(len(marked) + 1, bool)
    cuts[first] = True
    padded = np.concatenate([[False], marked, [False]])
    starts = np.flatnonzero(marked & (~padded[:-2] | cuts[:-1]))
    stops = np.flatnonzero(marked & (~padded[2:] | cuts[1:])) + 1
    row = np.searchsorted(first, starts, "right") - 1
    base = first[row]
    runs = pa.StructArray.from_arrays(
        [pa.array((starts - base).astype(np.int32)), pa.array((stops - base).astype(np.int32))], ["start", "stop"])
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32), runs)


def marked_words(spans: pa.ListArray, first: np.ndarray) -> np.ndarray:
    """The inverse of ``spans_of``: a flag for each word; null rows have no marks."""
    steps = np.zeros(first[-1] + 1, np.int32)
    base = first[:-1][np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())]
    runs = spans.flatten()
    np.add.at(steps, base + runs.field("start").to_numpy(), 1)
    np.add.at(steps, base + runs.field("stop").to_numpy(), -1)
    return np.cumsum(steps[:-1]) > 0


def without_words(column: pa.Array, spans: pa.ListArray, fold: np.ndarray) -> pa.Array:
    """Texts without the words in ``spans`` and what stands between and after those words."""
    out = []
    for row, piece in pieces(column):
        w = words(piece, fold)
        own = spans.slice(row, len(piece))
        data, bounds = w.data, rows_bytes(piece)[1]
        keep = np.zeros(len(data) + 1, np.int32)
        counts = own.value_lengths().fill_null(0).to_numpy()
        which = np.repeat(np.arange(len(piece)), counts)
        runs = own.flatten()
        stop = w.first[which] + runs.field("stop").to_numpy()
        begins = w.starts[w.first[which] + runs.field("start").to_numpy()]
        last = stop >= w.first[which + 1]  # of its text: what follows goes too
        ends = np.where(last, bounds[which + 1], w.starts[np.minimum(stop, len(w.starts) - 1)] if len(stop) else 0)
        np.add.at(keep, begins, 1)
        np.add.at(keep, ends, -1)
        left = np.cumsum(keep[:-1]) == 0
        offsets = np.concatenate([[0], np.cumsum(left)])[bounds]
        out.append(pa.Array.from_buffers(pa.large_string(), len(piece), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[left])]).cast(pa.string()))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())
