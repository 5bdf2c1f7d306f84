"""Remove byte strings that occur more than once in the corpus.

Texts are cut into stretches of neighbouring windows with one seed, and those
with a repeated seed meet in the seed's bucket. Equal stretches are repeats as a
whole. The different ones form a text whose suffixes are sorted in two stages:
suffixes smaller than their successor are sorted directly, the others follow from
one scan over the buckets of first bytes. Adjacent suffixes with a common prefix
of a whole window then give the windows that recur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.seeds import join_spans, noted, repeated_seeds, row_keys, seed_places, seed_rows, stretches
from shelfwatch.llm.words import mix, pieces, powers, rows_bytes

WINDOW = 400
GRAM = 100
#: Stretches of several seeds are sorted together until they have so many bytes.
BLOCK_BYTES = 1 << 17


def byte_grams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` bytes that begin at each place."""
    if len(data) < gram:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[gram:] - total[:-gram]) * down[: len(data) - gram + 1])


def suffix_order(text: bytes, depth: int) -> list[int]:
    """Places of a text in the order of the strings that begin there, exact to ``depth`` bytes."""
    data = np.frombuffer(text, np.uint8).astype(np.int16)
    n = len(data)
    # a suffix is smaller than its successor if the next different byte is larger; the end counts as smallest
    step = np.sign(np.diff(data, append=-1))
    place = np.where(step != 0, np.arange(n), n)
    following = np.minimum.accumulate(place[::-1])[::-1]
    smaller = step[following] > 0
    direct = sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i : i + depth])
    counts = np.bincount(data, minlength=256)
    heads = (np.cumsum(counts) - counts).tolist()
    order = [-1] * n
    ends = np.cumsum(counts)
    rank = ends[data[direct]] if direct else np.zeros(0, np.int64)
    # within a bucket, suffixes smaller than their successor come last
    own = np.bincount(data[direct], minlength=256) if direct else np.zeros(256, np.int64)
    offset = np.arange(len(direct)) - np.repeat(np.cumsum(own) - own, own)
    for at, i in zip((rank - np.repeat(own, own) + offset).tolist(), direct):
        order[at] = i
    larger = (~smaller).tolist()
    order_head = text[n - 1]  # the last suffix is larger than the empty one
    order[heads[order_head]] = n - 1
    heads[order_head] += 1
    for i in order:
        if i > 0 and larger[i - 1]:
            byte = text[i - 1]
            order[heads[byte]] = i - 1
            heads[byte] += 1
    return order


def recurring(strings: list[bytes], window: int) -> list[list[int]]:
    """For each string, its windows' starts whose bytes also begin elsewhere in these strings."""
    text = b"\xff".join(strings) + b"\xff"  # a byte that UTF-8 doesn't have
    bounds = np.cumsum([0] + [len(s) + 1 for s in strings])
    order = np.array(suffix_order(text, window))
    string = np.searchsorted(bounds, order, "right") - 1
    order = order[order + window < bounds[string + 1]].tolist()
    found = set()
    for a, b in zip(order, order[1:]):
        if text[a : a + window] == text[b : b + window]:
            found.update((a, b))
    starts = np.array(sorted(found), np.int64)
    cuts = np.searchsorted(starts, bounds)
    return [(starts[a:b] - at).tolist() for a, b, at in zip(cuts, cuts[1:], bounds)]


def repeated_bytes(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                   name: str = "repeated") -> DataFrame:
    """Add the spans of UTF-8 bytes covered by a ``window``-byte string that also begins anywhere else.

    Equal rows repeat each other. Null texts are empty. Spans may overlap; a text without repeats has null.
    """
    gram = min(GRAM, window)

    def cut(piece: pa.Array):
        data, bounds = rows_bytes(piece)
        grams = byte_grams(data, gram)
        return data, bounds, grams, stretches(grams, bounds, gram, window)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, piece in pieces(batch.column(0)):
                _, _, grams, found = cut(piece)
                yield pa.record_batch({"seed": seed_rows(grams, found, gram, window)})

    bits = docs.sparkSession.sparkContext.broadcast(repeated_seeds(docs.select(text_col).mapInArrow(seeds, "seed long")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, piece in pieces(batch.column(0)):
                data, bounds, grams, found = cut(piece)
                known = noted(bits.value, found[0])
                seed, starts, counts = found = tuple(x[known] for x in found)
                loops = seed_places(grams, found, gram, window) > 1
                row = np.searchsorted(bounds, starts, "right") - 1
                whole = data.tobytes()
                texts = [whole[a:b] for a, b in zip(starts.tolist(), (starts + counts + window - 1).tolist())]
                rows = pa.array(row + at)
                yield pa.record_batch([
                    pa.array(seed.view(np.int64)), batch.column(1).take(rows), batch.column(2).take(rows),
                    pa.array((starts - bounds[row]).astype(np.int32)), pa.array(loops), pa.array(texts, pa.binary())],
                    names=["seed", "_key", "_check", "start", "loops", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks: list[tuple[int, int, int, int]] = []
        block: list[tuple[bytes, tuple[int, int, int] | None]] = []  # a place where the string's windows are still open
        group: list[tuple[bytes, tuple[int, int, int] | None]] = []
        current, looping = None, False

        def sort_block() -> None:
            for (_, place), starts in zip(block, recurring([s for s, _ in block], window)):
                stop = -1
                for start in starts if place else ():
                    if start > stop:
                        marks.append((*place[:2], place[2] + start, place[2] + start + window))
                    else:
                        marks[-1] = (*marks[-1][:3], place[2] + start + window)
                    stop = start + window
            block.clear()

        def close_group() -> None:
            if len(group) > 1 or looping and group and group[0][1]:
                block.extend(group)
            group.clear()
            if sum(len(s) for s, _ in block) > BLOCK_BYTES:
                sort_block()

        def flush() -> pa.RecordBatch:
            columns = list(zip(*marks)) or [(), (), (), ()]
            marks.clear()
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["_key", "_check", "start", "stop"])

        for batch in batches:
            for seed, key, check, start, loops, string in zip(*(c.to_pylist() for c in batch.columns)):
                if seed != current:
                    close_group()
                    current, looping = seed, False
                looping |= loops
                if group and group[-1][0] == string:  # rows come sorted: the same stretch again
                    if place := group[-1][1]:
                        marks.append((*place, place[2] + len(string)))
                        group[-1] = (string, None)
                    marks.append((key, check, start, start + len(string)))
                else:
                    group.append((string, (key, check, start)))
            yield flush()
        close_group()
        if block:
            sort_block()
        yield flush()

    packed = docs.select(text_col, *row_keys(id_col, text_col)).mapInArrow(
        pack, "seed long, _key long, _check int, start int, loops boolean, bytes binary")
    marks = packed.repartition("seed").sortWithinPartitions("seed", "bytes").mapInArrow(
        compare, "_key long, _check int, start int, stop int")
    return join_spans(docs, marks.distinct(), id_col, text_col, name)


def kept_bytes(text: str | Column, spans: str | Column) -> Column:
    """A struct of the ``bytes`` left outside the spans, ``n_removed`` and ``n_spans`` (maximal removed runs)."""

    @F.arrow_udf("struct<bytes:binary,n_removed:long,n_spans:long>")
    def kept(column: pa.Array, spans: pa.Array) -> pa.Array:
        out: tuple[list, list, list] = ([], [], [])
        for data, own in zip(column.cast(pa.binary()).to_pylist(), spans.to_pylist()):
            data, parts, at, removed, runs = data or b"", [], 0, 0, 0
            stop = -1
            for span in sorted(own or (), key=lambda s: s["start"]):
                if span["start"] > stop:
                    parts.append(data[at : span["start"]])
                    runs += 1
                    stop = span["start"]
                if span["stop"] > stop:
                    removed += span["stop"] - stop
                    at = stop = span["stop"]
            for values, value in zip(out, (b"".join([*parts, data[at:]]), removed, runs)):
                values.append(value)
        return pa.StructArray.from_arrays(
            [pa.array(out[0], pa.binary()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int64())],
            ["bytes", "n_removed", "n_spans"])

    return kept(text, spans)
