"""Remove word sequences that also occur earlier in the corpus.

Neighbouring windows that share a minimiser (the smallest hash of their
``GRAM``-word grams) travel as one packed string to the minimiser's bucket. There
all windows are sorted by their words, so that equal ones lie side by side and the
earliest of them can be told from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.seeds import join_spans, noted, repeated_seeds, row_keys, seed_rows, stretches
from shelfwatch.llm.words import SPACED, Words, mix, pieces, without_words, words

WINDOW = 20
GRAM = 8


def _grams(column: pa.Array, gram: int) -> tuple[Words, np.ndarray]:
    """Words of a piece, and the hash of the gram that begins at each."""
    found = words(column, SPACED)
    grams = found.hashes
    for k in range(1, gram):
        grams = grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + found.hashes[k:]
    return found, mix(grams)


def window_numbers(words: np.ndarray, window: int) -> np.ndarray:
    """A number for the ``window`` words from each place on, equal only where all the words are.

    Runs of twice the length are numbered by sorting pairs of the numbers of their halves.
    """
    numbers, size = words.astype(np.int64), 1
    while size < window and len(numbers):
        step = min(size, window - size)  # the last two parts may overlap
        pairs = numbers[:-step] * (numbers.max() + 1) + numbers[step:]
        numbers, size = np.unique(pairs, return_inverse=True)[1], size + step
    return numbers


def _later_windows(rows: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and start of each window in ``rows``, and whether an equal one starts earlier.

    Rows have ``id``, ``start`` and ``words``, and rows with one id lie together.
    """
    split = pc.ascii_split_whitespace(rows["words"].view(pa.string()))
    first = split.offsets.to_numpy().astype(np.int64)
    counts = np.diff(first) - window + 1
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    words = split.values.dictionary_encode().indices.to_numpy()
    numbers = window_numbers(words, window)[first[row] + at]
    ids = rows["id"].dictionary_encode("encode").indices.to_numpy()
    start = rows["start"].to_numpy()[row] + at
    places = (np.cumsum(np.diff(ids, prepend=ids[:1]) != 0)[row] << 32) + start
    order = np.argsort(numbers)
    begins = np.flatnonzero(np.diff(numbers[order], prepend=-1))
    earliest = np.empty_like(places)
    earliest[order] = np.repeat(np.minimum.reduceat(places[order], begins), np.diff(begins, append=len(order)))
    return row, start, places > earliest


def repeated_words(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                   name: str = "repeated") -> DataFrame:
    """Add the spans of words covered by a window that starts earlier as well.

    Earlier means in a smaller id, or further ahead under the same id; a null id comes before all others.
    Wholly equal rows have equal places, so neither is earlier. Null texts have no words. Spans may overlap;
    a text without repeated windows has null.
    """
    gram = min(GRAM, window)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, piece in pieces(batch.column(0)):
                found, grams = _grams(piece, gram)
                yield pa.record_batch({"seed": seed_rows(grams, stretches(grams, found.first, gram, window), gram, window)})

    bits = docs.sparkSession.sparkContext.broadcast(repeated_seeds(docs.select(text_col).mapInArrow(seeds, "seed long")))
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, piece in pieces(batch.column(1)):
                found, grams = _grams(piece, gram)
                seed, starts, counts = stretches(grams, found.first, gram, window)
                known = noted(bits.value, seed)
                seed, starts, counts = seed[known], starts[known], counts[known]
                data = found.data.tobytes()
                ends = found.ends[starts + counts + window - 2]
                row = np.searchsorted(found.first, starts, "right") - 1
                texts = [data[a:b] for a, b in zip(found.starts[starts].tolist(), ends.tolist())]
                rows = pa.array(row + at)
                yield pa.record_batch([
                    pa.array(seed.view(np.int64)), *(batch.column(i).take(rows) for i in (0, 2, 3)),
                    pa.array((starts - found.first[row]).astype(np.int32)), pa.array(texts, pa.binary())],
                    names=["seed", "id", "_key", "_check", "start", "words"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last seed's rows so far, as far as they hold windows that no earlier row has
        for batch in batches:
            if not batch.num_rows:
                continue
            old = held.num_rows if held is not None else 0
            rows = pa.concat_batches([held, batch]) if old else batch
            row, start, later = _later_windows(rows, window)
            seeds = rows["seed"].to_numpy()
            held = rows.take(pa.array(np.unique(row[~later & (seeds[row] == seeds[-1])])))
            row, start = row[later & (row >= old)], start[later & (row >= old)]
            # windows that overlap or touch make one span
            fresh = (np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=0) > window)
            begins = np.flatnonzero(fresh)
            ends = np.append(begins[1:], len(row))[: len(begins)] - 1
            found = rows.take(pa.array(row[begins]))
            yield pa.record_batch([found["_key"], found["_check"], pa.array(start[begins].astype(np.int32)),
                                   pa.array((start[ends] + window).astype(np.int32))], names=["_key", "_check", "start", "stop"])

    packed = docs.select(id_col, text_col, *row_keys(id_col, text_col)).mapInArrow(
        pack, f"seed long, id {kind}, _key long, _check int, start int, words binary")
    marks = packed.repartition("seed").sortWithinPartitions("seed", "id", "start").mapInArrow(
        compare, "_key long, _check int, start int, stop int")
    return join_spans(docs, marks.distinct(), id_col, text_col, name)


def kept_text(text: str | Column, spans: str | Column) -> Column:
    """The text without the words in its spans; spans may overlap or be null.

    Declared non-deterministic, so that a filter on the result doesn't compute it a second time.
    """
    kept = F.arrow_udf(lambda column, spans: without_words(column, spans, SPACED), "string")
    return kept.asNondeterministic()(text, spans)
