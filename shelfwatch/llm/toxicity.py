"""Undo letter tricks that hide abusive words, and grams of the restored text.

Digits and signs that stand for letters, letters written apart, and letters that
are repeated hide a word from word lists. A suspicious word is a lattice: each of
its characters may be itself, another letter, a repetition, or a break. Viterbi
decoding picks the path that is likeliest under a noisy channel and a letter model
of the whole corpus.

A letter that is written twice is no trick by itself, and a letter model can't tell
"good" from "cllown". So a word with a doubled letter stays if the corpus uses it
often, and else becomes the frequent word that differs in repeated letters only.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.classifier import BINS
from shelfwatch.llm.words import LARGE_PIECE_BYTES, ALNUM_LOWER, SPACED_LOWER, Words, mix, pieces, powers, row_of, rows_bytes, words

#: Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "+": "t", "|": "il"}
#: Channel costs, as negative log probabilities.
SUBSTITUTED, REPEATED, DROPPED, BROKEN = 1.0, 1.0, 1.0, 8.0
#: Among characters written apart, a digit or sign may stand for itself. Ordinary texts have three short words
#: in a row too, such as "y a à", so there a space is more often a real one.
ITSELF, BROKEN_OF_THREE = 1.0, 4.0
PREFIXES = (4, 5, 6, 7)
#: A word is frequent with so many texts, and this share of the sum over all words; so there are a million at most.
LEAST_TEXTS, LEAST_SHARE = 5, 1e-6

SYMBOLS = 64
#: Letters are 1 to 26, bytes of other letters share 27 to 63, and all else is 0, the break between words.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % 37

#: By code point: letters with their accents, stand-in digits and signs, and those of them that aren't punctuation.
_LETTER = np.array([unicodedata.category(chr(c))[0] in "LM" for c in range(1 << 16)])
_ACCENT = np.array([unicodedata.category(chr(c))[0] == "M" for c in range(1 << 16)])
_SIGN = np.zeros(1 << 16, bool)
_SIGN[[ord(c) for c in STANDS_FOR]] = True
_CLOSING = _SIGN.copy()
_CLOSING[[ord(c) for c in "!+|"]] = False  # at a word's end these are punctuation
_SOLID = _LETTER & ~_ACCENT | _CLOSING
_SOLID[48:58] = True


def letter_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each run of three symbols occurs in all texts: ``run`` and ``count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for _, piece in pieces(batch.column(0), LARGE_PIECE_BYTES):
                data, bounds = rows_bytes(piece)
                symbols = np.insert(_SYMBOL[data], bounds, 0)  # a text begins and ends with a break
                runs = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
                counts += np.bincount(runs, minlength=SYMBOLS**3)
        found = np.flatnonzero(counts)
        yield pa.record_batch({"run": found, "count": counts[found]})

    counts = docs.select(text_col).mapInArrow(count, "run long, count long")
    return counts.groupBy("run").agg(F.sum("count").alias("count"))


def letter_costs(counts: DataFrame) -> np.ndarray:
    """Negative log probability of each symbol after each pair of symbols; at most 64**3 rows are read."""
    table = counts.toArrow()
    runs = np.zeros(SYMBOLS**3)
    runs[table["run"].to_numpy()] = table["count"].to_numpy()
    runs = runs.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = runs.sum(0) + 1.0
    back = pairs / pairs.sum(1, keepdims=True)  # after one symbol, for pairs that are rare
    return -np.log((runs + 2 * back) / (runs.sum(2, keepdims=True) + 2)).astype(np.float32)


def frequent_words(docs: DataFrame, text_col: str = "text") -> list[bytes]:
    """Words that many texts have, the most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, piece in pieces(batch.column(0), LARGE_PIECE_BYTES):
                found = words(piece, ALNUM_LOWER)
                row = row_of(found.first).astype(np.uint64)
                _, own = np.unique(mix(found.hashes + row * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
                _, at, counts = np.unique(found.hashes[own], return_index=True, return_counts=True)
                lower, at = ALNUM_LOWER[found.data].tobytes(), own[at]
                spans = zip(found.starts[at].tolist(), found.ends[at].tolist())
                yield pa.record_batch({"word": pa.array([lower[a:b] for a, b in spans], pa.binary()), "n": pa.array(counts, pa.int64())})

    counts = docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = counts.where(F.col("n") >= LEAST_TEXTS).persist()
    least = LEAST_SHARE * (counts.agg(F.sum("n")).first()[0] or 0)
    frequent = counts.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    counts.unpersist()
    return frequent["word"].to_pylist()


def letter_runs(word: bytes) -> tuple[str, list[int]]:
    """A word with each repeated character written once, and how often each stands there."""
    runs = [(char, len(list(same))) for char, same in groupby(word.decode("utf-8", "replace"))]
    return "".join(char for char, _ in runs), [n for _, n in runs]


class Restorer:
    """Decodes suspicious words under a letter model and a list of frequent words, and remembers them."""

    def __init__(self, costs: np.ndarray, frequent: Sequence[bytes] = ()):
        self.costs, self.memory, self.singled = costs, {}, {}
        self.frequent: dict[str, list[bytes]] = {}
        for word in frequent:
            self.frequent.setdefault(letter_runs(word)[0], []).append(word)

    def decode(self, word: bytes) -> bytes:
        """The likeliest plain text of a lower-cased word, or of letters written apart."""
        if word not in self.memory:
            if len(self.memory) > 200_000:
                self.memory.clear()
            self.memory[word] = self._decode(word)
        return self.memory[word]

    def _decode(self, word: bytes) -> bytes:
        costs, text = self.costs, word.decode("utf-8", "replace")
        apart = len(text.split())
        space = BROKEN_OF_THREE if apart == 3 else BROKEN
        # a path's text is a chain of pieces, so that long words take no longer per character
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for place, char in enumerate(text):
            sign = STANDS_FOR.get(char, "")
            if _LETTER[min(ord(char), 0xFFFF)]:
                options = [(char.encode(), 0.0)]
                if place and text[place - 1] == char:
                    options.append((b"", REPEATED))
            elif apart > 1:
                options = [(c.encode(), SUBSTITUTED) for c in sign]
                options += [(f" {char} ".encode(), ITSELF)] if sign else [(b" ", space), (b"", DROPPED)]
            else:
                options = [(c.encode(), SUBSTITUTED) for c in sign]
                options += [(b" ", BROKEN), (b"", BROKEN if sign else DROPPED)]
            new: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, before) in paths.items():
                for letter, extra in options:
                    total, x, y = cost + extra, a, b
                    for byte in letter:
                        c = int(_SYMBOL[byte])
                        if c or y:
                            total, x, y = total + float(costs[x, y, c]), y, c
                    if (x, y) not in new or total < new[x, y][0]:
                        new[x, y] = (total, (before, letter) if letter else before)
            paths = new
        ended = [(cost + (float(costs[a, b, 0]) if b else 0.0), chain) for (a, b), (cost, chain) in paths.items()]
        chain, parts = min(ended, key=lambda path: path[0])[1], []
        while chain:
            chain, letter = chain
            parts.append(letter)
        plain = b"".join(reversed(parts))
        return b" ".join(plain.split()) if apart > 1 else plain

    def single(self, word: bytes) -> bytes:
        """The most frequent word that has some repeated letters of a lower-cased word fewer times, if that isn't frequent."""
        if word not in self.singled:
            if len(self.singled) > 200_000:
                self.singled.clear()
            once, runs = letter_runs(word)
            same = self.frequent.get(once, [])
            fits = (w for w in same if all(a <= b for a, b in zip(letter_runs(w)[1], runs)))
            self.singled[word] = word if word in same else next(fits, word)
        return self.singled[word]

    def restore(self, column: pa.Array) -> pa.Array:
        """Texts in which suspicious words are replaced by what they stand for; others stay unchanged."""
        column = self._decoded(column)
        found = words(column, ALNUM_LOWER) if self.frequent else None
        if found is None or not len(found.starts):
            return column
        codes, at = characters(ALNUM_LOWER[found.data])
        double = at[np.flatnonzero((codes[1:] == codes[:-1]) & _LETTER[codes[1:]])]
        own = np.unique(np.searchsorted(found.starts, double, "right") - 1)
        lower, spans, by = ALNUM_LOWER[found.data].tobytes(), [], []
        for a, b in zip(found.starts[own].tolist(), found.ends[own].tolist()):
            word = lower[a:b]
            plain = self.single(word)
            if plain != word:
                spans.append((a, b))
                by.append(plain)
        return replaced(column, np.array(spans), by) if spans else column

    def _decoded(self, column: pa.Array) -> pa.Array:
        found = words(column, SPACED_LOWER)
        spans = suspicious(found)
        if not len(spans):
            return column
        lower = SPACED_LOWER[found.data]
        lower[lower == 0] = 32
        return replaced(column, spans, [self.decode(lower[a:b].tobytes()) for a, b in spans.tolist()])


def replaced(column: pa.Array, spans: np.ndarray, by: list[bytes]) -> pa.Array:
    """Texts with other bytes in the given byte ranges, which are in order and lie within one row each."""
    data, bounds = rows_bytes(column)
    texts: list[bytes | str] = column.to_pylist()
    rows = np.searchsorted(bounds, spans[:, 0], "right") - 1
    changed, firsts = np.unique(rows, return_index=True)
    for row, first, last in zip(changed.tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(rows)]):
        parts, at = [], bounds[row]
        for (start, end), new in zip(spans[first:last].tolist(), by[first:last]):
            parts += [data[at:start].tobytes(), new]
            at = end
        texts[row] = b"".join([*parts, data[at : bounds[row + 1]].tobytes()]).decode("utf-8", "replace")
    return pa.array(texts, pa.string())


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, those above 65,535 as that number, and where each begins, with the end."""
    text = data.tobytes().decode("utf-8", "surrogateescape")
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    broken = (codes >= 0xDC80) & (codes <= 0xDCFF)  # a byte that isn't UTF-8
    sizes = np.where(broken, 1, 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000))
    return np.minimum(codes, 0xFFFF), np.concatenate([[0], np.cumsum(sizes)])


def suspicious(found: Words) -> np.ndarray:
    """Byte ranges (start, end) of words, or of characters written apart, that may hide letters.

    Ranges are in order and don't overlap. Characters written apart are three or more neighbouring words of
    one letter, digit or sign each; punctuation before the first and after the last isn't part of them.
    """
    if not len(found.starts):
        return np.zeros((0, 2), np.int64)
    codes, at = characters(SPACED_LOWER[found.data])
    n = len(codes)
    codes = np.append(codes, np.zeros(5, np.uint32))
    letter, sign, closing = _LETTER[codes], _SIGN[codes], _CLOSING[codes]
    start, stop = np.searchsorted(at, found.starts), np.searchsorted(at, found.ends)
    end = np.zeros(n + 5, bool)
    end[stop] = True
    marks = sign[:n] & letter[1 : n + 1] & ~end[1 : n + 1]
    marks |= letter[:n] & closing[1 : n + 1] & (end[2 : n + 2] | closing[2 : n + 2] & end[3 : n + 3])
    marks |= (codes[:n] == codes[1 : n + 1]) & (codes[:n] == codes[2 : n + 2]) & letter[:n]
    known, between = letter | sign, ~letter & ~sign & (codes != 0)
    marks |= (known[:n] & between[1 : n + 1] & known[2 : n + 2] & between[3 : n + 3] & known[4 : n + 4]
              & (letter[:n] | letter[2 : n + 2] | letter[4 : n + 4]))
    # words of one row that touch in memory aren't one word: a mark counts for the word it begins in
    flagged = np.zeros(len(start), bool)
    flagged[np.searchsorted(start, np.flatnonzero(marks), "right") - 1] = True

    solid = np.append(0, np.cumsum(_SOLID[codes]))
    accents = np.append(0, np.cumsum(_ACCENT[codes]))
    size = stop - start - (accents[stop] - accents[start])
    one = solid[stop] - solid[start] == 1
    single = (size == 1) & known[start]
    first = single | one & known[stop - 1] & _SOLID[codes[stop - 1]]
    last = single | one & known[start] & _SOLID[codes[start]]
    row = row_of(found.first)
    joined = first[:-1] & last[1:] & (row[1:] == row[:-1])
    starts = np.flatnonzero(np.append(joined, False) & ~np.append(False, joined))
    stops = np.flatnonzero(np.append(False, joined) & ~np.append(joined, False))
    starts, stops = starts[stops - starts >= 2], stops[stops - starts >= 2]
    inside = np.zeros(len(start) + 1, np.int64)
    inside[starts] += 1
    inside[stops + 1] -= 1
    # without the punctuation around them
    begins = np.where(single[starts], start[starts], stop[starts] - 1)
    ends = np.where(single[stops], stop[stops], start[stops] + 1)
    ends += _ACCENT[codes[ends]] & ~single[stops]
    alone = np.flatnonzero(flagged & (np.cumsum(inside[:-1]) == 0) & (size > 1))
    spans = np.concatenate([np.stack([at[begins], at[ends]], 1), np.stack([found.starts[alone], found.ends[alone]], 1)])
    return spans[np.argsort(spans[:, 0])]


def word_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and bins of all words, and of the beginnings of longer words."""
    found = words(column, ALNUM_LOWER)
    row = row_of(found.first)
    rows, bins = [row], [found.hashes % np.uint64(BINS)]
    lengths = found.ends - found.starts
    if len(row):
        up, _ = powers(max(PREFIXES))
        folded = mix(ALNUM_LOWER[found.data].astype(np.uint64) + np.uint64(1))
        hashes = np.zeros(len(row), np.uint64)
        for place in range(max(PREFIXES)):
            longer = lengths > place
            row, lengths, hashes = row[longer], lengths[longer], hashes[longer]
            starts = found.starts[found.ends - found.starts > place]
            hashes = hashes + folded[starts + place] * up[place]
            if place + 1 in PREFIXES:
                rows.append(row)
                bins.append(mix(hashes + np.uint64(place)) % np.uint64(BINS))
    return np.concatenate(rows), np.concatenate(bins).astype(np.int64)


def restored_grams(restorer: Restorer):
    """Grams of texts after restoring them."""

    def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return word_grams(restorer.restore(column))

    return grams
