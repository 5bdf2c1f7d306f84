"""Find and remove passages of benchmark items in training texts.

A generalised suffix automaton of the items' words reads each text once and
tracks the longest passage that ends at each word. A text's word is hit when it
lies in a window: ``window`` consecutive words of an item, or a whole shorter
item. Stretches whose word pairs no item has can't hold a window of two words or
more, so only the others go through the automaton.

Items come in blocks of bounded size, one automaton each, so their number is not
limited by a machine's memory; every block reads all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.words import ALNUM_LOWER, SPANS, marked_words, pieces, spans_of, without_words, words

WINDOW = 10
BLOCK_CHARS = 1_000_000
HITS = f"struct<n_words:long,spans:{SPANS},items:array<string>,rest:string>"


class SuffixAutomaton:
    """All passages of several word sequences; state 0 is the empty passage."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: lengths of windows that a state stands for, with the items that have them
        self.windows: dict[int, dict[int, set[str]]] = {}

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state``'s passages followed by ``word``, apart from longer ones."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int]) -> None:
        last = 0
        for word in sequence:
            if word in self.next[last]:  # an earlier sequence has this passage
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int, int]]:
        """After each word: its place, the state reached, and the longest matching length."""
        state = length = 0
        for place, word in enumerate(sequence):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield place, state, length

    def mark(self, sequence: list[int], item: str, window: int) -> None:
        """Note the item's windows at the states that stand for them."""
        size = min(window, len(sequence))
        for place, state, _ in self.matches(sequence):
            if place + 1 >= size:
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                self.windows.setdefault(state, {}).setdefault(size, set()).add(item)

    def found(self, sequence: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Windows in a text: the place of the last word, the length, and the items."""
        for place, state, longest in self.matches(sequence):
            while state > 0:
                for size, items in self.windows.get(state, {}).items():
                    if size <= longest:
                        yield place, size, items
                state = self.link[state]


class ItemBlock:
    """An automaton over items, with the sorted hashes of their words and word pairs."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int):
        found = words(pa.array([text for _, text in items], pa.string()), ALNUM_LOWER)
        self.vocabulary, ids = np.unique(found.hashes, return_inverse=True)
        sequences = [ids[a:b].tolist() for a, b in zip(found.first, found.first[1:])]
        self.automaton = SuffixAutomaton()
        for sequence in sequences:
            self.automaton.add(sequence)
        for (item, _), sequence in zip(items, sequences):
            if sequence:
                self.automaton.mark(sequence, item, window)
        self.pairs = np.unique(np.array([a << 32 | b for s in sequences for a, b in zip(s, s[1:])], np.int64))
        self.shortest = min((min(window, len(s)) for s in sequences if s), default=0)

    def hits(self, column: pa.Array, earlier: pa.Array | None) -> pa.StructArray:
        """Word count, hit spans, items and rest of each text, joined with the hits of earlier blocks."""
        found = words(column, ALNUM_LOWER)
        hit = np.zeros(len(found.hashes), bool)
        items: list[set[str]] = [set() for _ in range(len(column))]
        if earlier is not None:
            hit |= marked_words(earlier.field("spans"), found.first)
            items = [set(x or ()) for x in earlier.field("items").to_pylist()]
        if self.shortest and len(hit):
            ids = np.minimum(np.searchsorted(self.vocabulary, found.hashes), len(self.vocabulary) - 1)
            known = self.vocabulary[ids] == found.hashes
            joined = known[:-1] & known[1:]
            joined &= np.isin(ids[:-1] << 32 | ids[1:], self.pairs)
            edges = found.first[(found.first > 0) & (found.first < len(hit))]
            joined[edges - 1] = False
            starts = np.flatnonzero(known & ~np.append(False, joined))
            stops = np.flatnonzero(known & ~np.append(joined, False)) + 1
            long = stops - starts >= self.shortest
            for a, b in zip(starts[long].tolist(), stops[long].tolist()):
                row = int(np.searchsorted(found.first, a, "right")) - 1
                for place, size, own in self.automaton.found(ids[a:b].tolist()):
                    hit[a + place + 1 - size : a + place + 1] = True
                    items[row] |= own
        spans = spans_of(hit, found.first)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(found.first)), spans, pa.array([sorted(x) for x in items], pa.list_(pa.string())),
             _rest(column, spans)], ["n_words", "spans", "items", "rest"])


def _rest(column: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Texts without their hit words; null where no word is hit."""
    hit = spans.value_lengths().to_numpy() > 0
    rows = pa.array(np.flatnonzero(hit))
    left = without_words(column.take(rows), spans.take(rows), ALNUM_LOWER)
    return left.take(pa.array(np.cumsum(hit) - 1, mask=~hit))


@lru_cache(maxsize=2)
def _block(items: tuple[tuple[str, str], ...], window: int) -> ItemBlock:
    return ItemBlock(items, window)


def item_blocks(items: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[tuple[tuple[str, str], ...]]:
    """Items in blocks of about ``size`` characters; there is at least one block."""
    block, chars = [], 0
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(text_col, F.lit("")))
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        chars += len(text)
        if chars >= size:
            yield tuple(block)
            block, chars = [], 0
    yield tuple(block)


def benchmark_hits(text: str | Column, items: DataFrame, window: int = WINDOW, id_col: str = "item_id",
                   text_col: str = "text", block_chars: int = BLOCK_CHARS) -> Column:
    """Passages of benchmark items in a text column: ``n_words``, hit word ``spans`` and ``items``.

    Texts with hits also bring their ``rest``, so that removing the hits takes no second Python process in a task.
    Null and empty texts have no words. Items with equal ids count once; a null id is written as
    an empty string. An empty benchmark hits nothing. The column is declared non-deterministic, so that a
    filter on it doesn't compute it a second time.
    """
    context, found = items.sparkSession.sparkContext, None
    for block in item_blocks(items, id_col, text_col, block_chars):
        shared = context.broadcast(block)

        def hits(column: pa.Array, earlier: pa.Array | None = None, shared=shared) -> pa.Array:
            own = _block(shared.value, window)
            out = [own.hits(piece, None if earlier is None else earlier.slice(row, len(piece)))
                   for row, piece in pieces(column)]
            return pa.concat_arrays(out) if out else own.hits(pa.array([], pa.string()), None)

        if found is None:
            found = F.arrow_udf(lambda column: hits(column), HITS).asNondeterministic()(text)
        else:
            found = F.arrow_udf(
                lambda column, earlier, hits=hits: hits(column, earlier), HITS).asNondeterministic()(text, found)
    return found


def n_hit(hits: Column) -> Column:
    """Number of words in hit spans."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def remove_hits(text: str | Column, hits: Column) -> Column:
    """The text without its hit words."""
    return F.coalesce(hits["rest"], F.col(text) if isinstance(text, str) else text, F.lit(""))
