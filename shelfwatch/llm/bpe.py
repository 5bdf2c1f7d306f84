"""Byte-pair encoding of text columns, and decoding back to token text.

Words repeat, so each batch encodes its unseen words once, all together, with a
pair occurrence index: every mergeable pair maps to all its positions in the
batch, the active merges run in ascending rank, and each merge updates only the
lists of the pairs beside it.

The vocabulary is a ``tokenizers`` JSON file of a BPE model whose words end in a
suffix, whose text is NFC-normalised and lower-cased, and whose pieces never
span white space. Ids equal those of that library without added special tokens.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.words import pieces

#: Encoded words that a worker keeps between batches; beyond it the memory starts anew.
MEMORY_WORDS = 300_000
#: Text that is encoded at once; more finds more words that repeat, and takes more memory.
BATCH_BYTES = 5 << 20

#: Python's split() also cuts at these four controls, which Unicode doesn't count as white space.
_CONTROLS = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def split_words(text: str) -> list[str]:
    """The text's parts between Unicode white space."""
    return text.split() if not _CONTROLS.search(text) else [w for w in _SPACE.split(text) if w]


class Numbers(dict):
    """Numbers distinct words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of these rows of a ragged array, one after the other, and each row's length."""
    lengths = offsets[rows + 1] - offsets[rows]
    ends = np.cumsum(lengths, dtype=np.int32)
    at = np.repeat(offsets[rows] - ends + lengths, lengths)
    at += np.arange(len(at), dtype=np.int32)
    return values[at], lengths


class Vocabulary:
    """Tokens, merges and word pattern of a vocabulary file, and the memory of encoded words."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("the vocabulary must be a BPE model with an end-of-word suffix")
        ids = {**model["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
        self.tokens = [""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters, end = byte_letters(), model["end_of_word_suffix"]
        self._inner = np.array([ids[c] for c in letters], np.int32)
        self._last = np.array([ids[c + end] for c in letters], np.int32)
        # a pair is known by its two ids in one integer; merges are in ascending rank
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._merges = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        pairs = np.array([left << 20 | right for left, right, _ in self._merges], np.int64)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        # merges whose result an earlier merge may take up at once
        uses: dict[int, int] = {}
        for rank, (left, right, _) in enumerate(self._merges):
            uses.setdefault(left, rank)
            uses.setdefault(right, rank)
        self._hasty = [uses.get(merged, rank) < rank for rank, (_, _, merged) in enumerate(self._merges)]
        self.forget()

    def parts(self, word: str) -> list[str]:
        """Pieces of a word that are encoded on their own; special tokens stay whole."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        if self._special and "<" in word and len(cut := self._special.split(word)) > 1:
            return [p for part in cut for p in ([part] if part in self.special else self.parts(part))]
        # lower-casing goes letter by letter, so a capital sigma at a word's end becomes an ordinary one
        text = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return self._pattern.findall(text)

    def forget(self) -> None:
        """Start with an empty memory: word numbers, and the ids of word i at offsets i to i + 1."""
        self.memory, self.ids, self.offsets = Numbers(), np.zeros(0, np.int32), np.zeros(1, np.int32)

    def learn(self) -> None:
        """Encode the words that were numbered since the last call, all in one pass."""
        fresh = list(islice(reversed(self.memory), len(self.memory) - len(self.offsets) + 1))[::-1]
        if not fresh:
            return
        numbers = Numbers()
        cut = [self.parts(w) for w in fresh]
        parts = np.fromiter((numbers[p] for own in cut for p in own), np.int32)
        ids, lengths = gather(*self.encode_pieces(list(numbers)), parts)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([len(own) for own in cut])].astype(np.int32)
        self.offsets = np.concatenate([self.offsets, ends + self.offsets[-1]])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, one after the other, and the number of ids of each text."""
        if len(self.memory) > MEMORY_WORDS:
            self.forget()
        number = self.memory.__getitem__
        found = [np.fromiter(map(number, split_words(t)), np.int32) for t in texts]
        self.learn()
        bounds = np.concatenate([[0], np.cumsum([len(f) for f in found])])
        ids, lengths = gather(self.ids, self.offsets, np.concatenate([np.zeros(0, np.int32), *found]))
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[bounds])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, -1 where there is none."""
        pairs = left.astype(np.int64) << 20 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._ranks[at], -1)

    def encode_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, by the pair occurrence index, and the offsets of each piece's ids."""
        special = [i for i, t in enumerate(texts) if t in self.special]
        names = [texts[i] for i in special]
        texts = [" " if t in self.special else t for t in texts]  # one byte, whose id is replaced in the end
        encoded = [t.encode() for t in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(e) for e in encoded])])
        n, none = len(data), (1 << 20) - 1
        # position n stands for "beyond the piece": no pair has its symbol
        symbols = np.append(self._inner[data], np.int32(none))
        symbols[bounds[1:] - 1] = self._last[data[bounds[1:] - 1]]
        following, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        following[bounds[1:] - 1] = following[n] = before[bounds] = n
        piece = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(positions: np.ndarray) -> None:
            """Add the pairs that begin at these positions to their lists."""
            ranks = self._rank(symbols[positions], symbols[following[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            edges = np.flatnonzero(np.diff(ranks, prepend=-1, append=-1)).tolist() if len(ranks) else []
            for a, b in zip(edges, edges[1:]):
                if (rank := int(ranks[a])) not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(positions[a:b])

        index(np.arange(n, dtype=np.int32))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self._merges[rank]
            i = np.sort(np.concatenate(places.pop(rank)))
            i = i[np.diff(i, prepend=-1) > 0]
            i = i[(symbols[i] == left) & (symbols[following[i]] == right)]
            if left == right and len(i) > 1:  # of a run of equal symbols, every second one begins a pair
                fresh = np.append(True, following[i[:-1]] != i[1:])
                place = np.arange(len(i))
                i = i[(place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0]
            if self._hasty[rank] and len(i) > 1:  # one for each piece; the others wait for earlier merges
                fresh = np.append(True, piece[i[1:]] != piece[i[:-1]])
                if not fresh.all():
                    places[rank] = [i[~fresh]]
                    heapq.heappush(active, rank)
                    i = i[fresh]
            if not len(i):
                continue
            j = following[i]
            k, h = following[j], before[i]
            symbols[i], symbols[j] = merged, -1
            following[i], before[k] = k, i
            index(np.concatenate([i, h[h < n]]))
        alive = symbols[:n] >= 0
        symbols[bounds[special]] = [self.special[t] for t in names]
        return symbols[:n][alive], np.concatenate([[0], np.cumsum(alive)])[bounds].astype(np.int32)


@lru_cache(maxsize=2)
def _vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


def read_vocabulary(path: str) -> str:
    """Text of a vocabulary file, read where the job is started and sent along with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def as_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """One list of ids for each text."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), ids)


def encode(spark: SparkSession, text: str | Column, vocabulary: str) -> Column:
    """Token ids (``array<int>``) of a text column; null and empty texts have none.

    ``vocabulary`` is the path of the vocabulary file on the machine that starts the job.
    """
    source = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        out = [as_lists(*_vocabulary(source.value).encode(p.to_pylist())) for _, p in pieces(column, BATCH_BYTES)]
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return ids(text)


def decode(spark: SparkSession, ids: str | Column, vocabulary: str) -> Column:
    """The tokens of an id list, joined by spaces; ids that the vocabulary lacks are left out.

    The vocabulary declares no decoder, so tokens keep their byte letters and word ends.
    """
    source = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        tokens = _vocabulary(source.value).tokens
        out = []
        for row in range(len(column)):
            values = column[row].values
            numbers = values.to_numpy(zero_copy_only=False) if values is not None else np.zeros(0, np.int32)
            known = numbers[(numbers >= 0) & (numbers < len(tokens))].tolist()
            out.append(" ".join(itemgetter(*known)(tokens)) if len(known) > 1 else "".join(tokens[i] for i in known))
        return pa.array(out, pa.string())

    return text(ids)
