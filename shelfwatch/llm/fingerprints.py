"""Document fingerprints from terms of middling frequency, all in DataFrame operations.

Very common terms say little about a document, and rare ones change with every
edit. Only terms whose inverse document frequency lies in a band make up the
lexicon. The lexicon is split at random into subsets; a document's distinct terms
of each subset are sorted and hashed. Copies share all hashes, and edited copies
share those of the subsets that the edit left alone. Any larger edit of a long text
touches all its subsets, so smaller ones, of which a long text has a term or two,
are hashed as well.

Each term is counted by itself. Only terms that enough documents have reach the
lexicon, so its size is bounded by the mean number of terms per document, not by the
number of documents.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The lexicon is a hash table of so many lists.
SLOTS = 1 << 14
SUBSETS = 64
#: Each subset is also hashed with only every 8th and every 64th of its terms, chosen by so many bits of their hash.
THINNED_BITS = (0, 3, 6)
#: The lowest hash of each subset: a term's subset is the highest six bits of its hash.
_LOWEST = [k << 58 for k in range(-SUBSETS // 2, SUBSETS // 2)]
#: The band, as shares of all documents that have a term: idf from ln(10) to ln(1000).
LEAST_SHARE, MOST_SHARE = 0.001, 0.1


def term_hashes(text: Column) -> Column:
    """Distinct hashes of a text's terms: runs of letters and digits, lower-cased."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text_col: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> Column:
    """Hashes of the terms in the band, as a constant hash table.

    Document frequencies cover all documents. At most 1 / ``least`` times the mean number of distinct terms per
    document reach the driver.
    """
    total = docs.count()
    counts = docs.select(F.explode(term_hashes(F.col(text_col))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    table: list[list[int]] = [[] for _ in range(SLOTS)]
    for term in counts.where(F.col("n").between(least * total, most * total)).select("term").toArrow()["term"].to_pylist():
        table[term % SLOTS].append(term)
    return F.from_json(F.lit(json.dumps(table, separators=(",", ":"))), "array<array<long>>")


def _in_lexicon(lexicon: Column, term: Column) -> Column:
    return F.array_contains(lexicon[F.pmod(term, F.lit(SLOTS)).cast("int")], term)


def subset_hashes(terms: Column) -> Column:
    """A 16-bit hash of each subset's terms, whole and thinned; 0 where there are none."""
    return F.concat(*(_level_hashes(_thinned(terms, bits)) for bits in THINNED_BITS))


def _thinned(terms: Column, bits: int) -> Column:
    return F.filter(terms, lambda h: h.bitwiseAND((1 << bits) - 1) == 0) if bits else terms


def _level_hashes(terms: Column) -> Column:
    # among sorted terms, each subset's lowest hash marks where it begins
    marked = F.array_sort(F.concat(terms, F.array(*map(F.lit, _LOWEST))))
    joined = F.array_join(F.transform(marked, lambda h: F.when(
        F.shiftleft(h, 6) == 0, F.lit("|")).otherwise(h.cast("string"))), ",")
    subsets = F.transform(F.slice(F.split(joined, r"\|"), 2, SUBSETS), lambda p: F.btrim(p, F.lit(",")))
    return F.transform(subsets, lambda p: F.when(p != "", F.pmod(F.hash(p), F.lit(65535)) + 1).otherwise(0))


def described(text: Column, lexicon: Column) -> Column:
    """A text's ``hashes``, one for each subset of the lexicon, and whether it has terms of the lexicon, ``in_band``.

    A text that has none is represented by all its terms.
    """

    def chosen(terms: Column) -> Column:
        return F.struct(terms.alias("every"), F.filter(terms, lambda h: _in_lexicon(lexicon, h)).alias("own"))

    def hashes(terms: Column) -> Column:
        in_band = F.size(terms["own"]) > 0
        return F.struct(subset_hashes(F.when(in_band, terms["own"]).otherwise(terms["every"])).alias("hashes"), in_band.alias("in_band"))

    # one-element arrays bind values to a name, so that they are computed once
    return F.transform(F.transform(F.array(term_hashes(text)), chosen), hashes)[0]


def fingerprint(text: Column, lexicon: Column) -> Column:
    """The hashes of ``described`` alone."""
    return described(text, lexicon)["hashes"]


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal text, four digits for each subset."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among subsets of which either text has terms; 1 if neither has any."""
    pairs = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: (p["a"] != 0) | (p["b"] != 0))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(F.size(pairs) > 0, equal / F.size(pairs)).otherwise(1.0)


def text_likeness(text_a: Column, a: Column, text_b: Column, b: Column) -> Column:
    """Likeness of two described texts; if only one has terms of the lexicon, all terms of both are compared."""
    every = likeness(subset_hashes(term_hashes(text_a)), subset_hashes(term_hashes(text_b)))
    return F.when(a["in_band"] == b["in_band"], likeness(a["hashes"], b["hashes"])).otherwise(every)


def following_bucket(buckets: DataFrame, widths: tuple[int, ...] = (1024, 1024)) -> DataFrame:
    """For each ``bucket``, the next lower one that exists, as ``following``; the highest after the lowest.

    Buckets are compared within groups of ``width`` neighbours, and only each group's highest bucket goes
    to the next level, so that no task sorts them all.
    """
    if not widths:
        every = Window.orderBy(F.desc("bucket"))  # one row for about a million buckets
        first = F.first("bucket").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        return buckets.select("bucket", F.coalesce(F.lead("bucket").over(every), first).alias("following"))
    group = F.floor(F.col("bucket") / widths[0])
    heads = buckets.groupBy(group.alias("bucket")).agg(F.max("bucket").alias("head"))
    after = following_bucket(heads.select("bucket"), widths[1:]).join(
        heads.select(F.col("bucket").alias("following"), "head"), "following").select(F.col("bucket").alias("group"), "head")
    inside = buckets.select("bucket", group.alias("group"),
                            F.lead("bucket").over(Window.partitionBy(group).orderBy(F.desc("bucket"))).alias("own"))
    return inside.join(after, "group").select("bucket", F.coalesce("own", "head").alias("following"))


def with_next_text(docs: DataFrame, id_col: str, text_col: str, extra: Column, width: int = 32) -> DataFrame:
    """``id``, ``text``, ``extra`` (computed from ``text``) and both of the next document in descending id order, ``next``.

    The last document is followed by the first. Equal ids are ordered by text; null ids come last.
    Texts are shuffled once, by ranges of ``width`` ids; only the first text of each range moves again.
    """
    lowest = -(1 << 62)
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(lowest))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.floor(key / width).alias("bucket"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    order = Window.partitionBy("bucket").orderBy(F.desc("key"), F.desc("text"))
    heads = rows.groupBy("bucket").agg(F.max(F.struct("key", "text"))["text"].alias("head"))
    links = following_bucket(rows.select("bucket").distinct())
    heads = heads.select(F.col("bucket").alias("following"), F.col("head").alias("text"))
    heads = heads.select("following", F.struct("text", extra.alias("extra")).alias("head"))
    after = links.join(heads, "following").select("bucket", "head")
    own = rows.withColumn("extra", extra).withColumn("lead", F.lead(F.struct("text", "extra")).over(order))
    return own.join(after, "bucket").select("id", "text", "extra", F.coalesce("lead", "head").alias("next"))
