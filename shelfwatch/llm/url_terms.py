"""Judge URLs by host rules and by a weighted vocabulary of terms.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass. A
term counts only as a whole word: no letter may stand directly before or after
it. One strict term, or several different soft terms, reject a URL.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Terms that are enough to reject a URL on their own.
STRICT = ("casino", "porn", "xxx", "viagra", "cialis", "escort", "malware", "phishing", "warez", "spam")
#: Terms that are common on good pages too; several different ones reject.
SOFT = ("cheap", "free", "win", "bet", "bets", "betting", "pills", "ads", "track", "farm", "poker", "slots", "adult",
        "loan", "loans", "crack", "keygen", "torrent", "prize", "bonus", "jackpot", "dating", "replica", "discount")
SOFT_HITS = 2

#: Host rules as (verdict, host with its subdomains, beginning of the path).
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.substring_index(F.substring_index(rest, "#", 1), "?", 1)
    host = F.substring_index(rest, "/", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.substr(rest, F.char_length(host) + 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule, as a struct of ``rule`` and ``verdict``, that fits a host and path; else null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        here = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(start))
        fits = F.when(here, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def term_hits(url: str | Column, strict=STRICT, soft=SOFT) -> Column:
    """Different strict and soft terms of a URL, as a struct of two counts; null URLs have none."""

    @F.arrow_udf("struct<strict:int,soft:int>")
    def hits(urls: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for kind, terms in enumerate((strict, soft)):
            for term in terms:
                automaton.add_word(term, (kind, term))
        automaton.make_automaton()
        counts = ([], [])
        for value in urls.to_pylist():
            text, found = (value or "").lower(), (set(), set())
            for last, (kind, term) in automaton.iter(text):
                before, after = last - len(term), last + 1
                if (before < 0 or not text[before].isalpha()) and (after == len(text) or not text[after].isalpha()):
                    found[kind].add(term)
            for count, terms in zip(counts, found):
                count.append(len(terms))
        return pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in counts], ["strict", "soft"])

    return hits(url)


def rejected(hits: Column, soft_hits: int = SOFT_HITS) -> Column:
    """True on one strict term or ``soft_hits`` different soft terms."""
    return (hits["strict"] > 0) | (hits["soft"] >= soft_hits)
