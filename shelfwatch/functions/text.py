"""Title tests used by the classifier and the accessory filter."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a listing as an accessory rather than a phone,
# matched against the lower-cased title.
ACCESSORY_KEYWORDS = (
    "cabo", "película", "pelicula", "capinha", "capa",
    "smartwatch", "conector", "caneta", "tela de celular",
)

# Substring of the lower-cased title that marks a used phone.
USED_MARKER = "usado"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any_lower(text, keywords) -> Column:
    """True when ``lower(text)`` contains any keyword; NULL for a NULL text."""
    lowered = F.lower(_col(text))
    return reduce(or_, [lowered.contains(k) for k in keywords])


def is_accessory(title, keywords=ACCESSORY_KEYWORDS) -> Column:
    """True for accessory titles and for missing titles."""
    return F.coalesce(contains_any_lower(title, keywords), F.lit(True))


def condition_of(title, marker: str = USED_MARKER) -> Column:
    """'used' when the lower-cased title contains ``marker``, else 'new'."""
    return F.when(F.lower(_col(title)).contains(marker), F.lit("used")).otherwise(F.lit("new"))
