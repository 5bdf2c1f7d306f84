"""Sort keys that let an aggregate pick the first or last row of a product.

``min_by`` / ``max_by`` over a struct key pick a product's first or last row
in one partial aggregation, without sorting or ranking all of its rows.
Each part of the key is a struct (is_null, value) so NULLs sort last;
descending parts are negated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The product order: time, then stock (highest first), then the other
# hashed columns ascending; NULLs last in every part.
PRODUCT_ORDER = (
    ("collected_at", "asc"), ("stock", "desc"), ("title", "asc"), ("price", "asc"),
    ("original_price", "asc"), ("seller_id", "asc"), ("free_shipping", "asc"),
    ("condition", "asc"),
)


def _part(name: str, direction: str) -> Column:
    c = F.col(name)
    value = -c if direction == "desc" else c
    return F.struct(c.isNull().alias("n"), value.alias("v"))


def order_key(with_digest: bool = False) -> Column:
    """A struct that sorts rows as the product order (plus the digest)."""
    parts = [_part(n, d) for n, d in PRODUCT_ORDER]
    if with_digest:
        parts.append(_part("record_hash", "asc"))
    return F.struct(*parts)


def last_row(cols: list[str], with_digest: bool = False) -> Column:
    """Aggregate: the named columns of the group's last row in product order."""
    return F.max_by(F.struct(*[F.col(c) for c in cols]), order_key(with_digest))


def first_row(cols: list[str], with_digest: bool = False) -> Column:
    """Aggregate: the named columns of the group's first row in product order."""
    return F.min_by(F.struct(*[F.col(c) for c in cols]), order_key(with_digest))
