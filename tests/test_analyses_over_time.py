"""Restated sales, inflated discounts, sales lost to deduplication and accessory words against plain loops."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from shelfwatch.functions.text import ACCESSORY_KEYWORDS
from shelfwatch.operators import discounts, restatements
from shelfwatch.operators.facts import price_facts
from shelfwatch.schemas import HISTORY_SCHEMA
from shelfwatch.sources.tables import listing_states

START = datetime(2026, 1, 1)


def made_up_states(seed: int, n: int = 600) -> list[dict]:
    """States made up for this test: equal times, nulls, many rows stored late, and round distances of 30 days."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        at = START + timedelta(days=rng.choice([0, 1, 2, 30, 31, 32, 60, rng.randint(0, 70)]), hours=rng.choice([0, 6, 23]), minutes=rng.choice([0, 0, 59]))
        late = rng.choice([None, timedelta(0), timedelta(minutes=1), timedelta(hours=7), timedelta(days=rng.randint(1, 40))])
        price = rng.choice([None, 0, 10, 20, 30, 40])
        rows.append({
            "product_id": rng.choice([1, 1, 1, 2, 3, 4]), "record_hash": f"{i}", "title": rng.choice(["Smartphone", "Smartphone", "Capa", None]),
            "price": None if price is None else Decimal(price), "original_price": rng.choice([None, Decimal(0), Decimal(25), Decimal(45)]),
            "stock": rng.choice([None, 0, 3, 5, 9]), "seller_id": rng.choice([None, 7, 8]), "collected_at": at,
            "inserted_at": None if late is None else at + late})
    return rows


@pytest.fixture(params=["odd", 1, 2, 3])
def states(spark, data_root, request):
    """Stored tables with odd rows, or made-up ones; as a table and as plain rows."""
    if request.param == "odd":
        df = listing_states(spark, f"{data_root}/odd")
    else:
        rows = [tuple(r.get(f.name) for f in HISTORY_SCHEMA) for r in made_up_states(request.param)]
        df = spark.createDataFrame(rows, HISTORY_SCHEMA).repartition(3)
    return df, [r.asDict() for r in df.collect()]


def is_phone(title: str | None) -> bool:
    return title is not None and not any(k in title.lower() for k in ACCESSORY_KEYWORDS)


def sales(rows: list[dict]) -> list[tuple[dict, int]]:
    """Each phone row with its estimated units."""
    by_product = defaultdict(list)
    for r in rows:
        if is_phone(r["title"]):
            by_product[r["product_id"]].append(r)
    out = []
    for own in by_product.values():
        own.sort(key=lambda r: (r["collected_at"], r["stock"] is None, -(r["stock"] or 0)))
        for before, r in zip([{"stock": None}, *own], own):
            known = before["stock"] is not None and r["stock"] is not None
            out.append((r, max(0, before["stock"] - r["stock"]) if known else 0))
    return out


def test_restated_sales_equal_a_rebuild_for_each_day(states):
    df, rows = states
    final = sales(rows)
    expected = set()
    for day in {r["collected_at"].date() for r, _ in final}:
        midnight = datetime.combine(day, datetime.min.time()) + timedelta(days=1)
        known = sales([r for r in rows if (r["inserted_at"] or r["collected_at"]) < midnight])
        first, last = ([units for r, units in found if r["collected_at"].date() == day] for found in (known, final))
        expected.add((day, len(first), len(last), sum(first), sum(last), sum(last) - sum(first)))
    assert {tuple(r) for r in restatements.daily_sales_restatement(df).collect()} == expected


def test_inflated_discounts_equal_a_loop(states):
    df, rows = states
    priced = [r for r in rows if is_phone(r["title"]) and r["price"] and r["price"] > 0]
    expected = Counter()
    for r in priced:
        if r["original_price"] is None or r["original_price"] <= r["price"]:
            continue
        earlier = [o for o in priced if o["product_id"] == r["product_id"] and o["collected_at"] < r["collected_at"]]
        begin = r["collected_at"] - timedelta(days=30)
        long_before = [(o["collected_at"], o["price"]) for o in earlier if o["collected_at"] < begin]
        found = [o["price"] for o in earlier if o["collected_at"] >= begin] + ([max(long_before)[1]] if long_before else [])
        highest = max(found, default=None)
        expected[(r["product_id"], r["seller_id"], r["collected_at"], r["price"], r["original_price"], highest,
                  None if highest is None else r["original_price"] > highest)] += 1
    assert Counter(tuple(r) for r in discounts.inflated_discounts(price_facts(df)).collect()) == expected
