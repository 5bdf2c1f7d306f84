"""Sales around price drops against a plain loop over all rows."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from shelfwatch.operators import promotions, trends
from shelfwatch.operators.facts import price_facts
from shelfwatch.sources.tables import listing_states


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_promotion_lift_equals_a_plain_loop(spark, data_root, tables):
    facts = price_facts(listing_states(spark, f"{data_root}/{tables}"))
    drops, week = trends.price_drop_events(facts), timedelta(days=7)
    rows, expected = defaultdict(list), defaultdict(lambda: [0, 0, 0, 0])
    for r in facts.select("product_id", "collected_at", "sales_estimated").collect():
        rows[r.product_id].append((r.collected_at, r.sales_estimated or 0))
    for d in drops.collect():
        own, t, found = rows[d.product_id], d.to_time, expected[d.product_id]
        found[0] += 1
        if min(own)[0] <= t - week and max(own)[0] >= t + week:
            found[1] += 1
            found[2] += sum(n for at, n in own if t - week < at <= t)
            found[3] += sum(n for at, n in own if t < at <= t + week)
    got = promotions.promotion_lift(facts, drops).collect()
    assert {r.product_id: [r.drops, r.measured, r.units_before, r.units_after] for r in got} == dict(expected)
    assert all((r.lift is None) == (r.units_before == 0) for r in got) and sum(r.measured for r in got) > 0


def test_sales_around_keep_running_totals_for_a_product_seen_every_minute(spark):
    """Rows made up for this test."""
    start, week = datetime(2026, 1, 1), timedelta(days=7)
    seen = [(start + timedelta(minutes=i * 97), i % 5) for i in range(400)] + [(start, 2), (start + week, None)]
    facts = spark.createDataFrame([(1, at, sold) for at, sold in seen] + [(2, start, 9), (2, None, 4)],
                                  "product_id long, collected_at timestamp_ntz, sales_estimated int")
    found = promotions.sales_around(facts)
    assert "RangeFrame" not in found._jdf.queryExecution().toString()  # such a frame adds up a whole week for every row
    assert not re.search(r"Exchange hashpartitioning\(product_id#\w+, at#", found._jdf.queryExecution().toString())  # steps aren't grouped by time first
    expected = {at: (sum(n or 0 for t, n in seen if at - week < t <= at), sum(n or 0 for t, n in seen if at < t <= at + week)) for at, _ in seen}
    rows = found.collect()
    zero = datetime(1970, 1, 1)
    assert {zero + timedelta(microseconds=r["at"]): (r.before, r.after) for r in rows if r.product_id == 1} == expected
    assert len(rows) == len(expected) + 1 and [(r.before, r.after) for r in rows if r.product_id == 2] == [(9, 0)]
