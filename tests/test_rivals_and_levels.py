"""Price levels, launches, followers, outages and mart changes against plain loops."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from shelfwatch.operators import changes, offers, outages, price_levels, trends
from shelfwatch.operators.facts import price_facts
from shelfwatch.plans import models
from shelfwatch.schemas import HISTORY_SCHEMA
from shelfwatch.sources.tables import listing_states, read_table
from tests.test_analyses_over_time import is_phone, made_up_states

ONE_DAY = timedelta(days=1)


@pytest.fixture(params=["odd", "sf0.01"])
def tables(data_root, request):
    return f"{data_root}/{request.param}"


def recent(facts):
    """Price above 0 by product and day, where the snapshot's row is at most a week older than the day's end."""
    found = defaultdict(dict)
    for r in trends.daily_price_snapshot(facts).collect():
        if r.price and r.price > 0 and (r.day - r.as_of.date()).days < 7:
            found[r.product_id][r.day] = float(r.price)
    return found


def test_price_index_equals_a_plain_loop(spark, tables):
    facts = price_facts(read_table(spark, tables, "market_offers"))
    prices, level, previous = recent(facts), 100.0, None
    found = sorted(price_levels.price_index(facts).collect(), key=lambda r: r.day)
    days = [r.collected_at.date() for r in facts.select("collected_at").collect()]
    assert (found[0].day, found[-1].day, len(found)) == (min(days), max(days), (max(days) - min(days)).days + 1)
    for r in found:
        moves = [math.log(own[r.day] / own[r.day - ONE_DAY]) for own in prices.values() if r.day in own and r.day - ONE_DAY in own]
        change = math.exp(statistics.fmean(moves)) if moves else None
        level *= change or 1
        assert r.products == len(moves) and r.price_index == pytest.approx(level)
        assert r.change == (None if change is None else pytest.approx(change))


def test_launch_price_decay_equals_a_plain_loop(spark, tables):
    facts = price_facts(listing_states(spark, tables))
    rows = facts.select("product_id", "collected_at", "brand", "condition", "stock", "title", "price").collect()
    opening = sorted({r.collected_at.date() for r in rows})[:7][-1]
    first = {}
    for r in sorted(rows, key=lambda r: (r.collected_at, r.stock is None, -(r.stock or 0), r.title, r.price is None, r.price)):
        first.setdefault(r.product_id, r)
    expected = defaultdict(list)
    for product, own in recent(facts).items():
        launch = first[product].collected_at.date()
        if first[product].condition == "new" and launch > opening and launch in own:
            for day, price in own.items():
                if (day - launch).days % 7 == 0:
                    expected[first[product].brand, (day - launch).days // 7].append(price / own[launch])
    found = {(r.brand, r.week): (r.products, r.median_ratio, r.cheaper_share) for r in price_levels.launch_price_decay(facts).collect()}
    assert found == {k: (len(v), pytest.approx(statistics.median(v)), pytest.approx(sum(x < 1 for x in v) / len(v))) for k, v in expected.items()}


def test_price_followers_equal_a_plain_loop(spark, tables):
    positions = offers.seller_price_position(read_table(spark, tables, "market_offers"))
    price = {((r.model, r.storage_gb, r.memory_gb, r.condition), r.seller_id, r.day): r.price for r in positions.collect()}
    cuts = {k for k, p in price.items() if p < price.get((k[0], k[1], k[2] - ONE_DAY), p)}
    leaders, usual, pairs = defaultdict(set), defaultdict(list), defaultdict(list)
    for match, seller, day in cuts:
        leaders[match, day].add(seller)
    for match, seller, day in price.keys() - cuts:
        followed = any((match, seller, day + k * ONE_DAY) in cuts for k in (1, 2, 3))
        usual[seller].append(followed)
        for leader in leaders[match, day]:
            pairs[leader, seller].append(followed)
    found = {(r.leader_id, r.follower_id): tuple(r)[2:] for r in offers.price_followers(positions).collect()}
    assert found == {k: (len(v), sum(v), pytest.approx(sum(v) / len(v)), pytest.approx(statistics.fmean(usual[k[1]]))) for k, v in pairs.items()}


def plain_outages(rows):
    """Outages by (product, start), from rows of dicts."""
    rows = [r for r in rows if is_phone(r["title"])]
    latest, products, expected = max(r["collected_at"] for r in rows), defaultdict(list), {}
    for r in rows:
        products[r["product_id"]].append(r)
    for product, own in products.items():
        null_last = lambda v: (v is None, v or 0)
        own.sort(key=lambda r: (r["collected_at"], r["stock"] is None, -(r["stock"] or 0), r["title"], *(
            null_last(r[c]) for c in ("price", "original_price", "seller_id", "free_shipping", "condition"))))
        sold = [0] + [max(a["stock"] - b["stock"], 0) if None not in (a["stock"], b["stock"]) else 0 for a, b in zip(own, own[1:])]
        known = None
        for i, r in enumerate(own):
            if r["stock"] == 0 and known:
                start = r["collected_at"]
                end = next((o["collected_at"] for o in own[i:] if o["stock"]), None)
                hours = ((end or latest) - start) / timedelta(hours=1)
                rate = sum(n for n, o in zip(sold, own) if start - timedelta(days=7) < o["collected_at"] <= start)
                lost = hours * rate / 168
                expected[product, start] = (r["seller_id"], end, pytest.approx(hours), pytest.approx(lost),
                                            None if r["price"] is None else pytest.approx(lost * float(r["price"])))
            known = known if r["stock"] is None else r["stock"]
    return expected


def by_start(found):
    rows = found.collect()
    result = {(r.product_id, r.started_at): (r.seller_id, r.ended_at, r.hours, r.lost_units, r.lost_revenue) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_outages_equal_a_plain_loop_and_ignore_copies(spark, seed):
    rows = made_up_states(seed)
    full = [{f.name: r.get(f.name) for f in HISTORY_SCHEMA} for r in rows]
    states = spark.createDataFrame([tuple(r.values()) for r in full], HISTORY_SCHEMA)
    expected = plain_outages(full)
    assert expected and by_start(outages.stockout_losses(states)) == expected
    assert by_start(outages.stockout_losses(states.union(states))) == expected


def test_outages_compare_only_rows_that_can_change_them(spark, monkeypatch):
    """Rows made up for this test: a stock seen every hour, mostly unchanged, and at times unknown."""
    stocks = [5] * 40 + [3, None, 0, 0, None, 0] + [0] * 40 + [None, 2, None, None, 0, None]
    seen = [{"product_id": 1, "record_hash": str(i), "title": "Celular", "stock": stock, "price": Decimal(9), "seller_id": 4,
             "collected_at": datetime(2026, 1, 1) + timedelta(hours=i)} for i, stock in enumerate(stocks)]
    full = [{f.name: r.get(f.name) for f in HISTORY_SCHEMA} for r in seen]
    states, read = spark.createDataFrame([tuple(r.values()) for r in full], HISTORY_SCHEMA), []

    def counted(step):
        return lambda rows, *args: read.append(rows.count()) or step(rows, *args)

    for name in ("neighbour_values", "sales_around"):
        monkeypatch.setattr(outages, name, counted(getattr(outages, name)))
    found = by_start(outages.stockout_losses(states))
    assert found == plain_outages(full) and len(found) == 2
    assert max(read) < 10


def test_changed_rows_tell_null_keys_and_near_doubles(spark):
    kind = "id long, b double, a string"
    old = spark.createDataFrame([(None, 1.0, "x"), (1, 1.0, None), (2, 3.0, "y"), (3, None, "z"), (4, 0.0, "w")], kind)
    new = spark.createDataFrame([(None, 2.0, "y"), (1, 1.0 + 1e-15, None), (2, 3.0, None), (3, 0.0, "z"), (4, 0.0, "w"), (5, None, None)], kind)
    found = {r.id: (r.change, r.changed_columns) for r in changes.changed_rows(old, new, "id").collect()}
    assert found == {None: ("changed", ["a", "b"]), 2: ("changed", ["a"]), 3: ("changed", ["b"]), 5: ("added", [])}
    assert changes.changed_rows(new, new, "id").count() == 0


def test_mart_changes_lead_from_the_first_version_to_the_second(spark, data_root):
    found = models.mart_change_feed(spark, f"{data_root}/odd").collect()
    first = models.publish(listing_states(spark, f"{data_root}/odd"), models.run_dir(spark, "test"))
    assert {r.relation for r in found} == set(changes.MART_KEYS)
    for relation, key in changes.MART_KEYS.items():
        known = {r[key] for r in first[relation].collect()}
        rows = [r for r in found if r.relation == relation]
        assert len({r[key] for r in rows}) == len(rows)
        assert all((r.change == "changed") == (r[key] in known) == bool(r.changed_columns) for r in rows)


def test_joint_models_equal_those_of_each_marketplace(spark, tables):
    joint = models.publish_marketplaces(spark, tables).collect()
    best = max(r.receita_esperada for r in joint if r.receita_esperada is not None)
    assert all(r.score_normalizado == (None if r.receita_esperada is None else pytest.approx(r.receita_esperada / best)) for r in joint)
    views = {name: spark.table(name).collect() for name in models.RELATIONS}
    for market in ("listing_states", "market_offers"):
        alone = models.publish(read_table(spark, tables, market), models.run_dir(spark, "test"))
        for name, rows in views.items():
            columns = [c for c in alone[name].columns if c != "score_normalizado"]
            values = lambda rows: Counter(tuple(f"{r[c]:.9g}" if isinstance(r[c], float) else r[c] for c in columns) for r in rows)
            assert values(r for r in rows if r.market == market) == values(alone[name].collect())
