"""Analyses without exact SQL, checked against brute force or their promises."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import components, modeling, trends
from shelfwatch.operators.facts import price_facts
from shelfwatch.plans import analytics
from shelfwatch.session import cut_lineage
from shelfwatch.sources.tables import listing_states


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return price_facts(listing_states(spark, f"{data_root}/odd")).cache()


def test_components_match_union_find(spark, facts):
    pairs = {(r.product_id, r.seller_id) for r in facts.where("seller_id IS NOT NULL")
             .select("product_id", "seller_id").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_product = defaultdict(list)
    for p, s in pairs:
        by_product[p].append(s)
        find(s)
    for sellers in by_product.values():
        for s in sellers[1:]:
            a, b = find(sellers[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for s in parent:
        groups[find(s)].append(s)
    expected = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r.seller_id: (r.component, r.size) for r in components.seller_components(facts).collect()}
    assert got == expected


def test_components_follow_chains(spark):
    # seller 1 -> 2 via product 10, 2 -> 3 via product 11; seller 4 alone
    rows = [(10, 1), (10, 2), (11, 2), (11, 3), (12, 4), (13, None)]
    df = spark.createDataFrame(rows, "product_id long, seller_id long")
    got = {r.seller_id: (r.component, r.size) for r in components.seller_components(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_a_long_chain_of_sellers_needs_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "cut_lineage", lambda df: rounds.append(1) or cut_lineage(df))
    order = [(i * 37) % 1000 for i in range(1000)]
    rows = [(i, seller) for i, pair in enumerate(zip(order, order[1:])) for seller in pair]
    found = components.seller_components(spark.createDataFrame(rows, "product_id long, seller_id long"))
    assert {(r.component, r.size) for r in found.collect()} == {(0, 1000)}
    assert len(rounds) < 20


def test_forecast_matches_numpy_fit(facts):
    daily = {(r.seller_id, r.day): r.units for r in trends.daily_sales_by_seller(facts).collect()
             if r.seller_id is not None}
    end = max(day for _, day in daily)
    forecast = modeling.sales_forecast(facts, history_days=28, horizon=7).collect()
    assert forecast, "no forecast rows"
    by_seller = defaultdict(dict)
    for r in forecast:
        by_seller[r.seller_id][r.horizon] = r.units_forecast
    import datetime as dt
    for seller, horizons in by_seller.items():
        ys = np.array([daily.get((seller, end - dt.timedelta(days=27 - t)), 0) for t in range(28)], float)
        slope, intercept = np.polyfit(np.arange(28.0), ys, 1)
        for h, value in horizons.items():
            assert value == pytest.approx(max(0.0, intercept + slope * (27 + h)), abs=1e-6)


def test_quantiles_are_data_values_within_rank_bounds(facts):
    prices = defaultdict(list)
    for r in facts.where("price IS NOT NULL").select(F.to_date("collected_at").alias("d"), "price").collect():
        prices[r.d].append(r.price)
    got = trends.approx_price_quantiles(facts).collect()
    assert {r.day for r in got} == set(prices)
    for r in got:
        values = prices[r.day]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values

            def within(x):
                at_or_below = sum(1 for y in values if y <= x)
                return (q - 0.01) * n <= at_or_below <= (q + 0.01) * n + 1

            # ties can leave no price inside the rank band; otherwise one is chosen
            if any(within(x) for x in values):
                assert within(v)


def test_clusters_assign_each_product_once(spark, data_root):
    clusters = analytics.price_trajectory_clusters(spark, f"{data_root}/sf0.001")
    rows = clusters.collect()
    assert len({r.product_id for r in rows}) == len(rows)
    assert all(0 <= r.cluster < 4 for r in rows)


def test_clusters_separate_rising_from_falling(spark):
    import datetime as dt
    rows = []
    for p in range(20):
        direction = 1 if p < 10 else -1
        for d in range(10):
            price = 1000 + direction * 50 * d + p
            rows.append((p, dt.datetime(2026, 1, 1 + d, 12), price))
    df = spark.createDataFrame(rows, "product_id long, collected_at timestamp_ntz, price int").select(
        "product_id", "collected_at", F.col("price").cast("decimal(18,4)").alias("price"),
        F.lit(5).alias("stock"), F.lit(1).cast("long").alias("seller_id"), F.lit("Phone").alias("title"),
        F.lit(None).cast("decimal(18,4)").alias("original_price"), F.lit(True).alias("free_shipping"),
        F.lit("new").alias("condition"))
    got = {r.product_id: r.cluster for r in modeling.price_trajectory_clusters(df, k=2).collect()}
    rising = {got[p] for p in range(10)}
    falling = {got[p] for p in range(10, 20)}
    assert len(rising) == 1 and len(falling) == 1 and rising != falling


def test_model_matching_groups_need_two_sellers(spark):
    # listings made up for the test: one model sold by two sellers, one by a single seller
    rows = [
        (1, "Smartphone Lumora A15 5G, 512GB, 4GB RAM, Tela 6.5\", Azul", 7, 1000),
        (2, "SMARTPHONE LUMORA A15 5G, 512GB, 4GB RAM, TELA 6.5\", PRETO", 8, 990),
        (3, "Smartphone Lumora A15 5G, 256GB, 4GB RAM, Tela 6.5\", Azul", 9, 800),
    ]
    staged = spark.createDataFrame(rows, "product_id long, title string, seller_id long, price int").select(
        "product_id", "title", F.lit("Lumora").alias("brand"), F.col("price").cast("decimal(18,4)").alias("price"),
        "seller_id", F.lit("x").alias("seller_name"), F.lit("new").alias("condition"),
        F.lit(None).cast("decimal(18,4)").alias("original_price"),
        F.lit(True).alias("free_shipping"), F.lit(1).alias("stock"),
        F.lit("2026-01-01 00:00:00").cast("timestamp_ntz").alias("collected_at"))
    got = modeling.same_model_matching(staged).collect()
    assert {r.product_id for r in got} == {1, 2}
    assert {r.sellers for r in got} == {2}
