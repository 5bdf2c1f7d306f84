"""Late partitions, repeated publishing, strict JSON, tied prices and sellers that changed."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import loads, modeling, trends
from shelfwatch.schemas import MESSAGE_SCHEMA
from shelfwatch.session import run_dir
from shelfwatch.sources import messages as msg

NOON = datetime(2026, 1, 10, 12)


def message(value: str, offset: int = 0, partition: int = 0, at: datetime = NOON):
    return (b"1", value.encode(), "listings", partition, offset, at, 0)


@pytest.mark.parametrize("value, malformed", [
    ('{"product_id": 2}', False), ('\n\t{"product_id": 2} \n', False), ('{"product_id": 1, "product_id": 2}', False),
    ('{"product_id": 2} trailing', True), ('{"product_id": 2}] trailing', True), ('{"product_id": 2}, {}] x', True), ('{"product_id": 2}, {}', True), ("{'product_id': 2}", True), ("[1]", True),
    ('{"product_id": ', True), ("", True), ("2", True)])
def test_a_value_is_one_json_object(spark, value, malformed):
    row = msg.decode_messages(spark.createDataFrame([message(value)], MESSAGE_SCHEMA)).first()
    assert (row.malformed, row.product_id) == (malformed, None if malformed else 2)


@pytest.mark.parametrize("value, expected", [
    ("12", 12), ("12.0", 12), ("1.2e1", 12), ('"12"', 12), ("-3", -3), ('"12.0"', None), ('" 7 "', None), ("12.5", None), ("true", None),
    ('"10+"', None), ("[1]", None), ("99999999999999999999", None), ("null", None)])
def test_integers_are_whole_numbers_or_texts_of_digits(spark, value, expected):
    row = msg.decode_messages(spark.createDataFrame([message(f'{{"product_id": {value}}}')], MESSAGE_SCHEMA)).first()
    assert (row.product_id, row.cast_errors) == (expected, [] if expected or value == "null" else ["product_id"])
    assert row.has_product_id == (value != "null")


def test_quantiles_of_tied_prices(spark):
    rows = [(NOON, Decimal(10))] * 40 + [(NOON, Decimal(20))] * 60
    found = trends.approx_price_quantiles(spark.createDataFrame(rows, "collected_at timestamp_ntz, price decimal(18,4)")).first()
    assert (found.p50, found.p90, found.n) == (20, 20, 100)


def test_a_product_that_changed_seller_is_one_offer(spark):
    columns = ("product_id long, seller_id long, title string, brand string, price decimal(18,4), original_price decimal(18,4), "
               "stock int, free_shipping boolean, condition string, seller_name string, collected_at timestamp_ntz")
    offer = lambda product, seller, hour: (product, seller, "Smartphone Uno 5, 128GB, 8GB RAM", "Uno", Decimal(9), None, 1, True,
                                           "new", f"s{seller}", NOON + timedelta(hours=hour))
    alone = spark.createDataFrame([offer(1, 1, 0), offer(1, 2, 1)], columns)
    assert modeling.same_model_matching(alone).count() == 0
    both = modeling.same_model_matching(alone.union(spark.createDataFrame([offer(2, 3, 0)], columns)))
    assert {(r.product_id, r.seller_id) for r in both.collect()} == {(1, 2), (2, 3)}


def test_every_seller_has_a_forecast_and_every_product_a_cluster(spark, data_root):
    from shelfwatch.plans import analytics

    facts = spark.read.parquet(f"{data_root}/sf0.01/listing_states.parquet")
    clusters = analytics.price_trajectory_clusters(spark, f"{data_root}/sf0.01")
    assert clusters.count() == clusters.select("product_id").distinct().count()
    assert clusters.where(F.col("cluster").isNull()).count() == 0 < facts.count()
    forecast = analytics.sales_forecast(spark, f"{data_root}/sf0.01")
    sold = analytics.daily_sales_by_seller(spark, f"{data_root}/sf0.01").where("seller_id is not null")
    assert forecast.select("seller_id").distinct().count() == sold.select("seller_id").distinct().count()
