"""Reports over the stored listing history.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.text import condition_of
from shelfwatch.operators import facts as fct
from shelfwatch.operators import audits, insights, marts, quality, staging
from shelfwatch.sources.tables import listing_states


def _facts(spark, tables_dir):
    return fct.price_facts(listing_states(spark, tables_dir))


def accessory_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows that are phones: accessories and untitled rows dropped."""
    return staging.drop_accessories(listing_states(spark, tables_dir))


def accessory_word_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each word of the accessory filter drops, by catalog category."""
    return audits.accessory_words(listing_states(spark, tables_dir))


def listing_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored listing classified new or used from its title."""
    return listing_states(spark, tables_dir).select(
        "product_id", "record_hash", "title", condition_of("title").alias("condition"))


def staged_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging relation."""
    return staging.stage(listing_states(spark, tables_dir))


def previous_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with the stock of the product's previous row."""
    staged = staging.stage(listing_states(spark, tables_dir))
    return fct.with_previous_stock(staged).select(
        "product_id", "collected_at", "seller_id", "price", "stock", "prev_stock")


def price_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price fact with estimated units sold."""
    return _facts(spark, tables_dir)


def seller_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.seller_dimension(staging.stage(listing_states(spark, tables_dir)))


def repriced_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.repriced_products(_facts(spark, tables_dir))


def repriced_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.repriced_history(_facts(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.price_changes(_facts(spark, tables_dir))


def seller_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.seller_totals(_facts(spark, tables_dir))


def seller_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.seller_scores(_facts(spark, tables_dir))


def collection_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.collection_metrics(_facts(spark, tables_dir))


def _models(spark, tables_dir):
    states = listing_states(spark, tables_dir)
    staged = staging.stage(states)
    return staged, marts.seller_dimension(staged), fct.price_facts(states)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged, dim, facts = _models(spark, tables_dir)
    return quality.not_null_failures(staged, dim, facts)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged, dim, _ = _models(spark, tables_dir)
    return quality.unique_failures(staged, dim)


def check_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, dim, facts = _models(spark, tables_dir)
    return quality.relationship_failures(facts, dim)


def price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.price_summary(_facts(spark, tables_dir))


def price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.price_trend(_facts(spark, tables_dir))


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.price_histogram(_facts(spark, tables_dir))


def top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = listing_states(spark, tables_dir)
    dim = marts.seller_dimension(staging.stage(states))
    return insights.top_sellers(marts.seller_scores(fct.price_facts(states)), dim)


def shipping_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.shipping_effect(_facts(spark, tables_dir))


def discount_sales_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.discount_sales_correlation(_facts(spark, tables_dir))


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.calendar(_facts(spark, tables_dir))


def brand_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.brand_price_trend(_facts(spark, tables_dir))


def condition_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.condition_price_gap(_facts(spark, tables_dir))


def seller_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.seller_state_summary(fct.fact_wide(listing_states(spark, tables_dir)))
