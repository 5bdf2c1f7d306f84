"""Sales, price and seller analyses over the stored history.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import components, discounts, modeling, offers, price_levels, promotions, restatements, staging, trends
from shelfwatch.operators.facts import price_facts
from shelfwatch.sources.tables import listing_states, read_table


def _facts(spark, tables_dir):
    return price_facts(listing_states(spark, tables_dir))


def daily_sales_by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated units and revenue per seller per day."""
    return trends.daily_sales_by_seller(_facts(spark, tables_dir))


def daily_sales_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated units and revenue per brand per day."""
    return trends.daily_sales_by_brand(_facts(spark, tables_dir))


def seller_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's share of the day's estimated units."""
    return trends.seller_market_share(trends.daily_sales_by_seller(_facts(spark, tables_dir)))


def price_drop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive fact rows where a product's price fell by ten percent or more."""
    return trends.price_drop_events(_facts(spark, tables_dir))


def top_price_drops_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five deepest price drops of each day."""
    return trends.top_price_drops_daily(trends.price_drop_events(_facts(spark, tables_dir)))


def stockout_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments when a product sells out."""
    return trends.stockout_events(_facts(spark, tables_dir))


def restock_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where a product's stock rose, and by how much."""
    return trends.restock_events(_facts(spark, tables_dir))


def daily_price_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day price and stock of every product, carried forward."""
    return trends.daily_price_snapshot(_facts(spark, tables_dir))


def rolling_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling mean price per product on each day it was observed."""
    return trends.rolling_avg_price(_facts(spark, tables_dir))


def price_change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each product's price changes between consecutive fact rows."""
    return trends.price_change_frequency(_facts(spark, tables_dir))


def delisted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products not seen for a week before the latest collection."""
    return trends.delisted_products(listing_states(spark, tables_dir))


def new_products_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products first seen on each day, accessories counted apart."""
    return trends.new_products_per_day(listing_states(spark, tables_dir))


def seller_rename_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's names with when each was first and last seen."""
    return trends.seller_rename_history(listing_states(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 90th-percentile price."""
    return trends.approx_price_quantiles(_facts(spark, tables_dir))


def price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose price is missing, zero, or far from the product's median."""
    return trends.price_anomalies(_facts(spark, tables_dir))


def seller_transfer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers grouped into components by the products that passed between them."""
    return components.seller_components(_facts(spark, tables_dir))


def discount_sales_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line fit of estimated units on the discount fraction."""
    return trends.discount_sales_regression(_facts(spark, tables_dir))


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's estimated units for the next seven days, from a 28-day trend."""
    return modeling.sales_forecast(_facts(spark, tables_dir))


def price_trajectory_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products clustered by the shape of their daily price paths."""
    return modeling.price_trajectory_clusters(_facts(spark, tables_dir))


def same_model_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings by different sellers that offer the same phone model."""
    return modeling.same_model_matching(staging.stage(listing_states(spark, tables_dir)))


def promotion_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold in the week after a product's price drops against the week before."""
    facts = _facts(spark, tables_dir)
    return promotions.promotion_lift(facts, trends.price_drop_events(facts))


def seller_price_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's price of a phone model against the day's cheapest offer of the same model."""
    return offers.seller_price_position(read_table(spark, tables_dir, "market_offers"))


def daily_sales_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's estimated sales as they stood at its end, and what rows stored later changed."""
    return restatements.daily_sales_restatement(listing_states(spark, tables_dir))


def inflated_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounted listings whose crossed-out price is above any price of the 30 days before."""
    return discounts.inflated_discounts(_facts(spark, tables_dir))


def phone_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price level of the phones of each marketplace, which products that come and go don't move."""
    def index(market: str) -> DataFrame:
        levels = price_levels.price_index(price_facts(read_table(spark, tables_dir, market)))
        return levels.select(F.lit(market).alias("market"), "*")

    return index("listing_states").unionByName(index("market_offers"))


def launch_price_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What new phones still cost of their launch price, by brand and weeks since launch."""
    return price_levels.launch_price_decay(_facts(spark, tables_dir))


def price_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sellers cut prices soon after which others."""
    return offers.price_followers(seller_price_position(spark, tables_dir))
