"""Queries over landed catalog pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources import pages as pg
from shelfwatch.sources.tables import catalog_pages


def _items(spark, tables_dir):
    return pg.explode_items(pg.parse_pages(catalog_pages(spark, tables_dir)))


def catalog_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item on a kept page, with its id as text."""
    return pg.catalog_items(_items(spark, tables_dir))


def flatten_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 listing fields of every kept item."""
    return pg.flatten_items(_items(spark, tables_dir)).drop("item")


def listing_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector's state digest of every kept item."""
    flat = pg.with_item_fingerprint(pg.flatten_items(_items(spark, tables_dir)))
    return flat.select("crawl_id", "page_number", "position", "product_id", "record_hash")


def ingestion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: pages and items landed and kept against the advertised totals."""
    pages = catalog_pages(spark, tables_dir)
    return pg.ingestion_counts(pages, pg.parse_pages(pages))
