"""Readers for the landed input tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.schemas import HISTORY_SCHEMA, MESSAGE_SCHEMA, PAGE_ROW_SCHEMA

_SCHEMAS = {
    "listing_states": HISTORY_SCHEMA,
    "listing_messages": MESSAGE_SCHEMA,
    "catalog_pages": PAGE_ROW_SCHEMA,
    "market_offers": HISTORY_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``tables_dir`` (``<dir>/<name>.parquet``)."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def listing_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_states")


def listing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_messages")


def catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_pages")
