"""Publishing the models, running the declared checks, and the hourly run.

``publish`` builds the staging relation and the five marts from a history and
writes each to its own folder, registered as a view by name; ``publish_tables``
writes them as tables of the catalog, which every session can read.  The fact is
built from the written staging relation and the marts from the written fact, so
the history is read once per publish.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import changes, loads, marts, quality, staging
from shelfwatch.operators.facts import FACT_COLUMNS, price_facts, with_sales
from shelfwatch.session import run_dir
from shelfwatch.sources.history import open_history, read_history
from shelfwatch.sources.tables import listing_messages, listing_states, read_table

# Published relation names, in publishing order.
RELATIONS = ("stg_smartphones", "dim_sellers", "fct_smartphone_prices", "mart_sellers",
             "mart_products_price_changed", "metrics")
#: Schema of the staging relation and of the others in the catalog.
STAGING_SCHEMA, MARTS_SCHEMA = "dbt_stg", "dbt_marts"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _build(states: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """The six relations by name; ``write`` stores one under its name and reads it back."""
    staged = write(staging.stage(states), "stg_smartphones")
    facts = write(with_sales(staged).select(*FACT_COLUMNS), "fct_smartphone_prices")
    return {
        "stg_smartphones": staged,
        "dim_sellers": write(marts.seller_dimension(staged), "dim_sellers"),
        "fct_smartphone_prices": facts,
        "mart_sellers": write(marts.seller_scores(facts), "mart_sellers"),
        "mart_products_price_changed": write(marts.price_changes(facts), "mart_products_price_changed"),
        "metrics": write(marts.collection_metrics(facts), "metrics"),
    }


def publish(states: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the six relations below ``out_dir`` and register each as a view of this session."""
    published = _build(states, lambda df, name: _write(df, f"{out_dir}/{name}"))
    for name, df in published.items():
        df.createOrReplaceTempView(name)
    return published


def publish_markets(histories: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write the six relations over several marketplaces, each with a column ``market``, and register them as views.

    Ids of one marketplace mean nothing in another, so each is built by itself, into its own partition of the
    relations. Only seller scores are set against the best seller of all marketplaces.
    """
    for market, states in histories.items():
        _build(states, lambda df, name: _write(df, f"{out_dir}/{name}/market={market}"))
    reader = next(iter(histories.values())).sparkSession.read
    published = {}
    for name in RELATIONS:
        rows = reader.parquet(f"{out_dir}/{name}").drop("score_normalizado")
        published[name] = rows.select("market", *[c for c in rows.columns if c != "market"])
    published["mart_sellers"] = _write(marts.with_score(published["mart_sellers"]), f"{out_dir}/joint_scores")
    for name, df in published.items():
        df.createOrReplaceTempView(name)
    return published


def table_name(relation: str) -> str:
    """A published relation's name in the catalog, with its schema."""
    return f"{STAGING_SCHEMA if relation.startswith('stg_') else MARTS_SCHEMA}.{relation}"


def publish_tables(states: DataFrame, location: str | None = None) -> dict[str, DataFrame]:
    """Write the six relations as tables of the catalog, each in place of its earlier version.

    Missing schemas are created, below ``location`` if given, else in the warehouse.  A relation is away
    while its new version is being written, so readers should come between publications.
    """
    spark = states.sparkSession
    for schema in (STAGING_SCHEMA, MARTS_SCHEMA):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}" + (f" LOCATION '{location}/{schema}'" if location else ""))

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.format("parquet").mode("overwrite").saveAsTable(table_name(name))
        return spark.table(table_name(name))

    return _build(states, write)


def published_rows(spark: SparkSession) -> dict[str, int]:
    """Rows of each relation as a new session finds them by name."""
    reader = spark.newSession()
    return {name: reader.table(table_name(name)).count() for name in RELATIONS}


def row_counts(published: dict[str, DataFrame]) -> DataFrame:
    """(relation, rows) for each published relation; counts read from the written files."""
    spark = next(iter(published.values())).sparkSession
    rows = [(name, published[name].count()) for name in RELATIONS]
    return spark.createDataFrame(rows, "relation string, rows bigint")


def checks(published: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Run the eight declared checks on published relations and write the report.

    Failures are reported, never raised, so publishing is not blocked.
    """
    report = quality.check_report(published["stg_smartphones"], published["dim_sellers"],
                                  published["fct_smartphone_prices"])
    return _write(report, f"{out_dir}/check_report")


def publish_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish staging and the five marts; one row count per relation."""
    return row_counts(publish(listing_states(spark, tables_dir), run_dir(spark, "publish")))


def check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight declared checks over models built from the history, written as a table."""
    states = listing_states(spark, tables_dir)
    staged = staging.stage(states)
    published = {"stg_smartphones": staged, "dim_sellers": marts.seller_dimension(staged),
                 "fct_smartphone_prices": price_facts(states)}
    return checks(published, run_dir(spark, "checks"))


def hourly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the hour's messages, publish the models, then run and write the checks."""
    out = run_dir(spark, "hourly")
    loads.load_messages(spark, listing_messages(spark, tables_dir), f"{out}/history", f"{out}/rejects",
                        seed=listing_states(spark, tables_dir))
    published = publish(read_history(spark, f"{out}/history"), f"{out}/models")
    return checks(published, out).select("model", "column", "check", F.col("failures"))


def republish_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the models as tables, load the messages, and publish again; rows by name after each publication."""
    out = run_dir(spark, "republish")
    publish_tables(open_history(spark, f"{out}/history", listing_states(spark, tables_dir)), out)
    before = published_rows(spark)
    loads.load_messages(spark, listing_messages(spark, tables_dir), f"{out}/history", f"{out}/rejects")
    publish_tables(read_history(spark, f"{out}/history"), out)
    after = published_rows(spark)
    rows = [(*table_name(name).split("."), before[name], after[name]) for name in RELATIONS]
    return spark.createDataFrame(rows, "schema string, relation string, rows_before bigint, rows_after bigint")


def mart_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the models, load the messages, publish again, and write which mart rows are new or changed."""
    out = run_dir(spark, "changes")
    before = publish(open_history(spark, f"{out}/history", listing_states(spark, tables_dir)), f"{out}/models/version=1")
    loads.load_messages(spark, listing_messages(spark, tables_dir), f"{out}/history", f"{out}/rejects")
    after = publish(read_history(spark, f"{out}/history"), f"{out}/models/version=2")
    return _write(changes.mart_changes(before, after), f"{out}/changes")


def publish_marketplaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the models over both marketplaces; returns the joint seller scores."""
    histories = {name: read_table(spark, tables_dir, name) for name in ("listing_states", "market_offers")}
    return publish_markets(histories, run_dir(spark, "markets"))["mart_sellers"]
