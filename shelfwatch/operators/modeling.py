"""Forecasts, clusters and model matching built on the price fact.

Each step is an aggregate or a join; the only iterative learner, k-means,
is Spark ML's distributed implementation over one feature row per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.ordering import last_row
from shelfwatch.operators.trends import daily_price_snapshot, daily_sales_by_seller


def sales_forecast(facts: DataFrame, history_days: int = 28, horizon: int = 7) -> DataFrame:
    """Per seller, estimated units for each of the next ``horizon`` days.

    The model is a straight-line trend fitted by least squares to the
    seller's daily units over the last ``history_days`` days of the table,
    days without sales counting as 0, and clipped at 0 when projected.
    Only days with sales are stored: the zero days enter the fit through
    closed-form sums over the fixed window, so no seller-by-day grid is
    built.  A seller without sales in the window gets a forecast of 0.
    """
    daily = daily_sales_by_seller(facts.where(F.col("seller_id").isNotNull()))
    end = daily.agg(F.max("day").alias("_end"))
    n = float(history_days)
    t_sum = n * (n - 1) / 2
    t2_sum = (n - 1) * n * (2 * n - 1) / 6
    in_window = (daily.crossJoin(F.broadcast(end))
                 .withColumn("_t", (history_days - 1) - F.datediff("_end", "day"))
                 .withColumn("units", F.when(F.col("_t") >= 0, F.col("units")).otherwise(0)))
    fit = in_window.groupBy("seller_id").agg(
        F.sum(F.col("units").cast("double")).alias("_sy"),
        F.sum(F.col("units").cast("double") * F.col("_t")).alias("_sty"),
        F.first("_end").alias("_end"))
    slope = (F.lit(n) * F.col("_sty") - F.lit(t_sum) * F.col("_sy")) / F.lit(n * t2_sum - t_sum * t_sum)
    intercept = (F.col("_sy") - slope * F.lit(t_sum)) / F.lit(n)
    fitted = fit.select("seller_id", "_end", slope.alias("trend_per_day"), intercept.alias("_a"),
                        (F.col("_sy") / F.lit(n)).alias("mean_daily_units"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    out = fitted.select("*", steps)
    projected = F.col("_a") + F.col("trend_per_day") * (F.lit(history_days - 1) + F.col("horizon"))
    return out.select(
        "seller_id", F.date_add("_end", F.col("horizon")).alias("day"), F.col("horizon").cast("int"),
        F.greatest(projected, F.lit(0.0)).alias("units_forecast"), "trend_per_day", "mean_daily_units")


def price_path_features(facts: DataFrame) -> DataFrame:
    """Shape of each product's daily price path, relative to its first price.

    Uses the carried-forward daily snapshot, keeping days with a positive
    price; products need at least two such days.  The window that finds
    day-to-day changes is partitioned by product over calendar days, so it
    is bounded by the span of the data.
    """
    snap = daily_price_snapshot(facts).where(F.col("price") > 0)
    w = Window.partitionBy("product_id").orderBy("day")
    steps = snap.select(
        "product_id", "day", F.col("price").cast("double").alias("p"),
        F.lag("price").over(w).alias("_prev"),
        F.row_number().over(w).alias("_i"),
        F.first(F.col("price").cast("double")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_p0"))
    rel = F.col("p") / F.col("_p0") - F.lit(1.0)
    agg = steps.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.first("_p0").alias("first_price"),
        F.max_by("p", "day").alias("last_price"),
        F.max(rel).alias("max_rise_pct"), F.min(rel).alias("max_fall_pct"),
        F.regr_slope(rel, F.col("_i").cast("double")).alias("_slope"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev").cast("double") != F.col("p"))).alias("_changes"))
    return agg.where(F.col("days") >= 2).select(
        "product_id", "days", "first_price", "last_price",
        (F.col("last_price") / F.col("first_price") - 1.0).alias("change_pct"),
        "max_rise_pct", "max_fall_pct",
        (F.coalesce(F.col("_slope"), F.lit(0.0)) * (F.col("days") - 1)).alias("trend_pct"),
        (F.col("_changes") / (F.col("days") - 1)).alias("change_rate"))


PATH_FEATURES = ["change_pct", "max_rise_pct", "max_fall_pct", "trend_pct", "change_rate"]


def price_trajectory_clusters(facts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster products by the shape of their daily price paths (k-means on scaled features).

    Products with a price on fewer than two days have no path; they are in cluster -1.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = price_path_features(facts)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PATH_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(features)
    clustered = model.transform(features).select("product_id", "cluster", "days", "first_price", "last_price", *PATH_FEATURES)
    return facts.select("product_id").distinct().join(clustered, "product_id", "left").withColumn(
        "cluster", F.coalesce("cluster", F.lit(-1)).cast("int"))


# Accented letters folded to their base letter when matching model names,
# precomposed forms; decomposed marks are removed separately.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
UNACCENTED = "aaaaaeeeeiiiiooooouuuucn"

# Words that describe the listing rather than the model.
LISTING_WORDS = r"\b(smartphone|celular|destaque|usado|seminovo|novo|vitrine)\b"


def fold(text: Column) -> Column:
    """Lower case, accents removed, spaces collapsed and trimmed."""
    lowered = F.lower(text)
    bare = F.regexp_replace(F.translate(lowered, ACCENTED, UNACCENTED), r"\p{M}", "")
    return F.trim(F.regexp_replace(bare, r"\s+", " "))


def model_key(title: Column) -> Column:
    """Model name, storage and memory read from a listing title.

    The name is the text before the first comma without listing words;
    storage is the first ``<n>GB`` not followed by ``RAM`` and memory the
    ``<n>GB RAM`` figure.  Colour and other details do not enter the key.
    """
    t = fold(title)
    head = F.trim(F.regexp_replace(F.regexp_replace(F.split(t, ",")[0], LISTING_WORDS, ""), r"\s+", " "))
    storage = F.regexp_extract(t, r"(\d+)\s*(gb|tb)(?!\s*ram)", 0)
    memory = F.regexp_extract(t, r"(\d+)\s*gb\s*ram", 1)
    return F.concat_ws("|", head, F.regexp_replace(storage, r"\s", ""), memory)


def same_model_matching(staged: DataFrame) -> DataFrame:
    """Current listings of one phone model offered by two or more sellers.

    Each product is represented by its latest staged row, so one that changed
    seller is only its present seller's offer; the
    groups are summarised with one aggregate per model key and joined back,
    so no group's listings are collected together.
    """
    latest = (staged.groupBy("product_id")
              .agg(last_row(["seller_id", "title", "brand", "price", "seller_name", "collected_at"]).alias("_r"))
              .select("product_id", "_r.*").where(F.col("seller_id").isNotNull())
              .withColumn("model_key", model_key(F.col("title"))))
    groups = latest.groupBy("model_key").agg(
        F.count_distinct("seller_id").alias("sellers"), F.count_distinct("product_id").alias("products"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return (latest.join(groups.where(F.col("sellers") >= 2), "model_key")
            .select("model_key", "brand", "product_id", "seller_id", "seller_name", "title", "price",
                    "collected_at", "sellers", "products", "min_price", "max_price"))
