"""Prices of sellers who offer the same phone model on the same day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.ordering import last_row
from shelfwatch.operators.staging import drop_accessories
from shelfwatch.session import cut_lineage

#: A title's model, storage and memory, once it is lower-cased with single spaces.
PHONE_TITLE = r"^(?:smartphone|celular) ([^,]+), ([0-9]+)gb, ([0-9]+)gb ram"
MATCH = ["model", "storage_gb", "memory_gb", "condition"]
OFFER = [*MATCH, "seller_id", "price", "stock"]


def with_phone_model(listings: DataFrame) -> DataFrame:
    """Listings whose title names a phone model, with ``model``, ``storage_gb`` and ``memory_gb``."""
    title = F.trim(F.regexp_replace(F.lower("title"), r"\s+", " "))

    def part(group: int) -> Column:
        return F.regexp_extract(title, PHONE_TITLE, group)

    return listings.where(title.rlike(PHONE_TITLE)).withColumns({
        "model": part(1), "storage_gb": part(2).try_cast("int"), "memory_gb": part(3).try_cast("int")})


def standing_offers(listings: DataFrame, span: DataFrame, days: int = 7, values: list[str] = OFFER) -> DataFrame:
    """The ``values`` of each product's last listing at the end of each ``day``, unless older than ``days`` by then.

    ``span`` is one row with the ``last`` day. Rows are reduced to one per product and day
    first; each of those then stands until the product's next one, so it makes at most ``days`` rows.
    """
    daily = listings.groupBy("product_id", F.to_date("collected_at").alias("since")).agg(
        last_row(values).alias("_r")).select("product_id", "since", "_r.*")
    following = F.lead("since").over(Window.partitionBy("product_id").orderBy("since"))
    # ages count from the next midnight, so a listing's own day is the first of ``days``
    until = F.least(F.date_add("since", days - 1), F.date_sub("following", 1), F.col("last"))
    ranged = daily.withColumn("following", following).crossJoin(F.broadcast(span))
    return ranged.withColumn("day", F.explode(F.sequence("since", until))).drop("since", "following", "last")


def seller_price_position(listings: DataFrame) -> DataFrame:
    """Each seller's lowest price of a phone model on a day against the lowest of all sellers.

    A model is matched by name, storage, memory and condition. Only days on which two sellers or more
    offer it are reported. Prices are reduced to one per seller before sellers are ranked.
    """
    span = listings.agg(F.to_date(F.max("collected_at")).alias("last"))
    standing = standing_offers(with_phone_model(drop_accessories(listings)), span)
    offers = standing.where("price > 0 and (stock is null or stock <> 0) and seller_id is not null")
    lowest = offers.groupBy(*MATCH, "day", "seller_id").agg(F.min("price").alias("price"))
    match = Window.partitionBy(*MATCH, "day")
    ranked = lowest.withColumns({
        "best_price": F.min("price").over(match), "rank": F.rank().over(match.orderBy("price")),
        "sellers": F.count("*").over(match)})
    gap = (F.col("price") - F.col("best_price")).cast("double") / F.col("best_price").cast("double")
    return ranked.where("sellers >= 2").select(
        *MATCH, "day", "seller_id", "price", "best_price", gap.alias("gap_pct"), "rank", "sellers")


def price_followers(positions: DataFrame, days: int = 3) -> DataFrame:
    """How often a seller cuts a model's price within ``days`` of another seller's cut.

    ``positions`` are rows of ``seller_price_position``. A chance is a day on which the leader cuts and the
    follower, who offers the model too, doesn't. ``usual_share`` is how often the follower cuts within ``days`` of
    any day without a cut. Only cuts are matched with the other sellers of that model and day.
    """
    own = Window.partitionBy(*MATCH, "seller_id").orderBy(F.unix_date("day"))
    cut = F.coalesce(F.col("price") < F.max("price").over(own.rangeBetween(-1, -1)), F.lit(False))
    soon = F.coalesce(F.max("cut").over(own.rangeBetween(1, days)), F.lit(False))
    rows = cut_lineage(positions.withColumn("cut", cut).select(*MATCH, "day", "seller_id", "cut", soon.cast("int").alias("followed")))
    cuts = rows.where("cut").select(*[F.col(c).alias(f"_{c}") for c in (*MATCH, "day")], F.col("seller_id").alias("leader_id"))
    others = rows.where("not cut").withColumnRenamed("seller_id", "follower_id")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*MATCH, "day")]
    pairs = others.join(cuts, same).groupBy("leader_id", "follower_id").agg(
        F.count("*").alias("chances"), F.sum("followed").alias("followed"), F.avg("followed").alias("share"))
    usual = others.groupBy("follower_id").agg(F.avg("followed").alias("usual_share"))
    return pairs.join(usual, "follower_id").select("leader_id", "follower_id", "chances", "followed", "share", "usual_share")
