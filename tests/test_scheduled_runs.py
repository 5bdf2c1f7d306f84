"""Runs that carry on from each other, published tables, and repaired messages."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from shelfwatch.operators import loads, repairs
from shelfwatch.schemas import HISTORY_KEY
from shelfwatch.session import run_dir
from shelfwatch.sources.tables import listing_messages


def keys(df):
    return {tuple(r) for r in df.select(*HISTORY_KEY).collect()}


NOON = datetime(2026, 1, 10, 12)


def test_a_repaired_digest_is_the_one_the_collector_sends(spark, data_root):
    """Valid messages of the feed without their digest get the same one again."""
    messages = listing_messages(spark, f"{data_root}/odd")
    text = F.col("value").cast("string")
    whole = messages.where(F.is_valid_utf8(text) & text.rlike(r'"record_hash": "[0-9a-f]{64}"') & text.endswith("}"))
    sent = F.regexp_extract(text, r'"record_hash": "([0-9a-f]{64})"', 1)
    cut = whole.select("key", "partition", "offset", "timestamp", sent.alias("reason"), F.regexp_replace(text, r'"record_hash": "[0-9a-f]{64}"', '"x": 1').cast("binary").alias("value"))
    found = repairs.repaired(cut).where("repairable")
    assert found.count() > 5000
    assert found.where("record_hash <> reason").count() == 0
