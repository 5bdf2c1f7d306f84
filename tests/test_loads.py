"""Loading laws: replays add nothing, batch splits do not matter, refreshes equal rebuilds."""

from __future__ import annotations

import re
import tempfile
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.operators import loads
from shelfwatch.operators.facts import price_facts
from shelfwatch.session import run_dir
from shelfwatch.sources.tables import listing_states


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


KEY_COLS = ["product_id", "record_hash", "price", "stock", "seller_id", "collected_at"]


def test_current_table_does_not_depend_on_batches(spark, data_root):
    states = listing_states(spark, f"{data_root}/odd")
    whole = loads.upsert_current(None, states, states)
    stamp = states.select(F.percentile_approx("collected_at", 0.5).alias("t")).first().t
    first = states.where(F.col("collected_at") < stamp)
    second = states.where(F.col("collected_at") >= stamp)
    partial = loads.upsert_current(None, first, first)
    merged = loads.upsert_current(partial, second, states)
    again = loads.upsert_current(merged, second, states)
    cols = whole.columns
    assert rows(merged, cols) == rows(whole, cols) == rows(again, cols)
