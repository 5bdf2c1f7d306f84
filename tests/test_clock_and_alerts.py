"""Times read alike in every session zone, and price alerts across batches."""

from __future__ import annotations

import json
from datetime import datetime
from shelfwatch.schemas import MESSAGE_SCHEMA
from shelfwatch.streaming.monitors import price_alert_batch, read_alerts


def test_price_alerts_pass_over_copies_and_place_late_messages(spark, tmp_path):
    """Messages made up for this test: (minute of arrival, collection minute, price)."""

    def batch(number: int, *messages: tuple[int, int, float | None]) -> None:
        rows = []
        for minute, collected, price in messages:
            value = {"product_id": 1, "record_hash": f"{collected}", "collected_at": f"2026-01-01T00:{collected:02d}:00", "price": price}
            row = {"key": b"1", "value": json.dumps(value).encode(), "partition": 0, "offset": minute,
                   "timestamp": datetime(2026, 1, 1, 1, minute)}
            rows.append(tuple(row.get(f.name) for f in MESSAGE_SCHEMA))
        price_alert_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), number, f"{tmp_path}/alerts", f"{tmp_path}/priced")

    def alerts() -> list[tuple[int, int, int]]:
        found = read_alerts(spark, f"{tmp_path}/alerts").select("offset", "old_price", "new_price").collect()
        return sorted((r.offset, int(r.old_price), int(r.new_price)) for r in found)

    batch(0, (1, 1, 10.0), (2, 2, None), (3, 3, 12.0))
    assert alerts() == [(3, 10, 12)]
    batch(1, (4, 1, 10.0), (5, 5, 12.0), (7, 7, 15.0))  # the first is a copy of the very first message
    batch(1, (4, 1, 10.0), (5, 5, 12.0), (7, 7, 15.0))  # a replay changes nothing
    assert alerts() == [(3, 10, 12), (7, 12, 15)]
    batch(2, (6, 6, 11.0), (8, 8, 15.0))  # the first is read late; its predecessor cost 12, and the next message follows it
    assert alerts() == [(3, 10, 12), (6, 12, 11), (7, 11, 15)]
    batch(3, (2, 9, 12.0))  # read late, and the change to 12 came with it
    assert alerts() == [(2, 10, 12), (6, 12, 11), (7, 11, 15)]
    # what tells copies apart stays short, since every batch is compared with all earlier ones
    assert {len(r.text_mark) for r in spark.read.parquet(f"{tmp_path}/priced").collect()} == {16}
