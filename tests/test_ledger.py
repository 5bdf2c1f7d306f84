"""The ledger of offsets read: order, batches and repetitions don't matter."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from shelfwatch.schemas import MESSAGE_SCHEMA
from shelfwatch.session import run_dir
from shelfwatch.streaming import ledger

START = datetime(2026, 1, 1)


def test_any_order_and_division_gives_the_same_spans(spark, monkeypatch):
    monkeypatch.setattr(ledger, "_BLOCK", 16)
    rng = random.Random(1)
    offsets = [(p, o) for p in (0, 1) for o in range(100) if o not in (0, 31, 32, 70)]
    for trial in range(2):
        order = offsets + rng.sample(offsets, 20)
        rng.shuffle(order)
        path = f"{run_dir(spark, 'test-ledger')}/ledger"
        for number, at in enumerate(range(0, len(order), 60)):
            rows = [(None, b"{}", "listings", p, o, START + timedelta(minutes=o), 0) for p, o in order[at : at + 60]]
            batch = spark.createDataFrame(rows, MESSAGE_SCHEMA)
            fresh = {(r["partition"], r.offset) for r in ledger.unread(batch, ledger.last_version(spark, path, number)).collect()}
            assert fresh == set(order[at : at + 60]) - set(order[:at])
            for _ in range(1 + trial):  # a replayed batch changes nothing
                ledger.note_batch(batch, number, path)
        found = sorted(tuple(r)[1:6] for r in ledger.read_ledger(spark, path).collect())
        assert found == [(p, a, b, b - a + 1, gap) for p in (0, 1) for a, b, gap in ((1, 30, 0), (33, 69, 2), (71, 99, 1))]
