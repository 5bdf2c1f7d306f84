"""Periodic runs against brute force, on texts made up here."""

from __future__ import annotations

import random

from shelfwatch.llm import repetitions


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            run = words[start : stop + period]
            smaller = any(all(a == b for a, b in zip(run, run[p:])) for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "\ta\n\na  a a a a\x0b", "a\x1cb " * 5, "é è " * 4, "x y z " * 3]
    for _ in range(400):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcde") for _ in range(rng.randint(1, 90))]
        if rng.random() < 0.6:
            begin, period = rng.randrange(len(words)), rng.randint(1, 25)
            words = [w if i < begin else words[begin + (i - begin) % period] for i, w in enumerate(words)]
        texts.append(" ".join(words))
    return texts + texts[-5:]


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period string").repartition(3)
    found = docs.withColumn("runs", repetitions.periodic_runs("text")).withColumn("kept", repetitions.collapsed("text", "runs"))
    for _, text, _, runs, kept in found.collect():
        words = [w for w in (text or "").replace("\x0b", " ").split(" ")] if "\x1c" in (text or "") else (text or "").split()
        words = [w for w in words if w]
        expected = brute_force(words)
        assert [tuple(r) for r in runs] == expected, text
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [w for w in kept.split(" " if "\x1c" in kept else None) if w] == [w for i, w in enumerate(words) if i not in dropped]


def test_very_long_texts(spark):
    rng = random.Random(6)
    passage = [f"w{rng.randrange(10**6)}" for _ in range(5000)]
    texts = [("a b " * 400_000,), (" ".join(passage * 5 + ["end"]),), ("word" * 500_000,)]
    runs = spark.createDataFrame(texts, "text string").select(repetitions.periodic_runs("text")).collect()
    assert [[tuple(r) for r in own] for own, in runs] == [[(0, 800_000, 2)], [(0, 25_000, 5000)], []]


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(repetitions.periodic_runs("text")).count() == 0
