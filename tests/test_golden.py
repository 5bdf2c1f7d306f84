"""A fourteen-listing day worked out by hand, through load, models and checks.

The listings are made up for the test.  They cover a used phone, accented
and capitalised accessory words, a phone dropped by 'capa', a missing
title, a zero price, a missing seller, a change only to an unhashed field,
a return to an earlier state, a missing stock, a seller rename and a
listing without an id.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from shelfwatch.operators import loads, marts
from shelfwatch.operators.facts import price_facts

D = Decimal
ROWS = [  # product, title, price, original, discount, stock, seller, name, free shipping, hour
    (1, "Smartphone Alfa", 1000, 1200, 10, 10, 7, "Loja A", True, 10),
    (2, "Smartphone Beta USADO", 500, None, None, 4, 8, "Loja B", False, 10),
    (3, "PELÍCULA de vidro", 20, 20, 0, 99, 9, "Loja C", False, 10),
    (4, "Smartphone Alta Capacidade", 800, 800, 0, 5, 9, "Loja C", False, 10),
    (5, None, 700, 700, 0, 5, 9, "Loja C", False, 10),
    (6, "Smartphone Gama", 0, 0, 0, 3, None, None, None, 10),
    (1, "Smartphone Alfa", 900, 1200, 20, 7, 7, "Loja A", True, 11),
    (2, "Smartphone Beta USADO", 500, None, 5, 4, 8, "Loja B", False, 11),
    (6, "Smartphone Gama", 300, 0, 0, 1, None, None, None, 11),
    (1, "Smartphone Alfa", 1000, 1200, 10, 10, 7, "Loja A", True, 12),
    (2, "Smartphone Beta USADO", 500, None, None, None, 8, "Loja B2", False, 12),
    (1, "Smartphone Alfa", 1100, 1200, 0, 8, 7, "Loja A", True, 13),
    (2, "Smartphone Beta USADO", 500, None, None, 2, 8, "Loja B2", False, 13),
    (None, "Smartphone Delta", 100, 100, 0, 1, 7, "Loja A", True, 13),
]


def hour(h):
    return dt.datetime(2026, 4, 1, h)


def _dec(v):
    return None if v is None else D(v)


def test_scores_are_null_when_no_sales(spark):
    rows = [(1, 7, D(100), 0), (2, 8, D(200), 0)]
    facts = spark.createDataFrame(rows, "product_id long, seller_id long, price decimal(18,4), sales_estimated int")
    assert {r.score_normalizado for r in marts.seller_scores(facts).collect()} == {None}
