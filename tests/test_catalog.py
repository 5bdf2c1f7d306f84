"""Catalog pages: stop rules and the collector's fingerprint, against plain Python."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from shelfwatch.plans import catalog


def _obj(v):
    return v if isinstance(v, dict) else {}


def brute_force(path: str) -> dict:
    """(crawl, page, position) -> (item id text, digest), walking pages in order."""
    rows = pq.read_table(path).to_pylist()
    pages = {}
    for r in rows:
        pages[(r["crawl_id"], r["page_number"])] = r
    crawls = {}
    for (crawl, number), r in pages.items():
        crawls.setdefault(crawl, []).append((number, r))
    out = {}
    for crawl, plist in crawls.items():
        for number, r in sorted(plist, key=lambda x: x[0]):
            try:
                body = json.loads(r["body"])
            except ValueError:
                continue
            data = body.get("data") if isinstance(body, dict) else None
            if not data:
                break
            for pos, item in enumerate(data, start=1):
                a = _obj(item.get("attributes"))
                m = _obj(a.get("marketplace"))
                title = a.get("title")
                cond = "used" if isinstance(title, str) and "usado" in title.lower() else "new"
                record = {"condition": cond, "free_shipping": a.get("has_free_shipping"),
                          "original_price": a.get("old_price"), "price": a.get("price"),
                          "product_id": item.get("id"), "seller_id": m.get("seller_id"),
                          "stock": a.get("stock"), "title": title}
                digest = hashlib.sha256(json.dumps(record, sort_keys=True).encode("utf-8")).hexdigest()
                ident = item.get("id")
                out[(crawl, number, pos)] = (None if ident is None else str(ident), digest)
            total = _obj(body.get("meta")).get("total_pages_count")
            if isinstance(total, int) and total > 0 and number >= total:
                break
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_items_and_fingerprints_match_python(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    expected = brute_force(f"{tables}/catalog_pages.parquet")
    items = {(r.crawl_id, r.page_number, r.position): r.item_id
             for r in catalog.catalog_items(spark, tables).collect()}
    assert items == {k: v[0] for k, v in expected.items()}
    digests = {(r.crawl_id, r.page_number, r.position): r.record_hash
               for r in catalog.listing_fingerprint(spark, tables).collect()}
    assert digests == {k: v[1] for k, v in expected.items()}


def test_counts_agree_with_items(spark, data_root):
    tables = f"{data_root}/odd"
    counts = catalog.ingestion_counts(spark, tables)
    total = counts.agg({"items_kept": "sum"}).first()[0]
    assert total == catalog.catalog_items(spark, tables).count()
