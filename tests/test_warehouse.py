"""Warehouse merges, id resolution, batch loading and ordered reports against a pandas recomputation.

Inputs that have their own tests (the batch's products, suppliers, quotes and
duplicate groups) are taken from the jobs; the merge, lookup and ordering rules
are recomputed here from them and the warehouse tables.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from pricesheet import jobs


def nulls_first(v):
    return (v is not None, "" if v is None else v)


def clean(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (float, Decimal)):
        return round(float(v), 9)
    if hasattr(v, "item"):
        return v.item()
    return v


def counted(rows):
    return Counter(tuple(clean(v) for v in r) for r in rows)


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def expected_products(spark, folder):
    incoming = {}
    for r in jobs.products(spark, folder).collect():
        cand = (nulls_first(r.name), nulls_first(r.pack_size), r.name, r.pack_size)
        if r.pip_code not in incoming or cand < incoming[r.pip_code]:
            incoming[r.pip_code] = cand
    existing = {}
    for p in table(folder, "product_dim").itertuples(index=False):
        code = clean(p.pip_code)
        rank = (p.updated_at, p.product_id)
        if code not in existing or rank > existing[code][0]:
            existing[code] = (rank, int(p.product_id), clean(p.name), clean(p.pack_size))
    out = {}
    for code in set(incoming) | set(existing):
        pid = existing[code][1] if code in existing else None
        if code in incoming:
            name, pack = incoming[code][2], incoming[code][3]
        else:
            name, pack = existing[code][2], existing[code][3]
        out[code] = (code, pid, name, pack, code not in existing)
    return out


def expected_suppliers(spark, folder):
    ids = {}
    for s in table(folder, "supplier_dim").itertuples(index=False):
        name = clean(s.name)
        ids[name] = min(ids.get(name, int(s.supplier_id)), int(s.supplier_id))
    names = set(ids) | {r.name for r in jobs.suppliers(spark, folder).collect()}
    return {n: (n, ids.get(n), n not in ids) for n in names}


def test_upsert_products(spark, folder):
    want = expected_products(spark, folder)
    got = jobs.upsert_products(spark, folder).select("pip_code", "product_id", "name", "pack_size", "is_new")
    assert counted(tuple(r) for r in got.collect()) == counted(want.values())


def test_upsert_suppliers(spark, folder):
    want = expected_suppliers(spark, folder)
    got = jobs.upsert_suppliers(spark, folder).select("name", "supplier_id", "is_new")
    assert counted(tuple(r) for r in got.collect()) == counted(want.values())


def test_resolve_ids(spark, folder):
    products = expected_products(spark, folder)
    suppliers = expected_suppliers(spark, folder)
    want = [
        (q.sheet_id, q.row_no, q.source_column, suppliers.get(q.supplier, (None, None))[1], products.get(q.pip_code, (None, None))[1])
        for q in jobs.price_quotes(spark, folder).collect()
    ]
    got = jobs.resolve_ids(spark, folder).select("sheet_id", "row_no", "source_column", "supplier_id", "product_id")
    assert counted(tuple(r) for r in got.collect()) == counted(want)


def test_sort_duplicates(spark, folder):
    groups = sorted(
        ((r.sheet_id, r.columns, r["count"]) for r in jobs.duplicate_columns(spark, folder).collect()),
        key=lambda g: (-g[2], g[0], g[1].encode("utf-8")),
    )
    want = [(i + 1, *g) for i, g in enumerate(groups)]
    got = sorted(tuple(r) for r in jobs.sort_duplicates(spark, folder).select("position", "sheet_id", "columns", "count").collect())
    assert got == want


def test_unmatched_aliases(spark, folder):
    headers = {r.header for r in jobs.price_column_catalog(spark, folder).select("header").collect()}
    folded = {}
    for h in headers:
        folded.setdefault(h.strip().lower(), []).append(h)
    want = []
    for a in table(folder, "supplier_alias").itertuples(index=False):
        h = clean(a.header)
        if h in headers:
            continue
        near = None
        if h is not None:
            near_all = folded.get(h.strip().lower())
            near = min(near_all, key=lambda x: x.encode("utf-32-be")) if near_all else None
        want.append((int(a.alias_no), h, near))
    got = jobs.unmatched_aliases(spark, folder).select("alias_no", "header", "near_header")
    assert counted(tuple(r) for r in got.collect()) == counted(want)
