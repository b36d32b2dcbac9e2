"""Best offers and batch-to-batch price moves compared with a direct pandas computation.

The current quotes come from the quote job (tested on its own); the grouping,
tie-breaking and ordering of batches are recomputed here from those rows and
the loaded quote history.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest

from pricesheet import jobs


def nulls_first(v):
    return (v is not None, "" if v is None else v)


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (float, Decimal)):
        return round(float(v), 9)
    if v is pd.NaT:
        return None
    return v


def counted(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_best_price_per_product(spark, folder):
    quotes = [r for r in jobs.price_quotes(spark, folder).collect() if r.pip_code is not None]
    groups = {}
    for r in quotes:
        groups.setdefault((r.pip_code, r.valid_from), []).append(r)
    want = []
    for (key, month), rs in groups.items():
        b = min(rs, key=lambda r: (r.quoted_price, nulls_first(r.supplier), nulls_first(r.channel), nulls_first(r.source_column)))
        want.append((key, month, b.quoted_price, b.supplier, b.channel, b.source_column, len(rs)))
    got = [tuple(r) for r in jobs.best_price_per_product(spark, folder).collect()]
    assert counted(got) == counted(want)


def test_supplier_price_changes(spark, folder):
    current = jobs.price_quotes(spark, folder).collect()
    current_ids = {r.batch_id for r in current}
    rows = [
        (r.pip_code, r.supplier, r.channel, r.quoted_on, r.batch_id, Decimal(repr(r.quoted_price)))
        for r in current
    ]
    history = pd.read_parquet(os.path.join(folder, "quote_history.parquet"))
    for h in history.itertuples(index=False):
        if h.batch_id not in current_ids:
            rows.append((h.pip_code, h.supplier, h.channel, h.quoted_on, h.batch_id, Decimal(h.quoted_price)))
    per_batch = {}
    for key, sup, chan, on, batch, price in rows:
        if key is None:
            continue
        k = (key, sup, chan, batch)
        if k in per_batch:
            o, p = per_batch[k]
            per_batch[k] = (min(o, on), min(p, price))
        else:
            per_batch[k] = (on, price)
    series = {}
    for (key, sup, chan, batch), (on, price) in per_batch.items():
        series.setdefault((key, sup, chan), []).append((on, batch, price))
    want = []
    for (key, sup, chan), s in series.items():
        s.sort(key=lambda x: (x[0], x[1]))
        for (p_on, p_batch, p_price), (on, batch, price) in zip(s, s[1:]):
            pct = float(round(Fraction(price - p_price) / Fraction(p_price) * 100, 2))
            want.append((key, sup, chan, p_batch, p_on, p_price, batch, on, price, price - p_price, pct))
    got = [tuple(r) for r in jobs.supplier_price_changes(spark, folder).collect()]
    assert counted(got) == counted(want)
    assert want, "the tables give at least one product quoted in two batches"


def test_channel_mix(spark, folder):
    counts = Counter((r.sheet_id, r.supplier, r.channel) for r in jobs.price_quotes(spark, folder).collect())
    totals = Counter()
    for (s, sup, _), n in counts.items():
        totals[(s, sup)] += n
    want = [(s, sup, ch, n, float(round(Fraction(n, totals[(s, sup)]), 3))) for (s, sup, ch), n in counts.items()]
    got = [tuple(r) for r in jobs.channel_mix(spark, folder).collect()]
    assert counted(got) == counted(want)
