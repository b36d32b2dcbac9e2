"""Cell-level queries compared with a direct pandas computation over the same tables.

These queries have no plain-SQL statement (their column attributes come from the
header rules, and the signatures are sequential digests), so each is recomputed
here row by row in pandas from the raw cells. Header naming and the price-column
catalog come from the jobs, which have their own tests; everything done to the
cells is independent of the library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import re
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest

from pricesheet import jobs

# Whole cell texts that mean "no value".
NULL_TEXTS = {
    "", "#N/A", "#N/A N/A", "#NA", "N/A", "n/a", "NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
}
MISSING = "<NA>"
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
KEY_WITH_ZERO = re.compile(r"([0-9]+)\.0")


def parse_price(raw):
    if raw is None:
        return None
    t = raw.replace(",", "").strip()
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def clean_key(v):
    if v is None:
        return None
    s = v.strip()
    m = KEY_WITH_ZERO.fullmatch(s)
    if m:
        s = m.group(1)
    return s or None


def none_if_nan(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


class Sheets:
    """The raw cells of one table folder, with header names and price columns from the jobs."""

    def __init__(self, spark, folder):
        cells = pd.read_parquet(os.path.join(folder, "sheet_cells.parquet")).drop_duplicates(["sheet_id", "row_no", "col_no"])
        self.value = {
            (int(s), int(r), int(c)): (None if t is None or t in NULL_TEXTS else t)
            for s, r, c, t in zip(cells.sheet_id, cells.row_no, cells.col_no, cells.cell)
        }
        self.body_rows = {}
        for s, r in set(zip(cells.sheet_id.astype(int), cells.row_no.astype(int))):
            self.body_rows.setdefault(s, []).append(r)
        for rows in self.body_rows.values():
            rows.sort()
        names = jobs.normalize_headers(spark, folder).toPandas()
        self.names = names
        self.identity_col = {}
        for s, c, n in zip(names.sheet_id, names.col_no, names.name):
            if n in ("PIP Code", "Product Name", "Pack Size"):
                self.identity_col[(int(s), n)] = int(c)
        cat = jobs.price_column_catalog(spark, folder).toPandas()
        self.price_cols = {}
        for rec in cat.itertuples(index=False):
            self.price_cols.setdefault(int(rec.sheet_id), []).append(rec)
        for cols in self.price_cols.values():
            cols.sort(key=lambda c: c.map_no)

    def cell(self, s, r, c):
        return self.value.get((s, r, c)) if c is not None else None

    def identity(self, s, r):
        key = clean_key(self.cell(s, r, self.identity_col.get((s, "PIP Code"))))
        return key, self.cell(s, r, self.identity_col.get((s, "Product Name"))), self.cell(s, r, self.identity_col.get((s, "Pack Size")))

    def long_rows(self):
        """(sheet, row, identity, price column record, raw value) for every body row and price column."""
        for s, cols in self.price_cols.items():
            for r in self.body_rows.get(s, []):
                ident = self.identity(s, r)
                for col in cols:
                    yield s, r, ident, col, self.cell(s, r, int(col.col_no))


def counted(rows):
    return Counter(tuple(none_if_nan(v) for v in r) for r in rows)


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return counted(out)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def sheets(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, Sheets(spark, folder)


def test_unpivot_prices(spark, sheets):
    folder, sh = sheets
    want = counted((s, r, *ident, col.header, raw) for s, r, ident, col, raw in sh.long_rows())
    assert spark_rows(jobs.unpivot_prices(spark, folder)) == want


def _quotes(sh):
    keyed = {s for (s, n) in sh.identity_col if n == "PIP Code"}
    for s, r, ident, col, raw in sh.long_rows():
        p = parse_price(raw)
        if s in keyed and p is not None and p > 0:
            yield s, r, ident, col, p


def test_price_quotes(spark, sheets):
    folder, sh = sheets
    want = counted(
        (s, r, *ident, col.supplier, col.channel, col.header, col.valid_from, round(p, 9))
        for s, r, ident, col, p in _quotes(sh)
    )
    got = jobs.price_quotes(spark, folder).drop("quoted_on", "batch_id")
    assert spark_rows(got) == want


def test_supplier_items(spark, sheets):
    folder, sh = sheets
    want = counted({(col.supplier, ident[0]) for s, r, ident, col, p in _quotes(sh)})
    assert spark_rows(jobs.supplier_items(spark, folder)) == want


def _texts(sh, s, col):
    out = []
    for r in sh.body_rows.get(s, []):
        v = sh.cell(s, r, int(col.col_no))
        out.append(MISSING if v is None else v.strip())
    return out


def test_column_signature(spark, sheets):
    folder, sh = sheets
    want = counted(
        (s, col.header, hashlib.md5("|".join(_texts(sh, s, col)).encode("utf-8")).hexdigest())
        for s, cols in sh.price_cols.items()
        for col in cols
    )
    assert spark_rows(jobs.column_signature(spark, folder)) == want


def test_duplicate_columns(spark, sheets):
    folder, sh = sheets
    want = []
    for s, cols in sh.price_cols.items():
        groups = {}
        for col in cols:
            groups.setdefault(tuple(_texts(sh, s, col)), []).append(col)
        for members in groups.values():
            if len(members) > 1:
                members.sort(key=lambda c: c.map_no)
                want.append((s, "; ".join(c.header for c in members), len(members)))
    got = jobs.duplicate_columns(spark, folder).select("sheet_id", "columns", "count")
    assert spark_rows(got) == counted(want)
    sigs = jobs.duplicate_columns(spark, folder).select("signature").collect()
    assert len({r.signature for r in sigs}) == len(sigs)


def test_profile_columns(spark, sheets):
    folder, sh = sheets
    want = []
    for rec in sh.names.itertuples(index=False):
        s, c = int(rec.sheet_id), int(rec.col_no)
        values = [sh.cell(s, r, c) for r in sh.body_rows.get(s, [])]
        values = [v for v in values if v is not None]
        numeric = sum(1 for v in values if parse_price(v) is not None)
        fraction = float(round(Fraction(numeric, len(values)), 3)) if values else 0.0
        seen = []
        for v in values:
            if v not in seen:
                seen.append(v)
            if len(seen) == 3:
                break
        want.append((s, rec.name, len(values), fraction, "; ".join(seen)))
    assert spark_rows(jobs.profile_columns(spark, folder)) == counted(want)


def _all_positive(sh):
    """Kept price cells over every sheet, keyed or not."""
    for s, r, ident, col, raw in sh.long_rows():
        p = parse_price(raw)
        if p is not None and p > 0:
            yield s, r, ident, col, p


def test_filter_enrich_and_stamp(spark, sheets):
    folder, sh = sheets
    kept = list(_all_positive(sh))
    want = counted((s, r, *ident, col.header, round(p, 9)) for s, r, ident, col, p in kept)
    assert spark_rows(jobs.filter_positive_prices(spark, folder)) == want
    enriched = counted(
        (s, r, *ident, col.header, round(p, 9), col.supplier, col.channel, col.valid_from) for s, r, ident, col, p in kept
    )
    assert spark_rows(jobs.enrich_quotes(spark, folder)) == enriched
    stamped = jobs.stamp_batch(spark, folder)
    assert {(r.quoted_on, r.batch_id) for r in stamped.select("quoted_on", "batch_id").distinct().collect()} == (
        {(dt.date(2026, 7, 15), "initial_migration_20260715T120000Z")} if kept else set()
    )
    assert spark_rows(stamped.select("sheet_id", "row_no", "header", "price")) == counted(
        (s, r, col.header, round(p, 9)) for s, r, ident, col, p in kept
    )


def test_price_column_yield(spark, sheets):
    folder, sh = sheets
    reasons = Counter()
    for r in jobs.invalid_price_cells(spark, folder).collect():
        reasons[(r.sheet_id, r.header, r.reason)] += 1
    want = []
    for s, cols in sh.price_cols.items():
        for col in cols:
            values = [sh.cell(s, r, int(col.col_no)) for r in sh.body_rows.get(s, [])]
            values = [v for v in values if v is not None]
            quotes = sum(1 for v in values if (parse_price(v) or 0) > 0)
            bad = [reasons[(s, col.header, k)] for k in ("not_numeric", "not_finite", "not_positive")]
            assert len(values) == quotes + sum(bad)
            want.append((s, col.header, col.supplier, len(values), quotes, *bad))
    assert spark_rows(jobs.price_column_yield(spark, folder)) == counted(want)


def test_undated_price_columns(spark, sheets):
    folder, sh = sheets
    per_column = Counter((s, col.header) for s, r, ident, col, p in _quotes(sh))
    want = [
        (s, col.header, col.supplier, col.channel, per_column[(s, col.header)])
        for s, cols in sh.price_cols.items()
        for col in cols
        if none_if_nan(col.valid_from) is None or col.valid_from is pd.NaT
    ]
    assert spark_rows(jobs.undated_price_columns(spark, folder)) == counted(want)


def test_suppliers_and_their_order(spark, sheets):
    folder, sh = sheets
    names = sorted({col.supplier for cols in sh.price_cols.values() for col in cols if col.supplier})
    assert spark_rows(jobs.suppliers(spark, folder)) == counted((n,) for n in names)
    got = sorted(tuple(r) for r in jobs.sort_suppliers(spark, folder).collect())
    assert got == [(i + 1, n) for i, n in enumerate(names)]


def test_manifest_counts_the_outputs(spark, sheets):
    folder, sh = sheets
    quotes = list(_quotes(sh))
    first = jobs.first_batch_id(spark, folder).collect()
    assert len(first) == 1
    assert first[0].batch_id == ("initial_migration_20260715T120000Z" if quotes else None)
    m = jobs.run_manifest(spark, folder).collect()
    assert len(m) == 1
    rows = m[0].rows
    assert rows.price_quotes == len(quotes)
    assert rows.suppliers == jobs.suppliers(spark, folder).count()
    assert rows.supplier_items == jobs.supplier_items(spark, folder).count()
    assert rows.products == jobs.products(spark, folder).count()
    assert rows.duplicates == jobs.duplicate_columns(spark, folder).count()
    assert rows.reference_columns == jobs.reference_columns(spark, folder).count()
    assert tuple(m[0].inputs) == ("sheet_cells", "sheet_headers", "column_map", "supplier_alias")
