"""Linked warehouse loads, and the queries over prices and codes that buyers check before one."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from pricesheet import jobs
from pricesheet.operators import warehouse as wh
from pricesheet.sources.tables import SheetTables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.001")


def test_prices_too_large_for_the_table_are_set_aside(spark):
    schema = ", ".join(f"{c} string" for c in wh.STAGING_COLUMNS[:-1]) + ", quoted_price double"
    quotes = spark.createDataFrame([(*"abcdefghi", 1e22), (*"abcdefghi", 2.5)], schema)
    assert [r.quoted_price for r in wh.to_staging(quotes).collect()] == [Decimal("2.5")]
    assert [(r.quoted_price, r.reason) for r in wh.oversize_quotes(quotes).collect()] == [(1e22, "too_large")]


def test_stale_price_columns(spark, odd):
    quotes = Counter((q.sheet_id, q.source_column) for q in jobs.price_quotes(spark, odd).collect())
    want = Counter()
    for c in jobs.price_column_catalog(spark, odd).collect():
        if c.valid_from and (2026 - c.valid_from.year) * 12 + 7 - c.valid_from.month > 12:
            months = (2026 - c.valid_from.year) * 12 + 7 - c.valid_from.month
            want[(c.sheet_id, c.header, c.supplier, c.channel, c.valid_from, months, quotes[(c.sheet_id, c.header)])] += 1
    assert rows(jobs.stale_price_columns(spark, odd)) == want and want


def test_price_outliers(spark, odd):
    by_code = defaultdict(list)
    for q in jobs.price_quotes(spark, odd).collect():
        if q.pip_code is not None:
            by_code[q.pip_code].append(q)
    want = Counter()
    for code, quotes in by_code.items():
        median = sorted(q.quoted_price for q in quotes)[(len(quotes) - 1) // 2]
        for q in quotes:
            ratio = q.quoted_price / median
            if len(quotes) >= 3 and (ratio > 5 or ratio < 0.2):
                want[(q.sheet_id, q.row_no, q.source_column, code, q.supplier, q.quoted_price, median, len(quotes), ratio)] += 1
    assert rows(jobs.price_outliers(spark, odd)) == want


def test_price_validity_periods(spark, odd):
    best = {}
    for r in SheetTables.load(spark, odd).quote_history.collect():
        if r.pip_code is not None:
            key = (r.pip_code, r.supplier, r.channel, r.valid_from or r.quoted_on)
            rank = (r.quoted_on, r.batch_id.encode(), -r.quoted_price)
            best[key] = max(best.get(key, rank), rank)
    series = defaultdict(list)
    for (*key, start), rank in sorted(best.items(), key=lambda e: e[0][3]):
        periods = series[tuple(key)]
        if not periods or periods[-1][1] != -rank[2]:
            periods.append((start, -rank[2]))
    want = Counter()
    for key, periods in series.items():
        for (start, price), (end, _) in zip(periods, periods[1:] + [(None, None)]):
            want[(*key, start, end, price)] += 1
    assert rows(jobs.price_validity_periods(spark, odd)) == want and want


def test_recover_missing_codes(spark, odd):
    def item(name, pack):
        name = " ".join((name or "").split()).lower()
        return (name, None if pack is None else re.sub(r"^([0-9]+)\.0$", r"\1", pack.strip())) if name else None

    codes = defaultdict(set)
    for table in (SheetTables.load(spark, odd).product_dim, jobs.products(spark, odd)):
        for r in table.collect():
            codes[item(r.name, r.pack_size)].add(r.pip_code)
    want = Counter()
    for key in {(q.sheet_id, q.row_no, q.product_name, q.pack_size) for q in jobs.price_quotes(spark, odd).collect() if q.pip_code is None}:
        found = codes[item(*key[2:])] if item(*key[2:]) else set()
        want[(*key, len(found), next(iter(found)) if len(found) == 1 else None)] += 1
    assert rows(jobs.recover_missing_codes(spark, odd)) == want


def test_codes_are_found_whatever_the_spacing_and_never_guessed(spark):
    sheet = "sheet_id long, row_no long, pip_code string, product_name string, pack_size string, entries array<int>"
    lines = [(1, 1, None, " Aspirin\t 75mg", "28.0", [1]), (1, 2, None, "Twice", None, [1]), (1, 3, None, None, "28", [1]), (1, 4, None, "Twice", "", [1]), (1, 5, None, "Aspirin 75mg", "28", [])]
    known = spark.createDataFrame([("1", "aspirin 75MG", "28"), ("2", "Twice", None), ("3", "twice", None), ("4", " ", "28")], "pip_code string, name string, pack_size string")
    got = {r.row_no: (r.n_codes, r.pip_code) for r in wh.recover_missing_codes(spark.createDataFrame(lines, sheet), known, known).collect()}
    assert got == {1: (1, "1"), 2: (2, None), 3: (0, None), 4: (0, None)}
