"""Loaded prices over time, workbook changes, similar names and totals, each recomputed row by row."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from pricesheet import jobs
from pricesheet.operators import price_history, similar, workbook_changes
from pricesheet.plans import supplier_reach
from pricesheet.sources.tables import read_table

HISTORY = "pip_code string, supplier string, channel string, valid_from date, quoted_on date, batch_id string, quoted_price decimal(38,18)"


def counted(rows):
    return Counter(tuple(r) for r in rows)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def quotes(spark, folder):
    return jobs.price_quotes(spark, folder).collect()


@pytest.fixture(scope="module")
def made_up_history(spark):
    """Made up: few products and dates with many ties, repeats, missing dates, channels and keys."""
    rng = random.Random(4)
    day = lambda: date(2025, 1, 1) + timedelta(days=rng.randrange(60))
    rows = [
        (rng.choice(["1", "2", "3", None]), rng.choice("ABC"), rng.choice([None, "", "Promo"]), rng.choice([None, day()]), day(), rng.choice("xyz"), Decimal(rng.randrange(1, 9)))
        for _ in range(900)
    ]
    return spark.createDataFrame(rows + rows[:100], HISTORY)


def prices_by_start(history):
    """For each series, the price of each start date."""
    best = {}
    for r in history:
        if r.pip_code is not None:
            key = (r.pip_code, r.supplier, r.channel), r.valid_from or r.quoted_on
            best[key] = max(best.get(key, (date.min,)), (r.quoted_on, r.batch_id, -r.quoted_price))
    series = defaultdict(dict)
    for (key, start), (_, _, negative) in best.items():
        series[key][start] = -negative
    return series


def test_price_loaded_before_each_quote(spark, folder, quotes):
    series = prices_by_start(read_table(spark, folder, "quote_history").collect())
    want = []
    for q in quotes:
        as_of, own = q.valid_from or q.quoted_on, series.get((q.pip_code, q.supplier, q.channel), {})
        start = max((d for d in own if d <= as_of), default=None)
        want.append((q.sheet_id, q.row_no, q.source_column, q.pip_code, q.supplier, q.channel, q.quoted_price, as_of, start, own.get(start)))
    assert counted(jobs.loaded_price_asof(spark, folder).collect()) == counted(want)
    assert any(w[-1] is not None for w in want)


def test_a_price_loaded_on_the_day_itself_counts(spark, made_up_history):
    rows = [(i, 1, "c", str(i % 4), "AB"[i % 2], [None, "Promo"][i % 3 % 2], 1.0, None if i % 5 == 0 else date(2024, 12, 30) + timedelta(days=i), date(2025, 2, 1)) for i in range(70)]
    schema = "sheet_id long, row_no long, source_column string, pip_code string, supplier string, channel string, quoted_price double, valid_from date, quoted_on date"
    series = prices_by_start(made_up_history.collect())
    found = price_history.loaded_price_asof(spark.createDataFrame(rows, schema), made_up_history).collect()
    assert len(found) == 70 and sum(r.loaded_from == r.as_of for r in found) > 5
    for r in found:
        own = series.get((r.pip_code, r.supplier, r.channel), {})
        start = max((d for d in own if d <= r.as_of), default=None)
        assert (r.loaded_from, r.loaded_price) == (start, own.get(start))


def test_cheapest_supplier_of_every_day(spark, made_up_history):
    series = prices_by_start(made_up_history.collect())
    runs = defaultdict(list)
    for r in price_history.cheapest_over_time(made_up_history).collect():
        runs[r.pip_code].append(r)
    assert set(runs) == {"1", "2", "3"}
    for code, own in runs.items():
        own.sort(key=lambda r: r.starts_on)
        assert own[-1].ends_on is None and all(a.ends_on == b.starts_on for a, b in zip(own, own[1:]))
        assert all((a.supplier, a.channel, a.quoted_price) != (b.supplier, b.channel, b.quoted_price) for a, b in zip(own, own[1:]))
        first = min(d for key, starts in series.items() if key[0] == code for d in starts)
        assert own[0].starts_on == first
        for day in (first + timedelta(days=i) for i in range(90)):
            held = []
            for (product, supplier, channel), starts in series.items():
                start = max((d for d in starts if d <= day), default=None)
                if product == code and start:
                    held.append((starts[start], supplier, channel is not None, channel or ""))
            row = next(r for r in own if r.starts_on <= day and (r.ends_on is None or day < r.ends_on))
            assert (row.quoted_price, row.supplier, row.channel is not None, row.channel or "") == min(held)


def test_changes_between_uploads(spark, folder):
    uploads = sorted(read_table(spark, folder, "book_uploads").collect(), key=lambda u: (u.workbook_id, u.uploaded_at, u.sheet_id))
    prices = defaultdict(lambda: defaultdict(list))
    for q in jobs.workbook_batch(spark, folder).quotes.collect():
        item = (q.pip_code,) if q.pip_code is not None else (None, q.product_name, q.pack_size)
        prices[q.sheet_id][(q.source_column, item)].append(q.quoted_price)
    want = Counter()
    for old, new in zip(uploads, uploads[1:]):
        if old.workbook_id == new.workbook_id:
            for cell in {*prices[old.sheet_id], *prices[new.sheet_id]}:
                before, after = Counter(prices[old.sheet_id][cell]), Counter(prices[new.sheet_id][cell])
                gone, come = sorted((before - after).elements()), sorted((after - before).elements())
                for i in range(max(len(gone), len(come))):
                    want[(new.sheet_id, *cell, *(p[i] if i < len(p) else None for p in (gone, come)))] += 1
    got = Counter()
    for r in jobs.price_sheet_diff(spark, folder).collect():
        item = (r.pip_code,) if r.pip_code is not None else (None, r.product_name, r.pack_size)
        got[(r.sheet_id, r.source_column, item, r.old_price, r.new_price)] += 1
        assert r.change == ("added" if r.old_price is None else "removed" if r.new_price is None else "changed")
    assert got == want and want


def test_an_inserted_row_reports_only_itself(spark):
    # Made up: the second upload has a new first row, so all others move down.
    old = [(1, i, str(i), f"name {i}", "28", "S", None, "S Jan", float(i)) for i in range(1, 6)]
    new = [(2, 1, "9", "new", "28", "S", None, "S Jan", 2.5)] + [(2, i + 1, *r[2:]) for i, r in enumerate(old, 1)]
    schema = "sheet_id long, row_no long, pip_code string, product_name string, pack_size string, supplier string, channel string, source_column string, quoted_price double"
    uploads = spark.createDataFrame([(1, 7, 1), (2, 7, 2)], "sheet_id long, workbook_id long, uploaded_at long")
    found = workbook_changes.price_sheet_diff(spark.createDataFrame(old + new, schema), uploads).collect()
    assert [tuple(r) for r in found] == [(2, "9", "new", "28", "S", None, "S Jan", "added", None, 2.5)]


def test_similar_names_equal_brute_force(spark):
    # Made up: names a few letters apart, in other case and spacing, with other numbers, short, long or blank.
    rng = random.Random(2)
    words = ["PARACETAMOL", "IBUPROFEN", "TABLETS", "CAPSULES", "ORAL SOLUTION", "MODIFIED-RELEASE", "µG", "500MG", "250MG"]
    names = [" ".join(rng.choices(words, k=rng.randrange(2, 7))) for _ in range(60)]
    names += ["".join(c for i, c in enumerate(n) if i != rng.randrange(len(n))) for n in names]
    names += [n.lower().replace(" ", " \t ") for n in names[:9]] + ["a", "A ", "ab", "", "  ", None, "x" * 5000, "x" * 5001, "(10) 5", "(10)  5"]
    rows = [(str(i), n) for i, n in enumerate(names)] + [(None, names[0])]
    found = similar.similar_products(spark.createDataFrame(rows, "pip_code string, name string")).collect()

    def prepared(name):
        plain = " ".join((name or "").lower().split())
        numbers = "".join(c if c in "0123456789" else " " for c in plain).split()
        return {plain[i : i + 3] for i in range(max(1, len(plain) - 2))} if plain else set(), numbers

    known, want = {code: prepared(name) for code, name in rows if code}, {}
    for a, b in combinations(sorted(known), 2):
        (x, m), (y, n) = known[a], known[b]
        if x and y and m == n and 5 * len(x & y) >= 4 * len(x | y):
            want[(a, b)] = len(x & y) / len(x | y)
    assert {(r.pip_code_a, r.pip_code_b): r.similarity for r in found} == want and len(found) == len(want) > 50
    assert all((r.name_a, r.name_b) == (names[int(r.pip_code_a)], names[int(r.pip_code_b)]) for r in found)


def test_reach_is_estimated_from_summaries(spark, folder, tmp_path):
    history = read_table(spark, folder, "quote_history")
    codes = defaultdict(set)
    for r in history.collect():
        codes[r.supplier, r.quoted_on.year * 12 + r.quoted_on.month - 1].add(r.pip_code)
    summaries = str(tmp_path / "summaries")
    found = []
    for load in ("quoted_on < '2024-06-15'", "quoted_on >= '2024-06-15'", "quoted_on >= '2025-01-01'"):
        supplier_reach.add_to_summaries(history.where(load), summaries)
        found.append(supplier_reach.supplier_reach(spark, summaries).collect())
    assert counted(found[1]) == counted(found[2])  # the last load had been counted before
    got = {(r.supplier, r.month.year * 12 + r.month.month - 1): r.pip_codes for r in found[2]}
    assert set(got) == set(codes)
    for (supplier, month), estimate in got.items():
        exact = len(set().union(*(codes.get((supplier, m), set()) for m in range(month - 11, month + 1))) - {None})
        assert abs(estimate - exact) <= max(1, exact / 10)


def test_a_supplier_without_product_keys_reaches_none(spark, tmp_path):
    rows = spark.createDataFrame([("S", date(2025, 1, 5), None)], "supplier string, quoted_on date, pip_code string")
    supplier_reach.add_to_summaries(rows, str(tmp_path / "s"))
    assert [tuple(r) for r in supplier_reach.supplier_reach(spark, str(tmp_path / "s")).collect()] == [("S", date(2025, 1, 1), 0)]
