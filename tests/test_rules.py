"""Table-driven tests of the column rules on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricesheet.functions import rules
from pricesheet.functions.cells import canonical_text, cell_value, clean_key, coerce_price, price_reason
from pricesheet.functions.headers import classify_bucket, parse_header, parse_valid_from, strip_month_tokens, strip_noise_words
from pricesheet.functions.runtime import RunStamp
from pricesheet.functions.text import normalize_text, strip, title_case
from pricesheet.operators import catalog as cat


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


BUCKETS = [
    (" SUPPLIER ", None, "Supplier/Price"),
    ("Supplier/Price", "Do Not Stage", "Reference/Derived"),
    ("Supplier/Price", "buyer preference", "Reference/Derived"),
    ("Master/DM+D", "keep", "Master/DM+D"),
    ("Admin", None, "Master/DM+D"),
    ("qty to order", None, "Order Qty"),
    ("Order Quantity", None, "Other/Meta"),
    ("Reference Price", None, "Supplier/Price"),
    ("Derived", None, "Reference/Derived"),
    (None, None, "Other/Meta"),
    ("\tPrice ", "  ", "Supplier/Price"),
]


def test_classify_bucket(spark):
    df = spark.createDataFrame([(b, n) for b, n, _ in BUCKETS], "bucket string, notes string")
    got = [r[0] for r in df.select(classify_bucket(F.col("bucket"), F.col("notes"))).collect()]
    assert got == [e for _, _, e in BUCKETS]


# Headers with no alias: (header, supplier, channel, valid_from)
HEADERS = [
    ("Acme Price s/d", "Acme", "Short-dated", None),
    ("Acme t and r May 2024", "Acme", "T&R", dt.date(2024, 5, 1)),
    ("Acme prop_Sept - 25", "Acme 25", "Proposition", dt.date(2025, 9, 1)),
    ("Acme - Spot Buy", "Acme -", "Spot", None),
    ("Acme Direct Promo", "Acme", "Promo", None),
    ("Acme Tender Direct", "Acme", "Tender", None),
    ("Acme Directory", "Acme Directory", None, None),
    ("Direct AUG 25", "Direct Aug 25", "Direct", dt.date(2025, 8, 1)),
    ("Acme August 25", "Acme 25", None, None),
    ("Acme Aug Direct", "Acmerect", None, None),
    ("Novartis AUG 25", "Is", None, dt.date(2025, 8, 1)),
    ("Acme Aug 12 2025", "Acme 2025", None, dt.date(2012, 8, 1)),
    ("Acme Aug 99", "Acme", None, dt.date(2099, 8, 1)),
    ("Acme Aug 202", "Acme", None, dt.date(202, 8, 1)),
    ("Stada T&R JUL 25", "Stada", "T&R", dt.date(2025, 7, 1)),
    ("Dr Reddy's", "Dr Reddy'S", None, None),
    ("NIP ", "Nip", None, None),
    ("Aspire / Morningside Oct 23", "Aspire / Morningside", None, dt.date(2023, 10, 1)),
    ("Wyntra JUNE 25", "Wyntra", None, dt.date(2025, 6, 1)),
]


def test_parse_header_and_valid_from(spark):
    df = spark.createDataFrame([(h,) for h, *_ in HEADERS], "header string")
    out = parse_header(df, "header", "supplier", "channel").withColumn("valid_from", parse_valid_from(F.col("header")))
    got = {r["header"]: (r["supplier"], r["channel"], r["valid_from"]) for r in out.collect()}
    for h, s, c, v in HEADERS:
        assert got[h] == (s, c, v), h


def test_strip_month_tokens_and_noise(spark):
    got = one_col(spark, ["acme prop_sept - 25", "acme aug direct", "acme aug 25"], strip_month_tokens)
    assert got == ["acme prop 25", "acmerect", "acme"]
    cleaned = one_col(spark, ["acme  price   orderlist last purchased x"], strip_noise_words)
    assert cleaned == ["acme    x"]


def test_title_case(spark):
    values = ["dr reddy's", "t&r", "GSK", "østr", "o'brien", "", None]
    assert one_col(spark, values, title_case) == ["Dr Reddy'S", "T&R", "Gsk", "Østr", "O'Brien", "", None]


# Price cells: (raw, price)
PRICES = [
    (" 1,234.50 ", 1234.5),
    ("1,5", 15.0),
    ("1e3", 1000.0),
    (".5", 0.5),
    ("+4.10", 4.1),
    ("0", 0.0),
    ("-1.5", -1.5),
    ("OOS", None),
    ("£2.50", None),
    ("1d", None),
    ("3.20p", None),
    ("1.2.3", None),
    ("inf", None),
    ("NaN", None),
    ("1e999", None),
    ("\t12.50 ", 12.5),
    (None, None),
]


def test_coerce_price(spark):
    assert one_col(spark, [r for r, _ in PRICES], coerce_price) == [p for _, p in PRICES]


def test_price_reason(spark):
    values = ["12.5", "0", "-2", "OOS", "inf", "NaN", "1e999", "£2.50"]
    assert one_col(spark, values, price_reason) == [
        None, "not_positive", "not_positive", "not_numeric", "not_finite", "not_finite", "not_finite", "not_numeric",
    ]


def test_cell_value_key_and_canonical_text(spark):
    assert one_col(spark, ["#N/A", " #N/A", "NA", "", "x"], cell_value) == [None, " #N/A", None, None, "x"]
    assert one_col(spark, ["1234567.0", " 1234567", "   ", "12.0a", "0012.0"], clean_key) == ["1234567", "1234567", None, "12.0a", "0012"]
    assert one_col(spark, [" a ", None, "　b\t"], canonical_text) == ["a", rules.MISSING_MARKER, "b"]


def test_normalize_text_and_strip(spark):
    assert one_col(spark, [None, "  Keep ", "\tDo Not Stage\n"], normalize_text) == ["", "keep", "do not stage"]
    assert one_col(spark, [" x y "], strip) == ["x y"]


def test_normalize_headers(spark):
    # Made-up header rows: repeats, blanks, a real header that looks generated.
    rows = [
        (1, 0, "PIP Code"), (1, 1, "X"), (1, 2, "X"), (1, 3, None), (1, 4, ""), (1, 5, "X.2"), (1, 6, "X"), (1, 7, "  "),
        (2, 0, "X.1"), (2, 1, "X"), (2, 2, "X"),
        (3, 0, "X"), (3, 1, "X"), (3, 2, "X.1"),
        (4, 0, None), (4, 1, "Unnamed: 0"), (4, 2, "X.1"), (4, 3, "X.1"), (4, 4, "X"), (4, 5, "X"), (4, 6, "X"), (4, 7, "X.3"),
    ]
    df = spark.createDataFrame(rows, "sheet_id long, col_no int, header string")
    got = {(r.sheet_id, r.col_no): r.name for r in cat.normalize_headers(df).collect()}
    assert got[(1, 1)] == "X" and got[(1, 2)] == "X.1" and got[(1, 3)] == "Unnamed: 3" and got[(1, 4)] == "Unnamed: 4"
    assert got[(1, 5)] == "X.2" and got[(1, 6)] == "X.3" and got[(1, 7)] == "  "
    assert [got[(2, i)] for i in range(3)] == ["X.1", "X", "X.2"]
    assert [got[(3, i)] for i in range(3)] == ["X", "X.2", "X.1"]
    assert [got[(4, i)] for i in range(8)] == ["Unnamed: 0.1", "Unnamed: 0", "X.1", "X.1.1", "X", "X.2", "X.4", "X.3"]


def test_resolve_supplier_channel_alias_rules(spark):
    headers = spark.createDataFrame([("GSK Apr 24",), ("Acme Direct",), ("Beta Promo",), ("Gamma",), ("Delta ",)], "header string")
    aliases = spark.createDataFrame(
        [
            (1, "GSK Apr 24", "Old", None),
            (2, "GSK Apr 24", "GSK", None),
            (3, "Acme Direct", None, " Tender "),
            (4, "Beta Promo", "  ", ""),
            (5, "Delta", "Wrong", None),
        ],
        "alias_no long, header string, alias_supplier string, alias_channel string",
    )
    out = cat.resolve_supplier_channel(headers, cat.alias_last_wins(aliases))
    got = {r.header: (r.supplier, r.channel) for r in out.collect()}
    assert got["GSK Apr 24"] == ("Gsk", None)
    assert got["Acme Direct"] == ("Acme", "Tender")
    assert got["Beta Promo"] == ("Beta", "Promo")
    assert got["Gamma"] == ("Gamma", None)
    assert got["Delta "] == ("Delta", None)


def test_run_stamp():
    s = RunStamp.of("2026-07-15T12:00:00Z")
    assert s.batch_id == "initial_migration_20260715T120000Z"
    assert s.quoted_on == dt.date(2026, 7, 15)
    assert s.created_at_utc == "2026-07-15T12:00:00Z"


@pytest.mark.parametrize("missing", ["header", "bucket"])
def test_mapping_without_required_field_is_rejected(spark, missing):
    df = spark.createDataFrame([(1, "a", "b", None)], "map_no long, header string, bucket string, notes string").drop(missing)
    with pytest.raises(cat.MissingColumnError):
        cat.classify_columns(df)


def test_mapping_without_notes_is_blank(spark):
    df = spark.createDataFrame([(1, "a", "Price")], "map_no long, header string, bucket string")
    assert cat.classify_columns(df).select("final_bucket").first()[0] == "Supplier/Price"


# (numerator, denominator, share rounded half-even to three places); ties go to the even digit.
RATIOS = [(71, 80, 0.888), (1, 16, 0.062), (3, 16, 0.188), (1, 3, 0.333), (2, 3, 0.667), (0, 5, 0.0), (5, 5, 1.0), (1, 2000, 0.0), (3, 2000, 0.002)]


def test_half_even_ratio(spark):
    from pricesheet.operators.audit import half_even_ratio

    df = spark.createDataFrame([(i, n, d) for i, (n, d, _) in enumerate(RATIOS)], "i int, n long, d long")
    got = [r[0] for r in df.orderBy("i").select(half_even_ratio(F.col("n"), F.col("d"), 3)).collect()]
    assert got == [want for _, _, want in RATIOS]
