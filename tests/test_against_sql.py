"""Each query that plain SQL can state is compared, row for row, with its reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from pricesheet import jobs

SQL_DIR = Path(jobs.__file__).resolve().parent / "operators" / "sql"
TABLES = ("sheet_files", "sheet_headers", "sheet_cells", "column_map", "supplier_alias", "product_dim", "supplier_dim", "quote_history")


def job_for(name: str):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    expected = _rows(duck(folder, (SQL_DIR / f"{name}.sql").read_text()))
    got = _rows(tuple(r) for r in job_for(name)(spark, folder).collect())
    assert got == expected, (name, list((got - expected).items())[:5], list((expected - got).items())[:5])


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    expected = _rows(duck(folder, (SQL_DIR / f"{name}.sql").read_text()))
    got = _rows(tuple(r) for r in job_for(name)(spark, folder).collect())
    assert got == expected, (name, list((got - expected).items())[:5], list((expected - got).items())[:5])
