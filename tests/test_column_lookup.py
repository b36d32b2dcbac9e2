"""Cells find their columns without being shuffled to them, however large the tables of columns are."""

from __future__ import annotations

import re

import pytest

from pricesheet.operators import audit
from pricesheet.operators import quotes as q
from pricesheet.operators import rows as rw
from pricesheet.plans.workbook_folder import sheet_contents

CELLS = [(1, 1, 0, "A1"), (1, 1, 1, "2.5"), (1, 1, 2, "x"), (1, 2, 1, "3"), (1, 2, 1, "3"), (2, 1, 0, "B2"), (3, 1, 0, "C3")]


@pytest.fixture
def no_small_tables(spark):
    """Every table counts as too large to be broadcast for its size."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture
def tables(spark, no_small_tables):
    cells = spark.createDataFrame(CELLS, "sheet_id long, row_no long, col_no int, cell string")
    names = spark.createDataFrame([(1, 0, "PIP Code"), (1, 1, "Acme"), (1, 2, "Other"), (2, 0, "PIP Code")], "sheet_id long, col_no int, name string")
    catalog = spark.createDataFrame(
        [(1, "Acme", 1, 1, "Acme", None, None), (2, "Gone", None, 2, "Gone", None, None)],
        "sheet_id long, header string, col_no int, map_no long, supplier string, channel string, valid_from date",
    )
    return cells, names, catalog


def shuffles(df) -> list[str]:
    """What the rows of each shuffle are dealt by."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_columns_match_like_a_join(spark, tables):
    cells, _, _ = tables
    roles = spark.createDataFrame([(1, 0, "key"), (1, 1, "price"), (1, 1, "name"), (2, 5, "key"), (2, None, "pack")], "sheet_id long, col_no int, role string")
    for how in ("inner", "left"):
        want = cells.join(roles, ["sheet_id", "col_no"], how).select(*cells.columns, "role")
        got = rw.with_columns_of_sheet(cells, roles, how)
        assert got.columns == want.columns
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_quotes_shuffle_cells_once(tables):
    quotes = q.positive_prices(*tables)
    assert sorted((r.sheet_id, r.row_no, r.pip_code, r.price) for r in quotes.collect()) == [(1, 1, "A1", 2.5), (1, 2, None, 3.0)]
    assert [keys for keys in shuffles(quotes) if "row_no" in keys] == ["sheet_id, row_no"]
    assert "SortMergeJoin" not in quotes._jdf.queryExecution().executedPlan().toString()


def test_long_rows_of_a_sheet_do_not_meet_in_one_task(tables):
    long = q.unpivot_prices(*tables)
    assert sorted((r.sheet_id, r.row_no, r.header, r.raw) for r in long.collect()) == [(1, 1, "Acme", "2.5"), (1, 2, "Acme", "3"), (2, 1, "Gone", None)]
    assert "SortMergeJoin" not in long._jdf.queryExecution().executedPlan().toString()


def test_contents_count_columns_before_they_meet_headers(spark, tables):
    cells, _, _ = tables
    headers = spark.createDataFrame([(1, 0, "PIP Code"), (1, 1, None), (1, 2, ""), (1, 3, None), (2, 0, "PIP Code")], "sheet_id long, col_no int, header string")
    found = {r.sheet_id: (r.body_rows, r.cells, r.unnamed_columns) for r in sheet_contents(headers, cells).collect()}
    assert found == {1: (2, 5, 2), 2: (1, 1, None), 3: (1, 1, None)}


def test_profiles_shuffle_cells_once(spark, tables, monkeypatch):
    cells, names, _ = tables
    plans = []
    monkeypatch.setattr(audit, "stored", lambda df, name: plans.append(df) or df)
    profile = audit.profile_columns(cells, names)
    assert sorted(tuple(r) for r in profile.where("sheet_id = 1").collect()) == [(1, "Acme", 2, 1.0, "2.5; 3"), (1, "Other", 1, 0.0, "x"), (1, "PIP Code", 1, 0.0, "A1")]
    assert shuffles(plans[0]) == ["sheet_id, col_no, value"]
