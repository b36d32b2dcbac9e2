"""Cell-level operators: cell values, identity rows of sheet bodies, price cells.

The cell table is the largest input. Each operator here touches it once: cells
are tagged with their column's role from a broadcast table with one row per
sheet, filtered, and then shuffled once on ``(sheet_id, row_no)``. A body row never holds more cells than its sheet has
columns, so no group in that shuffle is unbounded, even for a very large sheet.
Repeated cell records are exact copies and collapse inside these aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pricesheet.functions.cells import cell_value, clean_key, with_price
from pricesheet.operators.catalog import identity_roles

ROW_KEY = ["sheet_id", "row_no"]
CELL_KEY = ["sheet_id", "row_no", "col_no"]


def cell_values(sheet_cells: DataFrame) -> DataFrame:
    """``sheet_id, row_no, col_no, value`` with null tokens turned into NULL."""
    return sheet_cells.select("sheet_id", "row_no", "col_no", cell_value(F.col("cell")).alias("value"))


def by_sheet(columns: DataFrame) -> DataFrame:
    """A table of columns as one row per sheet: ``columns`` maps each ``col_no`` to its rows' other fields.

    It has a row for each sheet, not for each column, so it can be broadcast however many cells
    there are. Left to their size, large column tables would have every cell shuffled to them.
    """
    fields = F.struct(*[c for c in columns.columns if c not in ("sheet_id", "col_no")])
    each = columns.filter(F.col("col_no").isNotNull()).groupBy("sheet_id", "col_no").agg(F.collect_list(fields).alias("fields"))
    return each.groupBy("sheet_id").agg(F.map_from_entries(F.collect_list(F.struct("col_no", "fields"))).alias("columns"))


def with_columns_of_sheet(cells: DataFrame, columns: DataFrame, how: str = "inner") -> DataFrame:
    """``cells`` joined to ``columns`` on ``(sheet_id, col_no)``, without a shuffle of cells."""
    found = F.try_element_at("columns", F.col("col_no"))
    rows = F.inline(found) if how == "inner" else F.inline_outer(found)
    return cells.join(F.broadcast(by_sheet(columns)), "sheet_id", how).select(*cells.columns, rows)


def price_roles(catalog: DataFrame) -> DataFrame:
    return catalog.select("sheet_id", "col_no", F.lit("price").alias("role"))


def tag_cells(sheet_cells: DataFrame, roles: DataFrame, how: str = "inner") -> DataFrame:
    """Cell values with the role of their column. ``inner`` drops cells of other columns."""
    return with_columns_of_sheet(cell_values(sheet_cells), roles, how)


def _identity_value(role: str) -> Column:
    return F.max(F.when(F.col("role") == role, F.col("value")))


def identity_aggregates() -> list[Column]:
    return [
        clean_key(_identity_value("key")).alias("pip_code"),
        _identity_value("name").alias("product_name"),
        _identity_value("pack").alias("pack_size"),
    ]


def sheet_rows(sheet_cells: DataFrame, names: DataFrame) -> DataFrame:
    """One row per body row (any cell present): product key, name and pack size.

    Values come from the columns named exactly as the identity headers; a sheet
    without such a column gives NULL. Keys are stripped and lose a final ``.0``.
    """
    tagged = tag_cells(sheet_cells, identity_roles(names), "left")
    return tagged.groupBy(*ROW_KEY).agg(*identity_aggregates())


def identity_rows(sheet_cells: DataFrame, names: DataFrame) -> DataFrame:
    """Identity of the body rows that have a cell in an identity column.

    Only identity cells are shuffled. Rows without such a cell have no key, so
    this holds every keyed row and suits the product dimension.
    """
    tagged = tag_cells(sheet_cells, identity_roles(names), "inner")
    return tagged.groupBy(*ROW_KEY).agg(*identity_aggregates())


def keyed_sheet_rows(rows: DataFrame) -> DataFrame:
    """Body rows that have a product key."""
    return rows.filter(F.col("pip_code").isNotNull())


def quote_roles(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Role of every identity and price column: ``sheet_id, col_no, role``."""
    return identity_roles(names).unionByName(price_roles(catalog))


def quote_facts(sheet_cells: DataFrame, roles: DataFrame) -> DataFrame:
    """Identity cells and price cells with a finite price above zero, one row per cell record.

    Works cell by cell with no shuffle, so it also runs on a stream of cells.
    Every cell is parsed once before the role join: parsing only price cells
    after it would let the optimizer copy the parse into the join condition and
    evaluate it several times per cell.
    Returns ``sheet_id, row_no, col_no, role, value, price``.
    """
    priced = with_price(cell_values(sheet_cells), "value", "price")
    tagged = with_columns_of_sheet(priced, roles)
    return tagged.filter((F.col("role") != "price") | (F.col("price") > 0)).select(
        "sheet_id", "row_no", "col_no", "role", "value", F.when(F.col("role") == "price", F.col("price")).alias("price")
    )


def _by_row(cells: DataFrame) -> GroupedData:
    """Group cells by body row, shuffling them as they are.

    Grouping before the shuffle would sort each input split, spilling large ones, for rows
    whose few cells it hardly makes smaller.
    """
    return cells.repartition(*ROW_KEY).groupBy(*ROW_KEY)


def assemble_quote_rows(facts: DataFrame) -> DataFrame:
    """One row per body row with its identity and the set of ``(col_no, price)`` it quotes.

    Repeated cell records collapse in the set, in whatever order they arrived.
    """
    is_price = F.col("role") == "price"
    entry = F.when(is_price, F.struct("col_no", "price"))
    cells = facts.select(*ROW_KEY, "role", F.when(~is_price, F.col("value")).alias("value"), "col_no", "price")
    return _by_row(cells).agg(*identity_aggregates(), F.collect_set(entry).alias("entries"))


def rows_with_prices(sheet_cells: DataFrame, names: DataFrame, catalog: DataFrame, positive_only: bool) -> DataFrame:
    """Identity of each body row plus its price cells, in one shuffle on ``(sheet_id, row_no)``.

    With ``positive_only`` the price cells are parsed and filtered before the
    shuffle and ``entries`` holds ``(col_no, price)`` of finite prices above zero;
    only rows with an identity or a kept price cell are shuffled. Otherwise every
    body row appears, and ``entries`` holds ``(col_no, value)`` of the non-null price
    cells. Cells of other columns only show that their row exists, so each
    row stands for all of its own.
    """
    roles = quote_roles(names, catalog)
    if positive_only:
        return assemble_quote_rows(quote_facts(sheet_cells, roles))
    tagged = tag_cells(sheet_cells, roles).filter(F.col("value").isNotNull())
    every_row = sheet_cells.select(*ROW_KEY).distinct()
    entry = F.when(F.col("role") == "price", F.struct("col_no", "value"))
    cells = tagged.unionByName(every_row, allowMissingColumns=True)
    return _by_row(cells).agg(*identity_aggregates(), F.collect_set(entry).alias("entries"))


def price_cell_values(sheet_cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-null cells of price columns, each position once: ``sheet_id, row_no, col_no, header, raw``."""
    cols = catalog.select("sheet_id", "col_no", "header")
    return (
        with_columns_of_sheet(cell_values(sheet_cells).filter(F.col("value").isNotNull()), cols)
        .dropDuplicates(CELL_KEY)
        .select("sheet_id", "row_no", "col_no", "header", F.col("value").alias("raw"))
    )
