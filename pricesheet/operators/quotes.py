"""From wide sheets to long, typed price quotes.

``price_quotes`` is the flagship: which supplier quotes what price for each
product, through which channel, and from when. Its plan reads the cell table
once, tags cells by column role against the price-column catalog, parses and
filters prices before the only shuffle of cells, and attaches header attributes
after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesheet.functions.cells import coerce_price, price_reason
from pricesheet.functions.runtime import RunStamp
from pricesheet.operators.catalog import keyed_sheets
from pricesheet.operators.rows import price_cell_values, rows_with_prices, with_columns_of_sheet

IDENTITY = ["pip_code", "product_name", "pack_size"]

QUOTE_SCHEMA = (
    "sheet_id bigint, row_no bigint, pip_code string, product_name string, pack_size string, supplier string, "
    "channel string, source_column string, valid_from date, quoted_on date, batch_id string, quoted_price double"
)

QUOTE_COLUMNS = [
    "sheet_id",
    "row_no",
    "pip_code",
    "product_name",
    "pack_size",
    "supplier",
    "channel",
    "source_column",
    "valid_from",
    "quoted_on",
    "batch_id",
    "quoted_price",
]


def coerce_prices(sheet_cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every non-null price-column cell with its parsed price (NULL when it does not parse)."""
    return price_cell_values(sheet_cells, catalog).select(
        "sheet_id", "row_no", "header", "raw", coerce_price(F.col("raw")).alias("price")
    )


def invalid_price_cells(sheet_cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-empty price cells that give no quote, with the reason: not_numeric, not_finite or not_positive."""
    return (
        price_cell_values(sheet_cells, catalog)
        .select("sheet_id", "row_no", "header", "raw", price_reason(F.col("raw")).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def unpivot_prices(sheet_cells: DataFrame, names: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per body row and price column of its sheet, with the raw cell value or NULL.

    Rows are assembled in one shuffle on ``(sheet_id, row_no)``; the expansion to
    one row per price column happens after it, against the per-sheet column list.
    """
    rows = rows_with_prices(sheet_cells, names, catalog, positive_only=False)
    rows = rows.withColumn("cells", F.map_from_entries("entries")).drop("entries")
    # One row per sheet, broadcast: joined column by column, all rows of a sheet could meet in one task.
    cols = catalog.groupBy("sheet_id").agg(F.collect_list(F.struct("header", "col_no")).alias("columns"))
    return rows.join(F.broadcast(cols), "sheet_id", "inner").select("sheet_id", "row_no", *IDENTITY, "cells", F.inline("columns")).select(
        "sheet_id",
        "row_no",
        *IDENTITY,
        "header",
        F.try_element_at(F.col("cells"), F.col("col_no")).alias("raw"),
    )


def positive_prices(sheet_cells: DataFrame, names: DataFrame, catalog: DataFrame, require_key_column: bool = False) -> DataFrame:
    """Body rows and price columns whose cell is a finite price above zero, with the header attributes.

    Returns ``sheet_id, row_no, pip_code, product_name, pack_size, header, price,
    supplier, channel, valid_from``. With ``require_key_column``, sheets that have
    no column named exactly as the key header give nothing.
    """
    if require_key_column:
        catalog = keyed_catalog(catalog, names)
    rows = rows_with_prices(sheet_cells, names, catalog, positive_only=True)
    return quotes_from_rows(rows, catalog)


def quotes_from_rows(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode assembled rows to one row per kept price cell and attach its header's attributes."""
    cells = rows.select("sheet_id", "row_no", *IDENTITY, F.explode("entries").alias("e")).select(
        "sheet_id", "row_no", *IDENTITY, "e.col_no", "e.price"
    )
    attrs = catalog.select("sheet_id", "col_no", "header", "supplier", "channel", "valid_from")
    return with_columns_of_sheet(cells, attrs).select(
        "sheet_id", "row_no", *IDENTITY, "header", "price", "supplier", "channel", "valid_from"
    )


def keyed_catalog(catalog: DataFrame, names: DataFrame) -> DataFrame:
    """Price columns of sheets that have a column named exactly as the key header."""
    return catalog.join(keyed_sheets(names), "sheet_id", "left_semi")


def stamp_batch(enriched: DataFrame, stamp: RunStamp) -> DataFrame:
    """Add the run date and batch id, the same on every row."""
    return enriched.withColumns({"quoted_on": F.lit(stamp.quoted_on), "batch_id": F.lit(stamp.batch_id)})


def price_quotes(sheet_cells: DataFrame, names: DataFrame, catalog: DataFrame, stamp: RunStamp) -> DataFrame:
    """The long quote table of one batch, over all sheets that have the key column."""
    return finish_quotes(positive_prices(sheet_cells, names, catalog, require_key_column=True), stamp)


def finish_quotes(enriched: DataFrame, stamp: RunStamp) -> DataFrame:
    """Stamp enriched quotes and give them the quote table's column names and order."""
    q = stamp_batch(enriched, stamp)
    return q.select(
        "sheet_id",
        "row_no",
        *IDENTITY,
        "supplier",
        "channel",
        F.col("header").alias("source_column"),
        "valid_from",
        "quoted_on",
        "batch_id",
        F.col("price").alias("quoted_price"),
    )
