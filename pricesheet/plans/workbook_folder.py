"""Stage quotes from a folder of uploaded workbooks and report what each upload held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesheet.operators.audit import quotes_per_column
from pricesheet.plans.context import Batch, run_stamp
from pricesheet.sources.tables import SheetTables
from pricesheet.sources.workbooks import read_workbooks


def sheet_contents(headers: DataFrame, cells: DataFrame) -> DataFrame:
    """Per sheet: body rows with a cell, cells, and filled columns that have no header text."""
    per_row = cells.groupBy("sheet_id", "row_no").agg(F.count(F.lit(1)).alias("n"))
    rows = per_row.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("body_rows"), F.sum("n").alias("cells"))
    unnamed = headers.filter(F.coalesce("header", F.lit("")) == "").select("sheet_id", "col_no")
    # Cells are reduced to their columns first, so that few rows meet the headers.
    filled = cells.groupBy("sheet_id", "col_no").agg(F.count(F.lit(1)).alias("n")).join(unnamed, ["sheet_id", "col_no"])
    columns = filled.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("unnamed_columns"))
    return rows.join(columns, "sheet_id", "left")


def load_workbook_folder(spark: SparkSession, folder: str, uploads: DataFrame, tables: SheetTables, out_dir: str, run_ts=None) -> DataFrame:
    """Stage the workbooks that ``uploads`` lists below ``folder``, with the mapping and aliases of ``tables``.

    The quotes are written as a table to ``<out_dir>/quotes`` and the decoded cells
    to ``<out_dir>/decoded``; ``out_dir`` must be new. Returns one row per row of
    ``tables.sheet_files``, with zeros for a sheet that held nothing.
    """
    headers, cells = read_workbooks(spark, folder, uploads, f"{out_dir}/decoded")
    b = Batch(tables.replace(sheet_headers=headers, sheet_cells=cells), run_stamp(spark, run_ts))
    b.quotes.write.parquet(f"{out_dir}/quotes")
    quotes = quotes_per_column(spark.read.parquet(f"{out_dir}/quotes")).groupBy("sheet_id").agg(F.sum("quotes").alias("quotes"))
    report = tables.sheet_files.select("sheet_id", "file_name").join(sheet_contents(headers, cells), "sheet_id", "left")
    counts = ["body_rows", "cells", "unnamed_columns", "quotes"]
    return report.join(quotes, "sheet_id", "left").select("sheet_id", "file_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
