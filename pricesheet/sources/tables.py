"""Lazy access to the decoded sheet tables, control tables and warehouse tables.

Tables are Parquet datasets named ``<name>.parquet`` inside one folder. Reads are
lazy: each query prunes columns and pushes filters into the scan itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "sheet_files",
    "sheet_headers",
    "sheet_cells",
    "column_map",
    "supplier_alias",
    "product_dim",
    "supplier_dim",
    "quote_history",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class SheetTables:
    """The job's inputs as DataFrames; any of them may be replaced, e.g. by a CSV scan."""

    sheet_headers: DataFrame
    sheet_cells: DataFrame
    column_map: DataFrame
    supplier_alias: DataFrame
    sheet_files: DataFrame | None = None
    product_dim: DataFrame | None = None
    supplier_dim: DataFrame | None = None
    quote_history: DataFrame | None = None

    @staticmethod
    def load(spark: SparkSession, folder: str) -> SheetTables:
        def r(name: str) -> DataFrame:
            return read_table(spark, folder, name)

        return SheetTables(
            sheet_headers=r("sheet_headers"),
            sheet_cells=r("sheet_cells"),
            column_map=r("column_map"),
            supplier_alias=r("supplier_alias"),
            sheet_files=r("sheet_files"),
            product_dim=r("product_dim"),
            supplier_dim=r("supplier_dim"),
            quote_history=r("quote_history"),
        )

    def replace(self, **kw) -> SheetTables:
        d = dict(self.__dict__)
        d.update(kw)
        return SheetTables(**d)
