"""Dimension and bridge tables derived from a batch: products, suppliers, supplier items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesheet.operators.ordering import with_position
from pricesheet.operators.rows import keyed_sheet_rows


def products(rows: DataFrame) -> DataFrame:
    """Distinct (key, name, pack size) over keyed body rows; exact text, NULL equal to NULL.

    ``rows`` is any row assembly that holds every body row with a key cell.
    """
    return keyed_sheet_rows(rows).select(
        "pip_code", F.col("product_name").alias("name"), "pack_size"
    ).distinct()


def suppliers(catalog: DataFrame) -> DataFrame:
    """Distinct non-empty supplier names of all price columns, whether or not they gave quotes."""
    return (
        catalog.select(F.col("supplier").alias("name"))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .distinct()
    )


def sort_suppliers(supplier_names: DataFrame) -> DataFrame:
    """Supplier names numbered in ascending code-point order."""
    return with_position(supplier_names.select("name"), F.col("name").asc())


def supplier_items(quotes: DataFrame) -> DataFrame:
    """Distinct (supplier, key) pairs among kept quotes; a NULL key is a value of its own."""
    return quotes.select("supplier", "pip_code").distinct()


def product_name_conflicts(product_rows: DataFrame) -> DataFrame:
    """Keys with two or more product rows, with the number of distinct names and pack sizes."""
    return (
        product_rows.groupBy("pip_code")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.countDistinct("name").alias("n_names"),
            F.countDistinct("pack_size").alias("n_pack_sizes"),
        )
        .filter(F.col("n_variants") >= 2)
    )
