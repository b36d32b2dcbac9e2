"""Warehouse-side operators: dimension upserts, id resolution, staging and batch bookkeeping.

The warehouse tables are plain tables; changes are expressed as joins and
unions that produce the next snapshot, so a rerun with the same input gives the
same rows and a batch is never appended twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricesheet.functions.text import single_spaced, strip
from pricesheet.operators.catalog import resolve_supplier_channel

STAGING_COLUMNS = [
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
STAGING_PRICE_TYPE = "decimal(38,18)"


def latest_products(product_dim: DataFrame) -> DataFrame:
    """One warehouse product per key: the latest ``updated_at``, then the larger id."""
    latest = F.max_by(F.struct("product_id", "name", "pack_size"), F.struct("updated_at", "product_id"))
    return product_dim.groupBy("pip_code").agg(latest.alias("p")).select(
        "pip_code", "p.product_id", "p.name", "p.pack_size"
    )


def incoming_products(product_rows: DataFrame) -> DataFrame:
    """This batch's products reduced to one row per key: the least (name, pack size), NULLs first."""
    least = F.min(F.struct("name", "pack_size"))
    return product_rows.groupBy("pip_code").agg(least.alias("p")).select("pip_code", "p.name", "p.pack_size")


def upsert_products(product_dim: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Next product table: incoming rows win on name and pack size, known keys keep their id."""
    old = latest_products(product_dim)
    new = incoming_products(product_rows).withColumn("in_batch", F.lit(True))
    j = old.alias("o").join(new.alias("n"), "pip_code", "full_outer")
    has_new = F.col("n.in_batch").isNotNull()
    return j.select(
        "pip_code",
        F.col("o.product_id").alias("product_id"),
        F.when(has_new, F.col("n.name")).otherwise(F.col("o.name")).alias("name"),
        F.when(has_new, F.col("n.pack_size")).otherwise(F.col("o.pack_size")).alias("pack_size"),
        F.col("o.product_id").isNull().alias("is_new"),
    )


def upsert_suppliers(supplier_dim: DataFrame, supplier_names: DataFrame) -> DataFrame:
    """Next supplier table: every known or incoming name once; known names keep their smallest id."""
    old = supplier_dim.groupBy("name").agg(F.min("supplier_id").alias("supplier_id"))
    new = supplier_names.select("name").distinct()
    return old.join(new, "name", "full_outer").select(
        "name", "supplier_id", F.col("supplier_id").isNull().alias("is_new")
    )


def match_key(value: Column, *row: str) -> Column:
    """``value`` as a join key. A row without a value gets a key of its own, made from the columns
    ``row``: it matches nothing, and such rows spread over all partitions instead of filling one."""
    return F.coalesce(F.concat(F.lit("="), value), F.concat_ws(":", F.lit("row"), *row))


def with_ids(quotes: DataFrame, suppliers_table: DataFrame, products_table: DataFrame) -> DataFrame:
    """Add ``supplier_id`` and ``product_id`` to each quote, by exact name and key; NULL when unknown.

    Both lookups have one row per key, so a quote is never multiplied. An empty supplier has no id.
    """
    s = suppliers_table.filter(F.col("name") != "").select(F.col("name").alias("supplier"), "supplier_id")
    p = products_table.select(F.concat(F.lit("="), F.col("pip_code")).alias("code"), "product_id")
    return (
        quotes.withColumn("code", match_key(F.col("pip_code"), "sheet_id", "row_no"))
        .join(s, "supplier", "left")
        .join(p, "code", "left")
        .drop("code")
    )


def resolve_ids(quotes: DataFrame, suppliers_table: DataFrame, products_table: DataFrame) -> DataFrame:
    """Warehouse supplier and product ids of each quote, one row per quote."""
    keys = quotes.select("sheet_id", "row_no", "source_column", "supplier", "pip_code")
    return with_ids(keys, suppliers_table, products_table).select(
        "sheet_id", "row_no", "source_column", "supplier_id", "product_id"
    )


def to_staging(quotes: DataFrame) -> DataFrame:
    """Quotes in the warehouse staging schema; prices become decimal(38,18), rounded half-up.

    Prices too large for that type are left out here; ``oversize_quotes`` lists them.
    """
    price = F.col("quoted_price").try_cast(STAGING_PRICE_TYPE)
    return quotes.select(*STAGING_COLUMNS[:-1], price.alias("quoted_price")).filter(F.col("quoted_price").isNotNull())


def oversize_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes whose price does not fit the staging type, with the reason, for buyers to check."""
    fits = F.col("quoted_price").try_cast(STAGING_PRICE_TYPE).isNotNull()
    return quotes.filter(~fits).withColumn("reason", F.lit("too_large"))


def dedupe_quote_history(history: DataFrame) -> DataFrame:
    """The quote table without rows repeated by batches loaded twice."""
    return history.select(*STAGING_COLUMNS).distinct()


def loaded_batches(history: DataFrame) -> DataFrame:
    """Per batch: first quote date, rows, distinct rows, and whether it was loaded more than once.

    A batch counts as loaded twice when it has at least twice as many rows as
    distinct rows and every distinct row occurs an even number of times.
    """
    per_row = history.groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    return per_row.groupBy("batch_id").agg(
        F.min("quoted_on").alias("quoted_on"),
        F.sum("k").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.bool_and(F.col("k") % 2 == 0).alias("all_even"),
    ).select(
        "batch_id",
        "quoted_on",
        "n_rows",
        "n_distinct",
        ((F.col("n_rows") >= 2 * F.col("n_distinct")) & F.col("all_even")).alias("loaded_twice"),
    )


def restate_history_suppliers(history: DataFrame, last_aliases: DataFrame) -> DataFrame:
    """How today's aliases and header rules would restate supplier and channel of loaded quotes.

    History is first reduced to one row per (source column, supplier, channel);
    each distinct source column is resolved once. Only changed groups are listed.
    """
    groups = history.groupBy("source_column", "supplier", "channel").agg(F.count(F.lit(1)).alias("rows"))
    resolved = resolve_supplier_channel(
        history.select(F.col("source_column").alias("header")).filter(F.col("header").isNotNull()).distinct(),
        last_aliases,
    ).select(F.col("header").alias("source_column"), F.col("supplier").alias("new_supplier"), F.col("channel").alias("new_channel"))
    changed = ~(F.col("supplier").eqNullSafe(F.col("new_supplier")) & F.col("channel").eqNullSafe(F.col("new_channel")))
    return groups.join(resolved, "source_column", "left").filter(changed).select(
        "source_column",
        F.col("supplier").alias("old_supplier"),
        F.col("channel").alias("old_channel"),
        "new_supplier",
        "new_channel",
        F.col("rows").cast("long").alias("rows"),
    )


PRICE_SERIES = ["pip_code", "supplier", "channel"]


def start_prices(history: DataFrame) -> DataFrame:
    """One loaded price for each start date of a product key, supplier and channel.

    A quote starts on its valid-from date, or on its quote date when undated. Of
    several quotes with one start, the latest quoted wins, then the greatest batch
    id, then the lowest price. Quotes without a product key are left out.
    Returns ``pip_code, supplier, channel, starts_on, quoted_price``.
    """
    latest = F.max(F.struct("quoted_on", "batch_id", (-F.col("quoted_price")).alias("least")))
    return (
        history.filter(F.col("pip_code").isNotNull())
        .groupBy(*PRICE_SERIES, F.coalesce("valid_from", "quoted_on").alias("starts_on"))
        .agg(latest.alias("w"))
        .select(*PRICE_SERIES, "starts_on", (-F.col("w.least")).cast(STAGING_PRICE_TYPE).alias("quoted_price"))
    )


def price_validity_periods(history: DataFrame) -> DataFrame:
    """The price in force over time, per product key, supplier and channel.

    Equal prices in a row form one period, which ends on the day the next one
    starts; the last has no end. Quotes are reduced to one row per start date
    before any series is ordered.
    """
    in_order = Window.partitionBy(*PRICE_SERIES).orderBy("starts_on")
    changed = ~F.col("quoted_price").eqNullSafe(F.lag("quoted_price").over(in_order))
    periods = start_prices(history).withColumn("changed", changed).filter("changed")
    return periods.select(*PRICE_SERIES, "starts_on", F.lead("starts_on").over(in_order).alias("ends_on"), "quoted_price")


def recover_missing_codes(quote_rows: DataFrame, product_dim: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Product codes for quoted sheet rows that lack one, found by name and pack size.

    Names agree whatever their case and spacing; pack sizes agree once stripped
    and without a final ``.0``. Codes are sought among the warehouse products and
    this batch's. ``n_codes`` counts the codes found; ``pip_code`` is filled only
    when there is exactly one. Rows without a name find none.
    """
    name = F.nullif(F.lower(single_spaced(F.col("name"))), F.lit(""))
    pack = F.regexp_replace(strip(F.col("pack_size")), r"^([0-9]+)\.0$", "$1")
    # A missing pack size equals only a missing one, so the two cases are told apart in the key.
    item = F.concat(name, F.lit("\n"), F.coalesce(F.concat(F.lit("="), pack), F.lit("")))
    columns = ["pip_code", "name", "pack_size"]
    known = product_dim.select(*columns).unionByName(product_rows.select(*columns))
    codes = (
        known.select(F.concat(F.lit("="), item).alias("item"), "pip_code")
        .filter(F.col("item").isNotNull() & F.col("pip_code").isNotNull())
        .distinct()
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("n"), F.min("pip_code").alias("code"))
    )
    rows = quote_rows.filter(F.col("pip_code").isNull() & (F.size("entries") > 0)).select(
        "sheet_id", "row_no", F.col("product_name").alias("name"), "pack_size"
    )
    return rows.withColumn("item", match_key(item, "sheet_id", "row_no")).join(codes, "item", "left").select(
        "sheet_id",
        "row_no",
        F.col("name").alias("product_name"),
        "pack_size",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_codes"),
        F.when(F.col("n") == 1, F.col("code")).alias("pip_code"),
    )
