"""Header-level operators: column names, mapping buckets, aliases and the price-column catalog.

All of these work on per-column tables (one row per worksheet column or mapping
row), which are small next to the cell table. Every header rule runs once per
distinct header, never once per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricesheet.functions import rules
from pricesheet.functions.headers import classify_bucket, parse_header, parse_valid_from
from pricesheet.functions.runtime import RunStamp
from pricesheet.functions.text import strip, strip_to_null, title_case

MAPPING_REQUIRED = ("header", "bucket")
ALIAS_REQUIRED = ("header",)


class MissingColumnError(ValueError):
    """A control table lacks a field the job cannot do without."""


def require_columns(df: DataFrame, names, table: str) -> DataFrame:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks required field(s): {', '.join(missing)}")
    return df


def default_missing_columns(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Add each absent column of ``defaults`` (name to type) as NULL, so a mapping
    without notes or an alias table without supplier or channel still works."""
    for name, dtype in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def prepare_mapping(column_map: DataFrame) -> DataFrame:
    """Validate the mapping and default its optional notes field."""
    require_columns(column_map, ("map_no",) + MAPPING_REQUIRED, "mapping")
    return default_missing_columns(column_map, {"notes": "string"})


def prepare_aliases(supplier_alias: DataFrame) -> DataFrame:
    """Validate the alias table and default its optional supplier and channel fields."""
    require_columns(supplier_alias, ("alias_no",) + ALIAS_REQUIRED, "aliases")
    return default_missing_columns(supplier_alias, {"alias_supplier": "string", "alias_channel": "string"})


def normalize_headers(sheet_headers: DataFrame) -> DataFrame:
    """Give every worksheet column a unique name, as a spreadsheet reader does.

    A column's text is its header, or ``Unnamed: <col_no>`` for a NULL or empty one.
    Columns with a header are named first, each part by ``col_no``. The first use of a
    text keeps it; each later one becomes ``<text>.<k>`` with the least free k, which
    skips names that some column of the sheet has as its text. Names are computed per
    sheet, so the work is bounded by the width of a sheet, and run inside the JVM.

    Returns ``sheet_id, col_no, header, name``.
    """
    blank = F.col("header").isNull() | (F.col("header") == "")
    text = F.when(blank, F.concat(F.lit("Unnamed: "), F.col("col_no").cast("string"))).otherwise(F.col("header"))
    in_order = Window.partitionBy("sheet_id", "text").orderBy(blank, "col_no")
    cols = (
        sheet_headers.select("sheet_id", "col_no", "header", text.alias("text"))
        .withColumn("repeat", F.row_number().over(in_order) - 1)
        .groupBy("sheet_id")
        .agg(F.collect_list(F.struct("col_no", "header", "text", "repeat")).alias("cols"))
        .withColumn("texts", F.array_distinct(F.transform("cols", lambda c: c["text"])))
    )

    def name(c):
        numbered = F.filter("texts", lambda t: t.startswith(F.concat(c["text"], F.lit("."))))
        ends = F.transform(numbered, lambda t: t.substr(F.length(c["text"]) + 2, F.length(t)))
        taken = F.array_sort(F.transform(F.filter(ends, lambda e: e.rlike("^[1-9][0-9]{0,8}$")), lambda e: e.cast("int")))
        k = F.aggregate(taken, c["repeat"], lambda k, t: F.when(t <= k, k + 1).otherwise(k))
        return F.when(c["repeat"] == 0, c["text"]).otherwise(F.concat(c["text"], F.lit("."), k.cast("string")))

    named = F.transform("cols", lambda c: F.struct(c["col_no"].alias("col_no"), c["header"].alias("header"), name(c).alias("name")))
    return cols.select("sheet_id", F.inline(named))


def classify_columns(column_map: DataFrame) -> DataFrame:
    """Add ``final_bucket`` to every mapping row; notes that exclude a column win over its bucket."""
    m = prepare_mapping(column_map)
    return m.withColumn("final_bucket", classify_bucket(F.col("bucket"), F.col("notes")))


def mapping_present(classified: DataFrame, names: DataFrame) -> DataFrame:
    """Mapping rows whose header is exactly a column name of a sheet, one row per sheet.

    Returns ``sheet_id, map_no, header, final_bucket, col_no``.
    """
    n = names.select("sheet_id", "col_no", F.col("name").alias("header"))
    return classified.select("map_no", "header", "final_bucket").join(n, "header", "inner").select(
        "sheet_id", "map_no", "header", "final_bucket", "col_no"
    )


def select_price_columns(present: DataFrame) -> DataFrame:
    """Each sheet's price columns, once each, at the lowest mapping number that marks them as prices.

    Returns ``sheet_id, header, col_no, map_no``.
    """
    return (
        present.filter(F.col("final_bucket") == rules.BUCKET_PRICE)
        .groupBy("sheet_id", "header", "col_no")
        .agg(F.min("map_no").alias("map_no"))
        .select("sheet_id", "header", "col_no", "map_no")
    )


def reference_columns(classified: DataFrame, names: DataFrame, stamp: RunStamp) -> DataFrame:
    """Excluded (Reference/Derived) mapping rows whose header occurs in at least one sheet."""
    present_names = names.select(F.col("name").alias("header")).distinct()
    return (
        classified.filter(F.col("final_bucket") == rules.BUCKET_REFERENCE)
        .join(present_names, "header", "left_semi")
        .select(
            F.col("header").alias("column_name"),
            F.col("notes"),
            F.lit(stamp.quoted_on).alias("last_seen_on"),
        )
    )


def alias_last_wins(supplier_alias: DataFrame) -> DataFrame:
    """One alias row per exact header: the one last in file order, even if its fields are blank.

    Should two rows share an ordinal, the one with filled fields, then the
    larger text, wins, so the choice never depends on how the rows are split.
    """
    a = prepare_aliases(supplier_alias)
    last = F.max(F.struct("alias_no", "alias_supplier", "alias_channel"))
    return (
        a.filter(F.col("header").isNotNull())
        .groupBy("header")
        .agg(last.alias("w"))
        .select("header", "w.alias_no", "w.alias_supplier", "w.alias_channel")
    )


def parse_headers(headers: DataFrame) -> DataFrame:
    """Add the parsed ``parsed_supplier`` and ``parsed_channel`` of column ``header``."""
    return parse_header(headers, "header", "parsed_supplier", "parsed_channel")


def resolve_supplier_channel(headers: DataFrame, last_aliases: DataFrame) -> DataFrame:
    """Supplier and channel of each distinct ``header``: the last usable alias, else the parsed header.

    An alias with both fields blank is ignored; one with only a channel keeps the
    parsed supplier. A blank alias channel is never filled from the header.
    Suppliers are stripped and title-cased. Returns ``header, supplier, channel``.
    """
    a = last_aliases.select(
        "header",
        F.col("alias_no"),
        strip_to_null(F.col("alias_supplier")).alias("s"),
        strip_to_null(F.col("alias_channel")).alias("c"),
    )
    h = parse_headers(headers.select("header").distinct()).join(a, "header", "left")
    use_parsed = F.col("alias_no").isNull() | (F.col("s").isNull() & F.col("c").isNull())
    supplier = F.when(use_parsed | F.col("s").isNull(), F.col("parsed_supplier")).otherwise(F.col("s"))
    channel = F.when(use_parsed, F.col("parsed_channel")).otherwise(F.col("c"))
    return h.select(
        "header",
        title_case(strip(supplier)).alias("supplier"),
        strip_to_null(channel).alias("channel"),
    )


def price_column_catalog(price_columns: DataFrame, last_aliases: DataFrame) -> DataFrame:
    """One row per sheet price column with supplier, channel and valid-from.

    Returns ``sheet_id, header, col_no, map_no, supplier, channel, valid_from``.
    """
    resolved = resolve_supplier_channel(price_columns.select("header"), last_aliases).withColumn(
        "valid_from", parse_valid_from(F.col("header"))
    )
    return price_columns.join(resolved, "header", "inner").select(
        "sheet_id", "header", "col_no", "map_no", "supplier", "channel", "valid_from"
    )


def identity_roles(names: DataFrame) -> DataFrame:
    """Columns named exactly as an identity header, tagged ``key``, ``name`` or ``pack``."""
    role = (
        F.when(F.col("name") == rules.KEY_HEADER, F.lit("key"))
        .when(F.col("name") == rules.NAME_HEADER, F.lit("name"))
        .when(F.col("name") == rules.PACK_HEADER, F.lit("pack"))
    )
    return names.select("sheet_id", "col_no", role.alias("role")).filter(F.col("role").isNotNull())


def project_identity(names: DataFrame) -> DataFrame:
    """Per sheet, the position of the key, name and pack-size columns, or NULL when absent."""

    def pos(h):
        return F.min(F.when(F.col("name") == h, F.col("col_no")))

    return names.groupBy("sheet_id").agg(
        pos(rules.KEY_HEADER).alias("key_col"),
        pos(rules.NAME_HEADER).alias("name_col"),
        pos(rules.PACK_HEADER).alias("pack_col"),
    )


def keyed_sheets(names: DataFrame) -> DataFrame:
    """Sheets that have a column named exactly as the product key header."""
    return names.filter(F.col("name") == rules.KEY_HEADER).select("sheet_id").distinct()
