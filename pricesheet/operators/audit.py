"""Audit reports of a batch: duplicate columns, profiles, unmapped headers, alias problems,
rejected and re-uploaded sheets, per-column yield, and the manifest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricesheet.functions import rules
from pricesheet.functions.cells import (
    REASON_NOT_FINITE,
    REASON_NOT_NUMERIC,
    REASON_NOT_POSITIVE,
    is_number,
    price_reason,
)
from pricesheet.functions.runtime import RunStamp
from pricesheet.functions.text import strip
from pricesheet.operators.ordering import with_position
from pricesheet.operators.rows import cell_values
from pricesheet.plans.storage import stored

# ---- column signatures and duplicate columns ---------------------------------


_ROWS_AT_ONCE = 100_000


def _md5_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Emit one MD5 per column from its filled cells ``(sheet_id, col_no, place, text)``, in order.

    ``place`` counts the sheet's body rows from 0. Rows between two cells are
    missing ones, whose markers are added here. Each column ends with a row
    without text, placed after the sheet's last.
    """
    sep, missing = rules.SIGNATURE_SEPARATOR.encode(), rules.MISSING_MARKER.encode()
    digest, at = hashlib.md5(), 0
    for pdf in batches:
        done = []
        for sheet_id, col_no, place, text in zip(pdf["sheet_id"], pdf["col_no"], pdf["place"], pdf["text"]):
            while at < place:
                n = min(place - at, _ROWS_AT_ONCE)
                digest.update((sep if at else b"") + sep.join([missing] * n))
                at += n
            if text is not None:
                digest.update((sep if at else b"") + text.encode())
                at += 1
            else:
                done.append((sheet_id, col_no, digest.hexdigest()))
                digest, at = hashlib.md5(), 0
        yield pd.DataFrame(done, columns=["sheet_id", "col_no", "signature"])


def column_signature(sheet_cells: DataFrame, price_values: DataFrame, catalog: DataFrame) -> DataFrame:
    """MD5 of each price column's canonical texts joined with ``|`` in ascending row order.

    The digest is sequential by definition, so each column is hashed by one task,
    streaming over its filled cells sorted on disk. Missing cells are never
    shuffled: a cell carries its row's place in the sheet, and the markers between
    cells are added while hashing. Columns of a sheet with no body rows get the
    digest of empty text. Returns ``sheet_id, header, signature``.
    """
    rows = with_position(sheet_cells.select("sheet_id", "row_no").distinct(), "sheet_id", "row_no")
    sheets = rows.groupBy("sheet_id").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    columns = catalog.select("sheet_id", "col_no", "header")
    ends = columns.join(sheets, "sheet_id", "left").select(
        "sheet_id", "col_no", F.coalesce("n", F.lit(0)).alias("place"), F.lit(None).cast("string").alias("text")
    )
    filled = (
        price_values.select("sheet_id", "row_no", "col_no", strip(F.col("raw")).alias("text"))
        .join(rows, ["sheet_id", "row_no"])
        .join(sheets, "sheet_id")
        .select("sheet_id", "col_no", (F.col("position") - F.col("first")).alias("place"), "text")
    )
    digests = (
        filled.unionByName(ends)
        .repartition("sheet_id", "col_no")
        .sortWithinPartitions("sheet_id", "col_no", "place")
        .mapInPandas(_md5_columns, "sheet_id long, col_no int, signature string")
    )
    return columns.join(digests, ["sheet_id", "col_no"]).select("sheet_id", "header", "signature")


def _fingerprints(texts: DataFrame) -> DataFrame:
    """Per column: count and two independent XOR-folded 64-bit hashes of its (row_no, text) pairs."""
    return texts.groupBy("sheet_id", "col_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("row_no", "text")).alias("h1"),
        F.bit_xor(F.xxhash64("text", "row_no", F.lit("salt"))).alias("h2"),
    )


def _members(col_fp: DataFrame) -> DataFrame:
    """Candidate groups of equal fingerprints within a sheet, with their first member by map_no."""
    w = Window.partitionBy("sheet_id", "n", "h1", "h2")
    return col_fp.withColumns(
        {
            "group_size": F.count(F.lit(1)).over(w),
            "rep_col_no": F.min_by("col_no", "map_no").over(w),
        }
    ).filter(F.col("group_size") > 1)


def duplicate_columns(price_values: DataFrame, catalog: DataFrame) -> DataFrame:
    """Groups of two or more price columns of a sheet whose canonical texts agree on every body row.

    Missing cells and cells whose stripped text is the missing marker read the
    same, so only other cells take part. Each column is summarised in parallel by
    a count and two 64-bit hashes of its (row, text) pairs; columns with equal
    summaries are candidates, and each candidate is then checked cell by cell
    against the first member of its group, so reported groups are exact.
    Returns ``sheet_id, signature, columns, count``.
    """
    texts = (
        price_values.select("sheet_id", "row_no", "col_no", strip(F.col("raw")).alias("text"))
        .filter(F.col("text") != rules.MISSING_MARKER)
    )
    fp = _fingerprints(texts)
    col_fp = (
        catalog.select("sheet_id", "col_no", "header", "map_no")
        .join(fp, ["sheet_id", "col_no"], "left")
        .fillna({"n": 0, "h1": 0, "h2": 0})
    )
    members = _members(col_fp)
    # A row holds at most one cell per column of its sheet, so these lists stay short.
    same_row = (
        texts.join(members.select("sheet_id", "col_no", "rep_col_no"), ["sheet_id", "col_no"])
        .groupBy("sheet_id", "rep_col_no", "row_no")
        .agg(
            F.max(F.when(F.col("col_no") == F.col("rep_col_no"), F.col("text"))).alias("rep_text"),
            F.collect_list(F.struct("col_no", "text")).alias("cells"),
        )
    )
    matched = (
        same_row.select("sheet_id", F.explode(F.filter("cells", lambda c: c["text"] == F.col("rep_text"))).alias("cell"))
        .groupBy("sheet_id", F.col("cell.col_no").alias("col_no"))
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    verified = (
        members.join(matched, ["sheet_id", "col_no"], "left")
        .filter(F.coalesce(F.col("matched"), F.lit(0)) == F.col("n"))
    )
    ordered = F.array_sort(F.collect_list(F.struct("map_no", "header")))
    groups = verified.groupBy("sheet_id", "n", "h1", "h2").agg(
        F.count(F.lit(1)).alias("count"),
        F.array_join(F.transform(ordered, lambda m: m["header"]), rules.MEMBER_SEPARATOR).alias("columns"),
    )
    return groups.filter(F.col("count") > 1).select(
        "sheet_id",
        F.md5(F.concat_ws(":", F.col("sheet_id"), F.col("n"), F.col("h1"), F.col("h2"))).alias("signature"),
        "columns",
        "count",
    )


def sort_duplicates(duplicates: DataFrame) -> DataFrame:
    """The duplicate report numbered with the largest groups first, then by sheet and members."""
    return with_position(
        duplicates.select("sheet_id", "columns", "count"),
        F.col("count").desc(),
        F.col("sheet_id").asc(),
        F.col("columns").asc(),
    )


# ---- column profiles -----------------------------------------------------------


def half_even_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half-even to ``places`` decimals, decided in exact integer arithmetic.

    Dividing as doubles first would misplace ties such as 71/80 = 0.8875, whose
    nearest double lies just below the tie. Requires ``den > 0``.
    """
    scaled = num * F.lit(10**places)
    rest = F.pmod(scaled, den)
    q = ((scaled - rest) / den).cast("long")
    twice_rest = rest * 2
    up = (twice_rest > den) | ((twice_rest == den) & (q % 2 == 1))
    return (q + F.when(up, 1).otherwise(0)) / F.lit(float(10**places))


def profile_columns(sheet_cells: DataFrame, names: DataFrame, n_samples: int = 3) -> DataFrame:
    """Non-null count, numeric share and the first distinct sample values of every sheet column.

    Values are counted once per body row. The counts are written to the checkpoint folder
    when this is called, and everything else is read from them, so cells are read
    once. Samples are the first ``n_samples`` distinct values by first row, joined with
    ``; ``; the top-k per column is a window limited before its shuffle, so no column
    is gathered whole.
    """
    v = cell_values(sheet_cells).filter(F.col("value").isNotNull())
    # Dealt by value first, so that distinct rows and values are both counted after one shuffle.
    per_value = v.repartition("sheet_id", "col_no", "value").groupBy("sheet_id", "col_no", "value").agg(
        F.countDistinct("row_no").alias("n"), F.min("row_no").alias("first_row")
    )
    per_value = stored(per_value, "value_counts")
    totals = per_value.groupBy("sheet_id", "col_no").agg(
        F.sum("n").alias("non_null"),
        F.sum(F.when(is_number(F.col("value")), F.col("n")).otherwise(F.lit(0))).alias("numeric"),
    )
    rank = F.row_number().over(Window.partitionBy("sheet_id", "col_no").orderBy("first_row"))
    samples = (
        per_value.withColumn("rank", rank)
        .filter(F.col("rank") <= n_samples)
        .groupBy("sheet_id", "col_no")
        .agg(F.array_sort(F.collect_list(F.struct("first_row", "value"))).alias("s"))
        .select("sheet_id", "col_no", F.array_join(F.transform("s", lambda x: x["value"]), "; ").alias("samples"))
    )
    non_null = F.coalesce(F.col("non_null"), F.lit(0)).cast("long")
    fraction = F.when(non_null > 0, half_even_ratio(F.col("numeric").cast("long"), non_null, 3)).otherwise(F.lit(0.0))
    return (
        names.select("sheet_id", "col_no", F.col("name").alias("header"))
        .join(totals, ["sheet_id", "col_no"], "left")
        .join(samples, ["sheet_id", "col_no"], "left")
        .select(
            "sheet_id",
            "header",
            non_null.alias("non_null"),
            fraction.cast("double").alias("numeric_fraction"),
            F.coalesce(F.col("samples"), F.lit("")).alias("samples"),
        )
    )


# ---- mapping, alias and sheet checks -------------------------------------------


def _loose(c):
    return F.lower(strip(c))


def unmapped_headers(names: DataFrame, column_map: DataFrame) -> DataFrame:
    """Sheet columns the mapping does not name exactly, flagged when a mapping header differs only by case or padding."""
    mapped = column_map.select(F.col("header").alias("name")).filter(F.col("name").isNotNull()).distinct()
    loose = column_map.select(_loose(F.col("header")).alias("loose")).filter(F.col("loose").isNotNull()).distinct()
    return (
        names.join(mapped, "name", "left_anti")
        .withColumn("loose", _loose(F.col("name")))
        .join(loose.withColumn("hit", F.lit(True)), "loose", "left")
        .select("sheet_id", "col_no", "name", F.coalesce(F.col("hit"), F.lit(False)).alias("near_match"))
    )


def alias_conflicts(supplier_alias: DataFrame) -> DataFrame:
    """Headers with two or more alias rows, how many distinct overrides they hold, and the winner."""
    last = F.max(F.struct("alias_no", "alias_supplier", "alias_channel"))
    return (
        supplier_alias.filter(F.col("header").isNotNull())
        .groupBy("header")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct("alias_supplier", "alias_channel")).alias("n_distinct"),
            last.alias("w"),
        )
        .filter(F.col("n_rows") >= 2)
        .select(
            "header",
            "n_rows",
            "n_distinct",
            F.col("w.alias_no").alias("winning_alias_no"),
            F.col("w.alias_supplier").alias("winning_supplier"),
            F.col("w.alias_channel").alias("winning_channel"),
        )
    )


def unmatched_aliases(supplier_alias: DataFrame, price_columns: DataFrame) -> DataFrame:
    """Alias rows that match no price header exactly, with the nearest header by case and padding."""
    headers = price_columns.select("header").distinct()
    near = headers.groupBy(_loose(F.col("header")).alias("loose")).agg(F.min("header").alias("near_header"))
    return (
        supplier_alias.select("alias_no", "header")
        .join(headers, "header", "left_anti")
        .withColumn("loose", _loose(F.col("header")))
        .join(near, "loose", "left")
        .select("alias_no", "header", "near_header")
    )


def reuploaded_sheets(sheet_files: DataFrame) -> DataFrame:
    """Sheets whose (file hash, sheet name) was uploaded earlier, with the first such sheet.

    The first upload of each group is found by a parallel aggregate, not by
    sorting the group, so a group of many copies is never gathered.
    """
    first = sheet_files.groupBy("file_hash", "sheet_name").agg(
        F.min_by("sheet_id", F.struct("uploaded_at", "sheet_id")).alias("first_sheet_id")
    )
    return (
        sheet_files.join(first, ["file_hash", "sheet_name"], "inner")
        .filter(F.col("sheet_id") != F.col("first_sheet_id"))
        .select("sheet_id", "first_sheet_id", "file_hash")
    )


def rejected_sheets(sheet_files: DataFrame, names: DataFrame) -> DataFrame:
    """Sheets that cannot be staged: no header row, or no column named exactly as the key header."""
    per_sheet = names.groupBy("sheet_id").agg(F.max(F.col("name") == rules.KEY_HEADER).alias("has_key"))
    reason = (
        F.when(F.col("has_key").isNull(), F.lit("no header row"))
        .when(~F.col("has_key"), F.lit("missing key column"))
    )
    return (
        sheet_files.select("sheet_id", "file_name")
        .join(per_sheet, "sheet_id", "left")
        .select("sheet_id", "file_name", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


# ---- per-column quote counts ---------------------------------------------------


def quotes_per_column(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy("sheet_id", F.col("source_column").alias("header")).agg(F.count(F.lit(1)).alias("quotes"))


def undated_price_columns(catalog: DataFrame, quotes: DataFrame) -> DataFrame:
    """Price columns whose header gives no valid-from date, with how many quotes they gave."""
    return (
        catalog.filter(F.col("valid_from").isNull())
        .select("sheet_id", "header", "supplier", "channel")
        .join(quotes_per_column(quotes), ["sheet_id", "header"], "left")
        .select("sheet_id", "header", "supplier", "channel", F.coalesce(F.col("quotes"), F.lit(0)).cast("long").alias("quotes"))
    )


def stale_price_columns(catalog: DataFrame, quotes: DataFrame, stamp: RunStamp, months: int = 12) -> DataFrame:
    """Price columns whose valid-from month lies more than ``months`` before the run's, with their quotes.

    Calendar months are counted, whatever the day. Undated columns are left to ``undated_price_columns``.
    """
    run_month = stamp.run_ts.year * 12 + stamp.run_ts.month
    old = F.lit(run_month) - (F.year("valid_from") * 12 + F.month("valid_from"))
    attributes = ["sheet_id", "header", "supplier", "channel", "valid_from", "months_old"]
    return (
        catalog.withColumn("months_old", old.cast("long"))
        .filter(F.col("months_old") > months)
        .select(*attributes)
        .join(quotes_per_column(quotes), ["sheet_id", "header"], "left")
        .select(*attributes, F.coalesce(F.col("quotes"), F.lit(0)).cast("long").alias("quotes"))
    )


def price_column_yield(catalog: DataFrame, price_values: DataFrame) -> DataFrame:
    """Per price column: filled cells, kept quotes and rejected cells by reason."""
    r = price_values.select("sheet_id", "header", price_reason(F.col("raw")).alias("reason"))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    counts = r.groupBy("sheet_id", "header").agg(
        F.count(F.lit(1)).alias("cells"),
        n(F.col("reason").isNull()).alias("quotes"),
        n(F.col("reason") == REASON_NOT_NUMERIC).alias("not_numeric"),
        n(F.col("reason") == REASON_NOT_FINITE).alias("not_finite"),
        n(F.col("reason") == REASON_NOT_POSITIVE).alias("not_positive"),
    )
    cols = ["cells", "quotes", "not_numeric", "not_finite", "not_positive"]
    return catalog.select("sheet_id", "header", "supplier").join(counts, ["sheet_id", "header"], "left").select(
        "sheet_id", "header", "supplier", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


# ---- batch id and manifest -------------------------------------------------------


def first_batch_id(quotes: DataFrame) -> DataFrame:
    """The batch id shared by all quotes, or NULL when there are none (one row)."""
    return quotes.agg(F.max("batch_id").alias("batch_id"))


MANIFEST_SCHEMA = (
    "batch_id string, rows struct<products:bigint,suppliers:bigint,supplier_items:bigint,price_quotes:bigint,"
    "reference_columns:bigint,duplicates:bigint>, inputs struct<sheets:string,headers:string,mapping:string,alias:string>, "
    "created_at_utc string"
)


def manifest_inputs(sheets: str = "sheet_cells", headers: str = "sheet_headers", mapping: str = "column_map", alias: str = "supplier_alias"):
    return F.struct(
        F.lit(sheets).alias("sheets"),
        F.lit(headers).alias("headers"),
        F.lit(mapping).alias("mapping"),
        F.lit(alias).alias("alias"),
    )


def run_manifest(outputs: dict[str, DataFrame], stamp: RunStamp, inputs=None) -> DataFrame:
    """One row: batch id, row counts of the six outputs, input names and creation time.

    All six counts and the batch id come from one aggregation over a union of the
    outputs reduced to a tag column, so the outputs are not scanned six times
    over and nothing is joined.
    """
    tagged = None
    for name in rules.OUTPUT_NAMES:
        part = outputs[name].select(
            F.lit(name).alias("output"),
            (F.col("batch_id") if name == "price_quotes" else F.lit(None).cast("string")).alias("batch_id"),
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = [F.count_if(F.col("output") == n).cast("long").alias(n) for n in rules.OUTPUT_NAMES]
    agg = tagged.agg(F.max("batch_id").alias("batch_id"), *counts)
    return agg.select(
        "batch_id",
        F.struct(*[F.col(n) for n in rules.OUTPUT_NAMES]).alias("rows"),
        (inputs if inputs is not None else manifest_inputs()).alias("inputs"),
        F.lit(stamp.created_at_utc).alias("created_at_utc"),
    )


__all__ = [
    "column_signature",
    "duplicate_columns",
    "sort_duplicates",
    "profile_columns",
    "unmapped_headers",
    "alias_conflicts",
    "unmatched_aliases",
    "reuploaded_sheets",
    "rejected_sheets",
    "undated_price_columns",
    "price_column_yield",
    "first_batch_id",
    "run_manifest",
]
