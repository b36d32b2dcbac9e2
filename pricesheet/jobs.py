"""Runnable jobs: each takes a Spark session and the folder of input tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the tables
lazily, build the plan from the operators, and leave the action to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesheet.functions.cells import canonical_text
from pricesheet.functions.headers import (
    detect_channel,
    is_excluded_by_notes,
    parse_header,
    parse_valid_from,
    strip_month_tokens,
    strip_noise_words,
)
from pricesheet.functions.text import normalize_text, strip, title_case
from pricesheet.operators import audit
from pricesheet.operators import catalog as cat
from pricesheet.operators import dimensions as dims
from pricesheet.operators import offers
from pricesheet.operators import price_history
from pricesheet.operators import proposals
from pricesheet.operators import quotes as q
from pricesheet.operators import rows as rw
from pricesheet.operators import similar
from pricesheet.operators import warehouse as wh
from pricesheet.operators import workbook_changes
from pricesheet.plans.context import Batch
from pricesheet.sources.tables import read_table


def _price_headers(b: Batch) -> DataFrame:
    return b.price_columns.select("header").distinct()


# ---- header and mapping rules -------------------------------------------------


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Unique column names per worksheet, the way a spreadsheet reader names them."""
    return Batch.open(spark, folder).names


def classify_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The final bucket of every mapping row."""
    return Batch.open(spark, folder).classified.select("map_no", "header", "final_bucket")


def normalize_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping bucket and notes as compared by the rules: stripped, lower-cased, NULL as empty."""
    m = Batch.open(spark, folder).tables.column_map
    return m.select("map_no", normalize_text(F.col("bucket")).alias("bucket_norm"), normalize_text(F.col("notes")).alias("notes_norm"))


def contains_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each mapping row's notes exclude its column."""
    m = Batch.open(spark, folder).tables.column_map
    return m.select("map_no", is_excluded_by_notes(F.col("notes")).alias("excluded"))


def mapping_present(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping rows whose header names a column of a sheet, per sheet."""
    return Batch.open(spark, folder).present.select("sheet_id", "map_no", "header", "final_bucket")


def select_price_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet's price columns."""
    return Batch.open(spark, folder).price_columns


def reference_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Excluded columns that occur in the sheets, with notes and the run date."""
    b = Batch.open(spark, folder)
    return cat.reference_columns(b.classified, b.names, b.stamp)


def alias_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """One alias per exact header: the last in file order."""
    return Batch.open(spark, folder).last_aliases


def resolve_supplier_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier and channel of every distinct price header."""
    b = Batch.open(spark, folder)
    return cat.resolve_supplier_channel(_price_headers(b), b.last_aliases)


def parse_valid_from_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid-from date of every distinct price header."""
    return _price_headers(Batch.open(spark, folder)).select("header", parse_valid_from(F.col("header")).alias("valid_from"))


def price_column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One lookup row per sheet price column."""
    return Batch.open(spark, folder).catalog


def parse_header_job(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier and channel parsed from every distinct price header, aliases aside."""
    h = _price_headers(Batch.open(spark, folder))
    return parse_header(h, "header", "supplier", "channel").select("header", "supplier", "channel")


def _lowered(header):
    return F.lower(strip(header))


def strip_month_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price headers with month-and-year fragments removed."""
    h = _price_headers(Batch.open(spark, folder))
    return h.select("header", strip_month_tokens(_lowered(F.col("header"))).alias("stripped_text"))


def strip_noise_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price headers after month removal, whitespace collapse and filler-word removal."""
    h = _price_headers(Batch.open(spark, folder))
    return h.select("header", strip_noise_words(strip_month_tokens(_lowered(F.col("header")))).alias("cleaned"))


def detect_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Channel words found in each price header, and the text left after removing them."""
    h = _price_headers(Batch.open(spark, folder))
    h = h.withColumn("cleaned", strip_noise_words(strip_month_tokens(_lowered(F.col("header")))))
    return detect_channel(h, "cleaned", "rest", "channel").select("header", "rest", "channel")


def title_case_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alias supplier names title-cased the way supplier names are written."""
    a = Batch.open(spark, folder).tables.supplier_alias
    v = a.select(F.col("alias_supplier").alias("value")).filter(F.col("value").isNotNull()).distinct()
    return v.select("value", title_case(F.col("value")).alias("titled"))


# ---- sheet rows and cells ------------------------------------------------------


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Identity row (key, name, pack size) of every sheet body row."""
    b = Batch.open(spark, folder)
    return rw.sheet_rows(b.tables.sheet_cells, b.names)


def keyed_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Body rows that have a product key."""
    b = Batch.open(spark, folder)
    return rw.keyed_sheet_rows(rw.sheet_rows(b.tables.sheet_cells, b.names))


def project_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Position of the identity columns of every sheet."""
    return cat.project_identity(Batch.open(spark, folder).names)


def coerce_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null price cell with its parsed price."""
    b = Batch.open(spark, folder)
    return q.coerce_prices(b.tables.sheet_cells, b.catalog)


def invalid_price_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Price cells that give no quote, with the reason."""
    b = Batch.open(spark, folder)
    return q.invalid_price_cells(b.tables.sheet_cells, b.catalog)


def unpivot_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per body row and price column, empty cells included."""
    b = Batch.open(spark, folder)
    return q.unpivot_prices(b.tables.sheet_cells, b.names, b.catalog)


def filter_positive_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Body rows and price columns whose cell is a finite price above zero."""
    b = Batch.open(spark, folder)
    p = q.positive_prices(b.tables.sheet_cells, b.names, b.catalog)
    return p.select("sheet_id", "row_no", *q.IDENTITY, "header", "price")


def enrich_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Kept price cells with supplier, channel and valid-from of their header."""
    b = Batch.open(spark, folder)
    return q.positive_prices(b.tables.sheet_cells, b.names, b.catalog)


def stamp_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched quotes stamped with the run date and batch id."""
    b = Batch.open(spark, folder)
    p = q.stamp_batch(q.positive_prices(b.tables.sheet_cells, b.names, b.catalog), b.stamp)
    return p.select("sheet_id", "row_no", "header", "price", "quoted_on", "batch_id")


def price_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The quote fact table: supplier, channel, valid-from and price per product row and price column."""
    return Batch.open(spark, folder).quotes


def canonical_cell_text(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical text of every price-column position of every body row."""
    b = Batch.open(spark, folder)
    u = q.unpivot_prices(b.tables.sheet_cells, b.names, b.catalog)
    return u.select("sheet_id", "row_no", "header", canonical_text(F.col("raw")).alias("text"))


# ---- dimensions ----------------------------------------------------------------


def _product_rows(b: Batch) -> DataFrame:
    return b.products


def _quotes(b: Batch) -> DataFrame:
    return b.quotes


def products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension of the batch: distinct key, name and pack size."""
    b = Batch.open(spark, folder)
    return dims.products(rw.identity_rows(b.tables.sheet_cells, b.names))


def suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier dimension of the batch: every supplier of a present price column."""
    return dims.suppliers(Batch.open(spark, folder).catalog)


def sort_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier names numbered in code-point order, as written to the supplier file."""
    return dims.sort_suppliers(dims.suppliers(Batch.open(spark, folder).catalog))


def supplier_items(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier by product pairs among the kept quotes."""
    return dims.supplier_items(_quotes(Batch.open(spark, folder)))


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys seen with more than one name or pack size."""
    b = Batch.open(spark, folder)
    return dims.product_name_conflicts(dims.products(rw.identity_rows(b.tables.sheet_cells, b.names)))


# ---- audit reports -------------------------------------------------------------


def column_signature(spark: SparkSession, folder: str) -> DataFrame:
    """MD5 fingerprint of each price column's full content in row order."""
    b = Batch.open(spark, folder)
    return audit.column_signature(b.tables.sheet_cells, rw.price_cell_values(b.tables.sheet_cells, b.catalog), b.catalog)


def duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical price columns within a sheet."""
    b = Batch.open(spark, folder)
    return audit.duplicate_columns(rw.price_cell_values(b.tables.sheet_cells, b.catalog), b.catalog)


def sort_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate report, largest groups first."""
    return audit.sort_duplicates(duplicate_columns(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null count, numeric share and sample values of every sheet column."""
    b = Batch.open(spark, folder)
    return audit.profile_columns(b.tables.sheet_cells, b.names)


def unmapped_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet columns the mapping does not mention."""
    b = Batch.open(spark, folder)
    return audit.unmapped_headers(b.names, b.tables.column_map)


def alias_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Headers with several alias rows, and the winner."""
    return audit.alias_conflicts(Batch.open(spark, folder).tables.supplier_alias)


def unmatched_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Alias rows that match no price column."""
    b = Batch.open(spark, folder)
    return audit.unmatched_aliases(b.tables.supplier_alias, b.price_columns)


def reuploaded_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Worksheets whose file was uploaded before."""
    return audit.reuploaded_sheets(Batch.open(spark, folder).tables.sheet_files)


def rejected_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets that cannot be staged for lack of a key column or header row."""
    b = Batch.open(spark, folder)
    return audit.rejected_sheets(b.tables.sheet_files, b.names)


def undated_price_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Price columns without a valid-from date, with their quote counts."""
    b = Batch.open(spark, folder)
    return audit.undated_price_columns(b.catalog, _quotes(b))


def stale_price_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Price columns more than twelve months old at the run date, with their quote counts."""
    b = Batch.open(spark, folder)
    return audit.stale_price_columns(b.catalog, b.quotes, b.stamp)


def price_column_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per price column: filled cells, kept quotes and rejections by reason."""
    b = Batch.open(spark, folder)
    return audit.price_column_yield(b.catalog, rw.price_cell_values(b.tables.sheet_cells, b.catalog))


def first_batch_id(spark: SparkSession, folder: str) -> DataFrame:
    """The batch id of the quotes, or NULL when there are none."""
    return audit.first_batch_id(_quotes(Batch.open(spark, folder)))


def batch_outputs(b: Batch) -> dict[str, DataFrame]:
    """The six lazily defined outputs of a batch, by output name."""
    quotes = _quotes(b)
    return {
        "products": _product_rows(b),
        "suppliers": dims.suppliers(b.catalog),
        "supplier_items": dims.supplier_items(quotes),
        "price_quotes": quotes,
        "reference_columns": cat.reference_columns(b.classified, b.names, b.stamp),
        "duplicates": audit.duplicate_columns(rw.price_cell_values(b.tables.sheet_cells, b.catalog), b.catalog),
    }


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Batch id, output row counts, inputs and creation time of the batch, as one row."""
    b = Batch.open(spark, folder)
    return audit.run_manifest(batch_outputs(b), b.stamp)


# ---- warehouse -----------------------------------------------------------------


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse product table after merging this batch's products."""
    b = Batch.open(spark, folder)
    return wh.upsert_products(b.tables.product_dim, dims.products(rw.identity_rows(b.tables.sheet_cells, b.names)))


def upsert_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse supplier table after merging this batch's suppliers."""
    b = Batch.open(spark, folder)
    return wh.upsert_suppliers(b.tables.supplier_dim, dims.suppliers(b.catalog))


def resolve_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse supplier and product ids of every quote."""
    b = Batch.open(spark, folder)
    s = wh.upsert_suppliers(b.tables.supplier_dim, dims.suppliers(b.catalog))
    p = wh.upsert_products(b.tables.product_dim, _product_rows(b))
    return wh.resolve_ids(_quotes(b), s, p)


def dedupe_quote_history(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse quote table without rows of batches loaded twice."""
    return wh.dedupe_quote_history(Batch.open(spark, folder).tables.quote_history)


def loaded_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches in the warehouse, flagging those loaded more than once."""
    return wh.loaded_batches(Batch.open(spark, folder).tables.quote_history)


def restate_history_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """How current aliases and rules would change supplier and channel of loaded quotes."""
    b = Batch.open(spark, folder)
    return wh.restate_history_suppliers(b.tables.quote_history, b.last_aliases)


def price_validity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each loaded price held, per product, supplier and channel."""
    return wh.price_validity_periods(Batch.open(spark, folder).tables.quote_history)


def recover_missing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes found by name and pack size for quoted rows that lack one."""
    b = Batch.open(spark, folder)
    return wh.recover_missing_codes(b.quote_rows, b.tables.product_dim, b.products)


def loaded_price_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Every current quote beside the price last loaded for the same product, supplier and channel."""
    b = Batch.open(spark, folder)
    return price_history.loaded_price_asof(b.quotes, b.tables.quote_history)


def cheapest_supplier_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Which supplier was cheapest for each product, from when to when."""
    return price_history.cheapest_over_time(read_table(spark, folder, "quote_history"))


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products whose names nearly agree, for buyers to merge."""
    return similar.similar_products(upsert_products(spark, folder))


# ---- workbooks uploaded again -----------------------------------------------------


def workbook_batch(spark: SparkSession, folder: str) -> Batch:
    """The uploads of kept workbooks, staged like any other sheets."""
    b = Batch.open(spark, folder)
    headers, cells = (read_table(spark, folder, name) for name in ("book_headers", "book_cells"))
    return Batch(b.tables.replace(sheet_headers=headers, sheet_cells=cells), b.stamp)


def price_sheet_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Prices that each upload of a workbook added, removed or changed."""
    return workbook_changes.price_sheet_diff(workbook_batch(spark, folder).quotes, read_table(spark, folder, "book_uploads"))


# ---- proposals for review -------------------------------------------------------


def propose_supplier_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Alias overrides proposed for price headers whose parsed supplier looks wrong."""
    b = Batch.open(spark, folder)
    return proposals.propose_supplier_aliases(b.price_columns, b.last_aliases)


def propose_column_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets proposed for sheet columns the mapping lacks."""
    b = Batch.open(spark, folder)
    unmapped = audit.unmapped_headers(b.names, b.tables.column_map)
    return proposals.propose_column_buckets(unmapped, audit.profile_columns(b.tables.sheet_cells, b.names))


# ---- buyer views ----------------------------------------------------------------


def best_price_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """The lowest current offer per product and valid-from month, with its supplier and channel."""
    return offers.best_offers(Batch.open(spark, folder).quotes)


def supplier_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each supplier's price for a product moved between consecutive loaded batches and this one."""
    b = Batch.open(spark, folder)
    return offers.price_moves(b.tables.quote_history, b.quotes, b.stamp.batch_id)


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet and supplier, quotes by channel: which offers are plain, tender or short-dated."""
    return offers.channel_mix(Batch.open(spark, folder).quotes)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes far from their product's median price, such as slipped decimal points."""
    return offers.price_outliers(Batch.open(spark, folder).quotes)


def offer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current offers totalled by supplier, channel and month, with all subtotals."""
    return offers.offer_totals(Batch.open(spark, folder).quotes)
