"""The shared header-level plan of one batch, built once and reused by every output.

Column names and the price-column catalog are written to the checkpoint folder when
they are first asked for. Their size is then known before any cell is read, so cells
meet them in a broadcast join instead of being shuffled to them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricesheet.functions.runtime import RunStamp
from pricesheet.operators import catalog as cat
from pricesheet.operators import dimensions as dims
from pricesheet.operators import quotes as q
from pricesheet.operators import rows as rw
from pricesheet.plans.storage import stored
from pricesheet.sources.tables import SheetTables

RUN_TS_CONF = "pricesheet.runTs"
RUN_TS_VARIABLE = "PRICESHEET_RUN_TS"


def run_stamp(spark: SparkSession, run_ts=None) -> RunStamp:
    """The batch's stamps from ``run_ts``, else the session setting ``pricesheet.runTs``, else the
    environment variable ``PRICESHEET_RUN_TS``, else the clock."""
    run_ts = run_ts or spark.conf.get(RUN_TS_CONF, None) or os.environ.get(RUN_TS_VARIABLE)
    return RunStamp.of(run_ts) if run_ts else RunStamp.now()


@dataclass
class Batch:
    """DataFrames that every output of a batch derives from; those over cells are lazy."""

    tables: SheetTables
    stamp: RunStamp

    @cached_property
    def names(self) -> DataFrame:
        return stored(cat.normalize_headers(self.tables.sheet_headers), "column_names")

    @cached_property
    def classified(self) -> DataFrame:
        return cat.classify_columns(self.tables.column_map)

    @cached_property
    def present(self) -> DataFrame:
        return cat.mapping_present(self.classified, self.names)

    @cached_property
    def price_columns(self) -> DataFrame:
        return cat.select_price_columns(self.present)

    @cached_property
    def last_aliases(self) -> DataFrame:
        return cat.alias_last_wins(self.tables.supplier_alias)

    @cached_property
    def catalog(self) -> DataFrame:
        return stored(cat.price_column_catalog(self.price_columns, self.last_aliases), "price_columns")

    @cached_property
    def keyed_catalog(self) -> DataFrame:
        """Price columns of the sheets that can be staged (they have the key column)."""
        return q.keyed_catalog(self.catalog, self.names)

    @cached_property
    def quote_rows(self) -> DataFrame:
        """Body rows with their identity and kept prices; quotes and products both derive from it,
        so a plan that needs both shuffles the cells once."""
        return rw.rows_with_prices(self.tables.sheet_cells, self.names, self.keyed_catalog, positive_only=True)

    @cached_property
    def quotes(self) -> DataFrame:
        return q.finish_quotes(q.quotes_from_rows(self.quote_rows, self.keyed_catalog), self.stamp)

    @cached_property
    def products(self) -> DataFrame:
        """Distinct key, name and pack size of keyed body rows.

        Rows whose only cells lie outside identity and price columns carry no key,
        so the quote rows hold every keyed row.
        """
        return dims.products(self.quote_rows)

    @staticmethod
    def open(spark: SparkSession, folder: str, run_ts=None) -> Batch:
        return Batch(SheetTables.load(spark, folder), run_stamp(spark, run_ts))
