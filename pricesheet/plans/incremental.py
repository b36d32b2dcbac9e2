"""Incremental staging: quote only sheets uploaded since the last run, skip files already seen,
and resume after a stop without losing or repeating sheets.

State lives in a folder the caller owns::

    <state>/quotes/run=<id>/   quotes staged by one run (Parquet)
    <state>/files/run=<id>/    files that were listed in that run, and whether it staged them

A run writes its quotes first and its list of files last. Readers take only runs
that have a list, so a run stopped half-way is invisible and its sheets are
staged again by the next run. Files that were listed but not staged are remembered
too: a copy of one of them is recognised whichever of the two arrives first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesheet.operators import audit
from pricesheet.operators import quotes as q
from pricesheet.plans.context import Batch, run_stamp
from pricesheet.plans.storage import read_if_exists, scratch_folder
from pricesheet.sources.tables import SheetTables

FILE_COLUMNS = ["sheet_id", "file_hash", "sheet_name", "uploaded_at"]
LISTED_SCHEMA = "sheet_id long, file_hash string, sheet_name string, uploaded_at timestamp, staged boolean, run string"


def listed_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """Files listed in committed runs, and whether they were staged (empty before the first run)."""
    found = read_if_exists(spark, lambda p: spark.read.schema(LISTED_SCHEMA).parquet(p), f"{state_dir}/files")
    return found if found is not None else spark.createDataFrame([], LISTED_SCHEMA)


def committed_quotes(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Quotes of every committed run, without those of sheets whose earlier copy arrived later."""
    quotes = read_if_exists(spark, lambda p: spark.read.parquet(p), f"{state_dir}/quotes")
    if quotes is None:
        return None
    listed = listed_files(spark, state_dir)
    superseded = audit.reuploaded_sheets(listed.select(*FILE_COLUMNS).distinct()).select("sheet_id")
    return quotes.join(listed.select("run").distinct(), "run", "left_semi").join(superseded, "sheet_id", "left_anti").drop("run")


def sheets_to_stage(sheet_files: DataFrame, listed: DataFrame, since, until=None) -> DataFrame:
    """Sheets uploaded in [since, until) that are neither staged yet nor copies of an earlier upload.

    Earlier uploads are looked up among the files listed now and in any run
    before, so a file that has left the list is still recognised.
    """
    files = sheet_files.filter(F.col("uploaded_at") >= F.lit(since).cast("timestamp"))
    if until is not None:
        files = files.filter(F.col("uploaded_at") < F.lit(until).cast("timestamp"))
    known = sheet_files.select(*FILE_COLUMNS).unionByName(listed.select(*FILE_COLUMNS)).distinct()
    return (
        files.join(audit.reuploaded_sheets(known).select("sheet_id"), "sheet_id", "left_anti")
        .join(listed.filter("staged").select("sheet_id"), "sheet_id", "left_anti")
        .select(*FILE_COLUMNS)
    )


def ingest_new_sheets(spark: SparkSession, tables: SheetTables, state_dir: str, since, until=None, run_ts=None) -> DataFrame:
    """Stage quotes for the sheets not yet staged, commit them, and return all committed quotes.

    Only the selected sheets' headers and cells are read into the plan (a
    semi-join on sheet id).
    """
    state_dir = state_dir.rstrip("/")
    listed = listed_files(spark, state_dir)
    todo = sheets_to_stage(tables.sheet_files, listed, since, until).withColumn("staged", F.lit(True))
    unseen = tables.sheet_files.select(*FILE_COLUMNS).join(listed.select("sheet_id"), "sheet_id", "left_anti").withColumn("staged", F.lit(False))
    news = todo.unionByName(unseen.join(todo.select("sheet_id"), "sheet_id", "left_anti")).persist()
    if news.take(1):
        run = uuid.uuid4().hex
        ids = news.filter("staged").select("sheet_id")
        subset = tables.replace(
            sheet_headers=tables.sheet_headers.join(ids, "sheet_id", "left_semi"),
            sheet_cells=tables.sheet_cells.join(ids, "sheet_id", "left_semi"),
        )
        b = Batch(subset, run_stamp(spark, run_ts))
        quotes = q.price_quotes(b.tables.sheet_cells, b.names, b.catalog, b.stamp)
        quotes.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{state_dir}/quotes")
        news.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{state_dir}/files")
    news.unpersist()
    result = committed_quotes(spark, state_dir)
    if result is None:
        return spark.createDataFrame([], q.QUOTE_SCHEMA)
    return result.select(*q.QUOTE_COLUMNS)


DEFAULT_SINCE = "2025-01-01T00:00:00Z"


def incremental_sheet_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage sheets uploaded since 2025-01-01 into a new state folder under the checkpoint folder."""
    state = scratch_folder(spark, "incremental_sheet_ingest")
    return ingest_new_sheets(spark, SheetTables.load(spark, folder), state, DEFAULT_SINCE)
