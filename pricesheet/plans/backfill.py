"""Replay all uploads as one batch per upload day, so every quote carries the date it arrived on.

State lives in a folder the caller owns::

    <state>/quotes/run=<id>/      quotes of the days one run staged
    <state>/manifests/run=<id>/   one manifest row for each of those days, written last

All open days are staged in one plan, however many there are. Readers take only
runs that have their manifests, so the days of a run that stopped are staged
again by the next one, and a day that has a manifest never is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesheet.functions import rules
from pricesheet.operators import audit
from pricesheet.operators import quotes as q
from pricesheet.plans.context import Batch, run_stamp
from pricesheet.plans.storage import read_if_exists, scratch_folder
from pricesheet.sources.tables import SheetTables

MANIFEST_COLUMNS = ["quoted_on", "batch_id", "sheets", "quotes", "suppliers", "pip_codes"]
MANIFEST_SCHEMA = "quoted_on date, batch_id string, sheets bigint, quotes bigint, suppliers bigint, pip_codes bigint, run string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = read_if_exists(spark, lambda p: spark.read.schema(schema).parquet(p), path)
    return found if found is not None else spark.createDataFrame([], schema)


def manifests(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per day staged so far."""
    return _read(spark, f"{state_dir}/manifests", MANIFEST_SCHEMA)


def backfilled_quotes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The quotes of all days staged so far."""
    quotes = _read(spark, f"{state_dir}/quotes", q.QUOTE_SCHEMA + ", run string")
    return quotes.join(manifests(spark, state_dir).select("run").distinct(), "run", "left_semi").select(*q.QUOTE_COLUMNS)


def backfill_daily_batches(spark: SparkSession, tables: SheetTables, state_dir: str, until=None) -> DataFrame:
    """Stage every upload day (UTC) that has no manifest yet, before the date ``until`` if given.

    Copies of earlier uploads are skipped; a day with nothing else still gets its
    manifest. A day is closed once staged, so stage days that are over. Returns
    the manifests of all days.
    """
    state_dir = state_dir.rstrip("/")
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("uploaded_at").cast("timestamp")) / 86400).cast("int"))
    days = tables.sheet_files.select("sheet_id", day.alias("quoted_on"))
    if until is not None:
        days = days.filter(F.col("quoted_on") < F.lit(until).cast("date"))
    days = days.join(manifests(spark, state_dir).select("quoted_on"), "quoted_on", "left_anti")
    if not days.take(1):
        return manifests(spark, state_dir).select(*MANIFEST_COLUMNS)

    run = f"run=n{uuid.uuid4().hex}"
    batch_id = F.concat(F.lit(rules.BATCH_PREFIX), F.date_format("quoted_on", "yyyyMMdd"), F.lit("T235959Z"))
    days = days.withColumn("batch_id", batch_id)
    staged = days.join(audit.reuploaded_sheets(tables.sheet_files).select("sheet_id"), "sheet_id", "left_anti")
    ids = staged.select("sheet_id")
    subset = tables.replace(
        sheet_headers=tables.sheet_headers.join(ids, "sheet_id", "left_semi"),
        sheet_cells=tables.sheet_cells.join(ids, "sheet_id", "left_semi"),
    )
    quotes = Batch(subset, run_stamp(spark)).quotes.drop("quoted_on", "batch_id").join(staged, "sheet_id")
    quotes.select(*q.QUOTE_COLUMNS).write.parquet(f"{state_dir}/quotes/{run}")

    per_day = spark.read.schema(q.QUOTE_SCHEMA).parquet(f"{state_dir}/quotes/{run}").groupBy("quoted_on").agg(
        F.count(F.lit(1)).alias("quotes"), F.countDistinct("supplier").alias("suppliers"), F.countDistinct("pip_code").alias("pip_codes")
    )
    sheets = staged.groupBy("quoted_on").agg(F.count(F.lit(1)).alias("sheets"))
    rows = days.select("quoted_on", "batch_id").distinct().join(sheets, "quoted_on", "left").join(per_day, "quoted_on", "left")
    rows.fillna(0).select(*MANIFEST_COLUMNS).write.parquet(f"{state_dir}/manifests/{run}")
    return manifests(spark, state_dir).select(*MANIFEST_COLUMNS)


def backfill_daily_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the uploads of ``folder`` into a new state folder under the checkpoint folder."""
    return backfill_daily_batches(spark, SheetTables.load(spark, folder), scratch_folder(spark, "backfill_daily_batches"))
