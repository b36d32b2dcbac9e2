"""Sessions that live through several batches: changed tables, run times, arrival order, and long sheets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricesheet import jobs
from pricesheet.operators import catalog
from pricesheet.plans import context, incremental
from pricesheet.plans.storage import scratch_folder
from pricesheet.sources.tables import TABLE_NAMES, SheetTables, read_table


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_headers_that_arrive_later_are_seen(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    for name in TABLE_NAMES:
        table = read_table(spark, sf0001, name)
        if name == "sheet_headers":
            table = table.where("sheet_id < 0")
        table.write.parquet(f"{folder}/{name}.parquet")
    assert jobs.price_quotes(spark, folder).count() == 0
    read_table(spark, sf0001, "sheet_headers").toPandas().to_parquet(f"{folder}/sheet_headers.parquet/part-late.parquet", coerce_timestamps="us")
    assert jobs.price_quotes(spark, folder).count() == jobs.price_quotes(spark, sf0001).count() > 0


def test_run_time_comes_from_the_clock_unless_set(spark, monkeypatch):
    set_time = spark.conf.get(context.RUN_TS_CONF)
    spark.conf.unset(context.RUN_TS_CONF)
    monkeypatch.delenv(context.RUN_TS_VARIABLE, raising=False)
    try:
        assert abs(context.run_stamp(spark).run_ts - dt.datetime.now(dt.timezone.utc)) < dt.timedelta(minutes=1)
        monkeypatch.setenv(context.RUN_TS_VARIABLE, "2026-01-02T03:04:05Z")
        assert context.run_stamp(spark).batch_id.endswith("20260102T030405Z")
    finally:
        spark.conf.set(context.RUN_TS_CONF, set_time)


def test_copies_are_staged_once_in_any_order_of_arrival(spark, sf0001):
    tables = SheetTables.load(spark, sf0001)
    sheet = jobs.price_quotes(spark, sf0001).groupBy("sheet_id").count().orderBy("sheet_id").first()[0]
    own = F.col("sheet_id") == sheet
    copy = 10**6

    def doubled(table):
        return table.where(own).unionByName(table.where(own).withColumn("sheet_id", F.lit(copy).cast("long")))

    times = F.when(own, F.lit("2025-02-01")).otherwise(F.lit("2025-03-01")).cast("timestamp")
    files = doubled(tables.sheet_files).withColumn("uploaded_at", times)
    both = tables.replace(sheet_headers=doubled(tables.sheet_headers), sheet_cells=doubled(tables.sheet_cells), sheet_files=files)
    results = []
    for arrivals in ([files], [files.where(~own), files.where(own)], [files.where(own), files.where(~own)]):
        state = scratch_folder(spark, "arrivals")
        for listed in arrivals:
            result = incremental.ingest_new_sheets(spark, both.replace(sheet_files=listed), state, "2025-01-01T00:00:00Z")
        results.append(rows(result))
    assert results[0] == results[1] == results[2]
    assert {r[0] for r in results[0]} == {sheet}

    # The first upload came before the start date: its copy is skipped too, whichever is listed first.
    for arrivals in ([files], [files.where(~own), files.where(own)], [files.where(own), files.where(~own)]):
        state = scratch_folder(spark, "arrivals")
        for listed in arrivals:
            result = incremental.ingest_new_sheets(spark, both.replace(sheet_files=listed), state, "2025-02-15T00:00:00Z")
        assert result.count() == 0


def test_cells_meet_their_columns_without_a_shuffle(spark, sf0001):
    # Cells may be shuffled by body row, never to join the table of columns.
    plan = jobs.price_quotes(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan


def test_a_sheet_with_thousands_of_equal_headers(spark):
    headers = spark.range(3000).select(F.lit(1).cast("long").alias("sheet_id"), F.col("id").cast("int").alias("col_no"), F.lit("Price").alias("header"))
    names = {r.col_no: r.name for r in catalog.normalize_headers(headers).collect()}
    assert names[0] == "Price" and names[2999] == "Price.2999" and len(set(names.values())) == 3000
