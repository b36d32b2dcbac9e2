"""One batch per upload day: the same in one run or several, copies skipped, nothing added twice."""

from __future__ import annotations

import os
from collections import Counter

from pricesheet import jobs
from pricesheet.plans import backfill
from pricesheet.plans.storage import scratch_folder
from pricesheet.sources.tables import SheetTables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_every_upload_day_is_one_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tables = SheetTables.load(spark, folder)
    copies = {r.sheet_id for r in jobs.reuploaded_sheets(spark, folder).collect()}
    quotes = [r for r in jobs.price_quotes(spark, folder).collect() if r.sheet_id not in copies]
    days = {}
    for f in tables.sheet_files.selectExpr("sheet_id", "date(uploaded_at) AS day").collect():
        days.setdefault(f.day, set()).update({f.sheet_id} - copies)
    want = Counter()
    for day, sheets in days.items():
        own = [r for r in quotes if r.sheet_id in sheets]
        suppliers, codes = ({getattr(r, c) for r in own} - {None} for c in ("supplier", "pip_code"))
        want[(day, f"initial_migration_{day:%Y%m%d}T235959Z", len(sheets), len(own), len(suppliers), len(codes))] += 1
    once, split = scratch_folder(spark, "backfill"), scratch_folder(spark, "backfill")
    assert rows(backfill.backfill_daily_batches(spark, tables, once)) == want
    backfill.backfill_daily_batches(spark, tables, split, until=sorted(days)[len(days) // 2])
    # A run that stopped before its manifests leaves quotes that nobody sees.
    backfill.backfilled_quotes(spark, split).write.parquet(f"{split}/quotes/run=stopped")
    assert rows(backfill.backfill_daily_batches(spark, tables, split)) == want
    assert rows(backfill.backfill_daily_batches(spark, tables, split)) == want
    staged = rows(backfill.backfilled_quotes(spark, once))
    assert rows(backfill.backfilled_quotes(spark, split)) == staged and sum(staged.values()) == len(quotes) > 0
