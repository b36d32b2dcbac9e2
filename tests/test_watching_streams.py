"""Upload activity and price alerts: arrival in any order, several micro-batches, and restarts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from pricesheet import jobs
from pricesheet.sources.tables import read_table
from pricesheet.streaming import price_alerts, upload_activity
from pricesheet.streaming.arrivals import stream_table


def counted(df):
    return Counter(tuple(r) for r in df.collect())


def test_every_upload_is_counted_once_on_its_day(spark, tmp_path):
    # Made up: uploads within, exactly at and after the closing of their day, some without quotes.
    saved = datetime(2025, 3, 1, 22, tzinfo=timezone.utc)
    closing = datetime(2025, 3, 9, tzinfo=timezone.utc)
    times = [saved, closing - timedelta(seconds=1), closing, closing + timedelta(days=40)] * 3
    rows = [(i, saved + timedelta(days=i // 8), t) for i, t in enumerate(times)]
    files = spark.createDataFrame(rows, "sheet_id long, file_modified_at timestamp, uploaded_at timestamp")
    quotes = spark.createDataFrame([(i, i) for i in range(1, 12, 2)], "sheet_id long, quotes long")
    table = str(tmp_path / "sheet_files.parquet")

    def arrive(part):
        part.coalesce(1).write.mode("append").parquet(table)
        uploads = stream_table(spark, str(tmp_path), "sheet_files", max_files=1)
        upload_activity.start_upload_stream(uploads, quotes, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
        return counted(upload_activity.upload_activity(spark, str(tmp_path / "out")))

    files.where("sheet_id % 3 = 2").coalesce(1).write.parquet(table)
    arrive(files.where("sheet_id % 3 = 0"))
    found = arrive(files.where("sheet_id % 3 = 1"))
    days = defaultdict(lambda: [0, 0, 0, 0])
    for sheet, saved_at, uploaded_at in rows:
        late = uploaded_at >= datetime.combine(saved_at.date() + timedelta(days=8), datetime.min.time(), timezone.utc)
        days[saved_at.date()][2 * late] += 1
        days[saved_at.date()][2 * late + 1] += sheet if sheet % 2 else 0
    assert found == Counter((day, *n) for day, n in days.items())


def test_activity_of_the_upload_list(spark, sf0001):
    quotes = jobs.price_quotes(spark, sf0001).count()
    total = upload_activity.upload_activity_stream_job(spark, sf0001).agg(F.sum(F.col("sheets") + F.col("late_sheets")), F.sum(F.col("quotes") + F.col("late_quotes"))).first()
    assert tuple(total) == (read_table(spark, sf0001, "sheet_files").count(), quotes)


def expected_alerts(rows):
    """The rule, applied to all rows at once."""
    lowest = defaultdict(dict)
    for code, *offer, day, price in rows:
        if code is not None:
            own = lowest[(code, *offer)]
            own[day] = min(price, own.get(day, price))
    for key, own in lowest.items():
        days = sorted(own)
        base = days[0]
        for before, day in zip(days, days[1:]):
            if (day - before).days > 365:
                base = day
            elif own[day] * 5 > own[base] * 6 or own[day] * 5 < own[base] * 4:
                yield (*key, day, own[day], base, own[base])
                base = day


def test_alerts_do_not_depend_on_the_order_of_loads(spark, tmp_path):
    # Made up: few series with many dates, prices in small steps, gaps of over a year, repeats.
    rng = random.Random(6)
    rows = []
    for code in ["1", "2", None]:
        for supplier, channel in [("A", None), ("A", "Promo"), ("B", "")]:
            price = 100
            for _ in range(40):
                price = max(20, price + rng.choice([-10, -5, 0, 5, 10]))
                rows.append((code, supplier, channel, date(2018, 1, 1) + timedelta(days=rng.randrange(400) + rng.choice([0, 800, 2000])), Decimal(price)))
    rows += rows[:50] + [("3", "A", None, date(2020, 1, d), Decimal(p)) for d, p in [(1, 10), (2, 12), (3, 8), (4, 13)]]
    rng.shuffle(rows)
    table = tmp_path / "quote_history.parquet"
    schema = "pip_code string, supplier string, channel string, quoted_on date, quoted_price decimal(38,18)"
    for part in range(4):
        spark.createDataFrame(rows[part::4], schema).coalesce(1).write.mode("append").parquet(str(table))
        if part != 1:  # two files wait for the next run
            found = price_alerts.stream_price_alerts(spark, str(tmp_path), str(tmp_path / "work"), max_files=1)
            seen = [r for p in range(part + 1) for r in rows[p::4]]
            assert counted(found) == Counter(expected_alerts(seen))
    again = price_alerts.stream_price_alerts(spark, str(tmp_path), str(tmp_path / "work"))
    assert counted(again) == Counter(expected_alerts(rows)) and ("3", "A", None, date(2020, 1, 4), Decimal(13), date(2020, 1, 1), Decimal(10)) in counted(again)


def test_alerts_of_the_quote_history(spark, sf001):
    rows = read_table(spark, sf001, "quote_history").select("pip_code", "supplier", "channel", "quoted_on", "quoted_price").collect()
    assert counted(price_alerts.price_move_alerts_job(spark, sf001)) == Counter(expected_alerts(rows))
