"""Loaded prices over time: the price that was last held beside a new quote, and who was cheapest when.

Both start from one loaded price per start date of a product, supplier and
channel, so quotes that repeat a date are combined before any series is put in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricesheet.operators.warehouse import PRICE_SERIES, match_key, price_validity_periods, start_prices


def loaded_price_asof(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Each quote with the price last loaded for its product key, supplier and channel on its date.

    A quote's date is its valid-from date, or its quote date when undated. Only the
    different dates asked for are looked up: they are merged with the loaded start
    dates, and each start is carried forward to the dates after it. However many
    quotes a product has, its series holds at most two rows for a calendar day.

    Returns ``sheet_id, row_no, source_column, pip_code, supplier, channel,
    quoted_price, as_of, loaded_from, loaded_price``, one row per quote; the last two are
    NULL when nothing was loaded by then or the quote has no product key.
    """
    dated = quotes.select(
        "sheet_id", "row_no", "source_column", *PRICE_SERIES, "quoted_price", F.coalesce("valid_from", "quoted_on").alias("as_of")
    )
    asked = dated.filter(F.col("pip_code").isNotNull()).select(*PRICE_SERIES, "as_of").distinct()
    starts = start_prices(history).select(
        *PRICE_SERIES, F.col("starts_on").alias("as_of"), F.struct("starts_on", "quoted_price").alias("start")
    )
    # The frame reaches to the last row of the same date, so a price loaded on the day itself counts.
    until = Window.partitionBy(*PRICE_SERIES).orderBy("as_of")
    found = (
        asked.withColumn("asked", F.lit(True))
        .unionByName(starts, allowMissingColumns=True)
        .withColumn("start", F.last("start", ignorenulls=True).over(until))
        .filter("asked AND start IS NOT NULL")
        .select(
            F.concat(F.lit("="), F.col("pip_code")).alias("code"),
            F.col("supplier").alias("of_supplier"),
            F.col("channel").alias("of_channel"),
            F.col("as_of").alias("on"),
            F.col("start.starts_on").alias("loaded_from"),
            F.col("start.quoted_price").alias("loaded_price"),
        )
    )
    same = (
        (F.col("quote_code") == F.col("code"))
        & F.col("supplier").eqNullSafe(F.col("of_supplier"))
        & F.col("channel").eqNullSafe(F.col("of_channel"))
        & (F.col("as_of") == F.col("on"))
    )
    keyed = dated.withColumn("quote_code", match_key(F.col("pip_code"), "sheet_id", "row_no"))
    return keyed.join(found, same, "left").select(*dated.columns, "loaded_from", "loaded_price")


def cheapest_runs(periods: Iterable[tuple]) -> Iterator[tuple]:
    """The cheapest offer from date to date among one product's ``periods``, which come by start date.

    A period is (starts_on, ends_on, supplier, channel, price). Every period ends where
    another starts, so the cheapest can only change on a start date. Periods that
    have ended stay in the heap until they come to its top.
    """
    heap: list[tuple] = []
    since = best = None
    for day, starting in groupby(periods, key=lambda p: p[0]):
        for _, end, supplier, channel, price in starting:
            heappush(heap, (price, supplier, channel is not None, channel or "", end is not None, end))
        while heap[0][4] and heap[0][5] <= day:
            heappop(heap)
        if heap[0][:4] != best:
            if best:
                yield since, day, best
            since, best = day, heap[0][:4]
    yield since, None, best


def cheapest_over_time(history: DataFrame) -> DataFrame:
    """Per product key, the cheapest supplier, channel and price from when to when.

    On each day the lowest price in force wins, then the least supplier, then the
    least channel, NULL first. Periods are sorted on disk and swept once per product
    with a heap of the offers in force; no two periods are paired.

    Returns ``pip_code, starts_on, ends_on, supplier, channel, quoted_price``; the last
    run of a product has no end.
    """
    columns = ["pip_code", "starts_on", "ends_on", "supplier", "channel", "quoted_price"]
    periods = price_validity_periods(history).select(*columns)
    types = [pa.string(), pa.date32(), pa.date32(), pa.string(), pa.string(), pa.decimal128(38, 18)]

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[tuple]) -> pa.RecordBatch:
            values = zip(*rows) if rows else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], columns)

        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done = []
        for code, own in groupby(rows, key=lambda r: r[0]):
            for start, end, (price, supplier, has_channel, channel) in cheapest_runs(r[1:] for r in own):
                done.append((code, start, end, supplier, channel if has_channel else None, price))
                if len(done) == 10_000:
                    yield result(done)
                    done = []
        yield result(done)

    in_order = periods.repartition("pip_code").sortWithinPartitions("pip_code", "starts_on")
    return in_order.mapInArrow(sweep, periods.schema)
