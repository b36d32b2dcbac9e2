"""Alerts when a supplier's price has drifted too far from where it stood, even in small steps.

For each product key the stream keeps every supplier's and channel's lowest price of each
date. Loads come in any order, and an old date can change what later ones mean, so
new quotes make their product's series be walked again from the first date. Their alerts
are appended as a new version; readers take the latest version of each product.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from decimal import Decimal, localcontext

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricesheet.operators.warehouse import PRICE_SERIES
from pricesheet.plans.storage import scratch_folder
from pricesheet.streaming.arrivals import rocksdb_state, stream_table

LIMIT = Decimal("0.2")
EXPIRY_DAYS = 365
VERSION_SCHEMA = (
    "pip_code string, version bigint, alerts array<struct<supplier:string,channel:string,quoted_on:date,"
    "quoted_price:decimal(38,18),base_on:date,base_price:decimal(38,18)>>"
)
ALERT_COLUMNS = ("supplier", "channel", "quoted_on", "quoted_price", "base_on", "base_price")
STATE_SCHEMA = "version bigint, n_alerts int, suppliers array<string>, channels array<string>, days array<date>, prices array<decimal(38,18)>"


def price_alerts(prices: dict[date, Decimal], limit: Decimal = LIMIT, expiry_days: int = EXPIRY_DAYS) -> list[tuple]:
    """Alerts of one series (date, price, date and price of its base), walked in the order of dates.

    The first price is the base. One further from it than ``limit`` gives an alert and
    becomes the base. After more than ``expiry_days`` without a price the base starts anew.
    """
    alerts, base, before = [], None, None
    with localcontext(prec=60):  # 38 digits times the limit, exactly
        for day in sorted(prices):
            price = prices[day]
            if before is None or (day - before).days > expiry_days:
                base = day, price
            elif abs(price - base[1]) > limit * base[1]:
                alerts.append((day, price, *base))
                base = day, price
            before = day
    return alerts


def start_alert_stream(
    quotes: DataFrame, table_dir: str, checkpoint_dir: str, limit: Decimal = LIMIT, expiry_days: int = EXPIRY_DAYS
) -> StreamingQuery:
    """Walk the products that the stream ``quotes`` adds to, and append their alerts to ``table_dir``.

    The state of a product is one price for each supplier, channel and date with quotes. It is kept
    on the executors' disks (RocksDB). Quotes without a product key are left out.
    """

    def walk(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        version, n_alerts, *columns = state.get if state.exists else (0, 0, [], [], [], [])
        suppliers, channels, days, prices = columns
        known = dict(zip(zip(suppliers, channels, days), prices))
        lowest = dict(known)
        for batch in batches:
            for *offer, price in zip(batch["supplier"], batch["channel"], batch["quoted_on"], batch["quoted_price"]):
                lowest[tuple(offer)] = min(price, lowest.get(tuple(offer), price))
        if lowest == known:
            return
        series = defaultdict(dict)
        for (supplier, channel, day), price in lowest.items():
            series[supplier, channel][day] = price
        alerts = [dict(zip(ALERT_COLUMNS, (*offer, *a))) for offer, own in series.items() for a in price_alerts(own, limit, expiry_days)]
        state.update((version + 1, len(alerts), *map(list, zip(*lowest)), list(lowest.values())))
        if alerts or n_alerts:
            yield pd.DataFrame([(*key, version + 1, alerts)], columns=["pip_code", "version", "alerts"])

    products = quotes.filter(F.col("pip_code").isNotNull()).select(*PRICE_SERIES, "quoted_on", "quoted_price").groupBy("pip_code")
    alerts = products.applyInPandasWithState(walk, VERSION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    writer = alerts.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir)
    with rocksdb_state(quotes.sparkSession):
        return writer.outputMode("append").trigger(availableNow=True).start()


def current_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alerts of the latest version of every product."""
    versions = spark.read.schema(VERSION_SCHEMA).parquet(table_dir)
    latest = versions.groupBy("pip_code").agg(F.max_by("alerts", "version").alias("alerts"))
    return latest.select("pip_code", F.inline("alerts"))


def stream_price_alerts(spark: SparkSession, folder: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Take in the quotes loaded to ``folder`` that ``work_dir`` hasn't seen yet, and return all alerts as they stand."""
    quotes = stream_table(spark, folder, "quote_history", max_files)
    start_alert_stream(quotes, f"{work_dir}/alerts", f"{work_dir}/checkpoint").awaitTermination()
    return current_alerts(spark, f"{work_dir}/alerts")


def price_move_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Watch the quote history of ``folder`` from its first file on."""
    return stream_price_alerts(spark, folder, scratch_folder(spark, "price_alerts"))
