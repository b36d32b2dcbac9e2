"""How many different products each supplier quoted within twelve months, from stored summaries.

Each load adds one small HyperLogLog sketch per supplier and month to a summary
table. Sketches of several loads and months merge into that of their union, so a
product quoted in many months counts once and quotes already counted are never
read again. Adding the same quotes twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesheet.plans.storage import scratch_folder
from pricesheet.sources.tables import read_table

#: Sketches have 2**12 registers: 1.6 % standard error, at most a few kilobytes each.
SKETCH_SIZE = 12
MONTHS = 12


def add_to_summaries(quotes: DataFrame, summary_dir: str) -> None:
    """Summarise ``quotes`` (supplier, quoted_on, pip_code) and append the summaries to ``summary_dir``."""
    month = F.trunc("quoted_on", "month").alias("month")
    sketch = F.hll_sketch_agg("pip_code", F.lit(SKETCH_SIZE)).alias("sketch")
    quotes.groupBy("supplier", month).agg(sketch).write.mode("append").parquet(summary_dir)


def supplier_reach(spark: SparkSession, summary_dir: str, months: int = MONTHS) -> DataFrame:
    """Per supplier and month with quotes, the estimated products quoted in the ``months`` months up to it.

    Returns ``supplier, month, pip_codes``. Only the summaries are read. A month without
    quotes has no row but still counts as one of the months.
    """
    summaries = spark.read.parquet(summary_dir)
    reach = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later")
    spread = summaries.select("supplier", "month", "sketch", reach).select(
        "supplier", F.add_months("month", F.col("later")).alias("month"), "sketch", (F.col("later") == 0).alias("own")
    )
    merged = spread.groupBy("supplier", "month").agg(F.hll_union_agg("sketch").alias("sketch"), F.bool_or("own").alias("own"))
    return merged.filter("own").select("supplier", "month", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("pip_codes"))


def supplier_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the whole quote history of ``folder`` into a new table and answer from it."""
    summaries = scratch_folder(spark, "supplier_reach")
    add_to_summaries(read_table(spark, folder, "quote_history"), summaries)
    return supplier_reach(spark, summaries)
