"""Sheets and quotes per day on which the files were saved, as the uploads arrive.

A day takes uploads until some days after its end; later ones are counted apart.
Whether an upload is late follows from its own two timestamps, never from when
the stream happens to see it. A watermark would drop rows that arrive out of order, so
each upload is appended once with its day and lateness, through Spark's file sink
and the query's checkpoint, and days are summed on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricesheet.plans.context import Batch
from pricesheet.plans.storage import scratch_folder
from pricesheet.streaming.arrivals import stream_table

GRACE_DAYS = 7
SECONDS_A_DAY = 86_400
UPLOAD_SCHEMA = "sheet_id bigint, saved_on date, late boolean, quotes bigint"


def start_upload_stream(uploads: DataFrame, quotes_per_sheet: DataFrame, table_dir: str, checkpoint_dir: str, grace_days: int = GRACE_DAYS) -> StreamingQuery:
    """Append every upload of the stream ``uploads`` once to the table at ``table_dir``.

    ``uploads`` has sheet_id, file_modified_at and uploaded_at; ``quotes_per_sheet`` (sheet_id, quotes) is
    static. A day closes ``grace_days`` after its end, at midnight UTC.
    """
    day = F.floor(F.unix_seconds("file_modified_at") / SECONDS_A_DAY).cast("int")
    late = F.unix_seconds("uploaded_at") >= (day + 1 + grace_days).cast("long") * SECONDS_A_DAY
    rows = uploads.select("sheet_id", F.date_from_unix_date(day).alias("saved_on"), late.alias("late")).join(quotes_per_sheet, "sheet_id", "left")
    return (
        rows.withColumn("quotes", F.coalesce("quotes", F.lit(0)).cast("long"))
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def upload_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per day of saving: sheets and quotes on time, and those uploaded after the day had closed."""
    table = spark.read.schema(UPLOAD_SCHEMA).parquet(table_dir)
    quotes = F.col("quotes")
    return table.groupBy("saved_on").agg(
        F.count_if(~F.col("late")).alias("sheets"),
        F.sum(F.when(F.col("late"), 0).otherwise(quotes)).alias("quotes"),
        F.count_if("late").alias("late_sheets"),
        F.sum(F.when(F.col("late"), quotes).otherwise(0)).alias("late_quotes"),
    )


def stream_upload_activity(spark: SparkSession, folder: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Take in the uploads listed in ``folder`` that ``work_dir`` hasn't seen yet, and return the activity per day."""
    counts = scratch_folder(spark, "quotes_per_sheet")
    # Counted once, not again for each micro-batch.
    Batch.open(spark, folder).quotes.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("quotes")).write.parquet(counts)
    uploads = stream_table(spark, folder, "sheet_files", max_files)
    start_upload_stream(uploads, spark.read.parquet(counts), f"{work_dir}/uploads", f"{work_dir}/checkpoint").awaitTermination()
    return upload_activity(spark, f"{work_dir}/uploads")


def upload_activity_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the uploads of ``folder`` from the first one on."""
    return stream_upload_activity(spark, folder, scratch_folder(spark, "upload_activity"))
