"""What changed between the uploads of one workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_sheet_diff(quotes: DataFrame, uploads: DataFrame) -> DataFrame:
    """Prices added, removed and changed by each upload, against the one before it of the same workbook.

    ``quotes`` are the price quotes of the uploaded sheets; ``uploads`` holds
    ``sheet_id, workbook_id, uploaded_at``. Prices belong together by source column and
    item: the product key or, without one, name and pack size. Where a row or column
    stands doesn't matter. Every quote counts +1 in its own upload and -1 in the
    next, so equal prices cancel inside a plain sum. What is left is paired by
    rank, lowest prices first; the unpaired rest was removed or added.

    Returns ``sheet_id`` (the later upload), ``pip_code, product_name, pack_size, supplier,
    channel, source_column, change, old_price, new_price``.
    """
    in_order = Window.partitionBy("workbook_id").orderBy("uploaded_at", "sheet_id")
    steps = uploads.select("sheet_id", F.lag("sheet_id").over(in_order).alias("before"), F.lead("sheet_id").over(in_order).alias("after"))
    as_new = steps.filter("before IS NOT NULL").select("sheet_id", F.col("sheet_id").alias("later"), F.lit(1).alias("side"))
    as_old = steps.filter("after IS NOT NULL").select("sheet_id", F.col("after").alias("later"), F.lit(-1).alias("side"))

    unkeyed = F.col("pip_code").isNull()
    cell = ["later", "source_column", "supplier", "channel", "pip_code", "item_name", "item_pack"]
    left_over = (
        quotes.join(as_new.unionByName(as_old), "sheet_id")
        .withColumns({"item_name": F.when(unkeyed, F.col("product_name")), "item_pack": F.when(unkeyed, F.col("pack_size"))})
        .groupBy(*cell, "quoted_price")
        .agg(F.sum("side").alias("surplus"), F.max(F.struct("side", "product_name", "pack_size")).alias("item"))
        .filter("surplus <> 0")
    )
    cheapest_first = Window.partitionBy(*cell, F.signum("surplus")).orderBy("quoted_price")
    last = F.sum(F.abs("surplus")).over(cheapest_first)
    ranked = left_over.withColumn("last", last).withColumn("rank", F.explode(F.sequence(F.col("last") - F.abs("surplus") + 1, F.col("last"))))
    paired = ranked.groupBy(*cell, "rank").agg(
        F.max("item").alias("item"),
        F.max(F.when(F.col("surplus") < 0, F.col("quoted_price"))).alias("old_price"),
        F.max(F.when(F.col("surplus") > 0, F.col("quoted_price"))).alias("new_price"),
    )
    change = F.when(F.col("old_price").isNull(), "added").when(F.col("new_price").isNull(), "removed").otherwise("changed")
    return paired.select(
        F.col("later").alias("sheet_id"),
        "pip_code",
        "item.product_name",
        "item.pack_size",
        "supplier",
        "channel",
        "source_column",
        change.alias("change"),
        "old_price",
        "new_price",
    )
