"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from pricesheet.plans.storage import scratch_folder

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps then see one fixed set of rows, whatever executors are lost, and
    do not repeat the work behind it.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_bytes(texts: Iterable[str], limit: int) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``limit`` characters; a longer text is a list of its own."""
    group: list[str] = []
    held = 0
    for text in texts:
        if group and held + len(text) > limit:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group
