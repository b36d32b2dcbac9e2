"""Benchmark passages inside documents, found by a prefix-filtered set join in Spark expressions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricesheet.llm.common import ASCII_LOWER, ASCII_UPPER, saved
from pricesheet.sources.tables import read_table

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Consecutive item words that make a passage, and words of a shingle.
WINDOW = 10
SHINGLE = 3
#: Benchmark shingles that one scan of the documents looks for: about 10 MB to broadcast.
SHINGLES_PER_SCAN = 200_000


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, ASCII_UPPER, ASCII_LOWER), F.lit(WORD), F.lit(0))


def shingle(words: Column, at: Column, n: int) -> Column:
    return F.array_join(F.slice(words, at + 1, n), " ")


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every distinct window of the items: its text, its n words and its shingles in order."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    each = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, window))).alias("words"))
    n = F.size("words")
    shingles = F.when(n < SHINGLE, F.array(F.array_join("words", " "))).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(n - SHINGLE, F.lit(0))), lambda i: shingle(F.col("words"), i, SHINGLE))
    )
    return each.select("item_id", F.array_join("words", " ").alias("window"), n.alias("n"), shingles.alias("shingles"))


def shingle_places(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where the ``wanted`` shingles (shingle, n) stand in ``texts`` (key, words): key, at and shingle.

    The documents' shingles are compared by hash where they are made, then by
    their words. ``wanted`` is broadcast in blocks of bounded size, one scan for each.
    """
    found = []
    for row in wanted.groupBy("n").count().collect():  # one row for each of the lengths 1 to SHINGLE
        scans = -(-row["count"] // SHINGLES_PER_SCAN)
        digest = lambda at: F.xxhash64(*[F.get("words", at + i) for i in range(row["n"])])
        own = wanted.where(F.col("n") == row["n"]).select("shingle", F.split("shingle", " ").alias("words"))
        own = own.select("shingle", digest(F.lit(0)).alias("hash"))
        places = texts.select("key", "words", F.posexplode(F.transform("words", lambda _, i: digest(i))).alias("at", "hash"))
        for scan in range(scans):
            block = own.where(F.pmod("hash", F.lit(scans)) == scan)
            met = places.join(F.broadcast(block), "hash").where(shingle(F.col("words"), F.col("at"), row["n"]) == F.col("shingle"))
            found.append(met.select("key", "at", "shingle"))
    return reduce(DataFrame.unionByName, found) if found else texts.select("key", F.lit(0).alias("at"), F.lit("").alias("shingle")).limit(0)


def passages(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of ``windows`` in the distinct texts of ``docs``: key (the text's MD5), start, n and window.

    A window can only occur where its rarest shingle does, so that shingle alone
    is joined to find candidates. Its place in the window gives the start, and a
    candidate counts if each other shingle stands at its own place.
    """
    shingles = windows.select(F.explode("shingles").alias("shingle")).distinct()
    wanted = shingles.select("shingle", F.size(F.split("shingle", " ")).alias("n"))
    texts = docs.where("text is not null").select(F.md5("text").alias("key"), words(F.col("text")).alias("words"))
    places = saved(shingle_places(texts, wanted).distinct(), "shingle_places")
    rarity = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("places"))
    distinct = windows.select("window", "n", "shingles").distinct()
    ranked = distinct.select("*", F.posexplode("shingles").alias("offset", "shingle")).join(rarity, "shingle")
    prefixes = ranked.groupBy("window", "n", "shingles").agg(F.min(F.struct("places", "offset", "shingle")).alias("rarest"), F.count(F.lit(1)).alias("present"))
    prefixes = prefixes.where(F.col("present") == F.size("shingles")).select("window", "n", "shingles", "rarest.offset", "rarest.shingle")
    candidates = places.join(prefixes, "shingle").select("key", (F.col("at") - F.col("offset")).alias("start"), "n", "window", "shingles").where("start >= 0")
    parts = candidates.select("key", "start", "n", "window", F.size("shingles").alias("parts"), F.posexplode("shingles").alias("offset", "shingle"))
    parts = parts.withColumn("at", F.col("start") + F.col("offset"))
    whole = parts.join(places, ["key", "at", "shingle"]).groupBy("key", "start", "n", "window", "parts").agg(F.count(F.lit(1)).alias("met"))
    return whole.where("met = parts").select("key", "start", "n", "window")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What ``docs`` (doc_id, text) share with the items of ``benchmark`` (item_id, text): one row per row of docs.

    A shared passage is ``window`` consecutive words of an item, or a shorter item
    whole, standing in the document word for word but for ASCII case and punctuation.

    Returns doc_id, n_words, n_hit (words inside shared passages), n_items,
    items_sha256 (of the items' ids, sorted as text and joined by commas) and contaminated.
    A null text has no words; an item without words is never found; an item
    without an id marks words but isn't counted. Repeated rows stay; other columns are ignored.
    """
    windows = saved(item_windows(benchmark, window), "item_windows")
    found = saved(passages(docs, windows), "passages")
    before = F.max(F.col("start") + F.col("n")).over(Window.partitionBy("key").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.lit(0), F.col("start") + F.col("n") - F.greatest("start", F.coalesce(before, F.lit(0))))
    hits = found.select("key", "start", "n").distinct().select("key", new.alias("new")).groupBy("key").agg(F.sum("new").alias("n_hit"))
    ids = windows.select("window", F.col("item_id").cast("string").alias("item")).distinct()
    items = found.select("key", "window").distinct().join(ids, "window").groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    every = docs.select("doc_id", F.md5("text").alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return every.join(hits.join(items, "key"), "key", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
