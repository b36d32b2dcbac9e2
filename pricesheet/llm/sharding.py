"""Dealing documents to a fixed number of shards of near equal size, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricesheet.llm.common import saved
from pricesheet.sources.tables import read_table

#: Places of one shard on the ring.
VIRTUAL_NODES = 64
#: The ring's keys are weighed by their first bits, in so many arcs.
ARC_BITS = 12
ARCS = 2**ARC_BITS
#: A key with more than this fraction of a shard's bytes or rows is dealt apart from its arc, in parts of about that size.
PARTS_PER_SHARD = 64
#: Bytes that a row needs besides its text.
ROW_BYTES = 16


def walks(shards: int) -> Column:
    """For each arc, the shards in the order in which a walk clockwise from the arc's start first meets them.

    A virtual node's place follows from its shard and its number there, so one more shard moves no other node.
    """
    place = lambda shard, node: F.shiftrightunsigned(F.xxhash64(F.lit("node"), shard, node), 1)
    numbers = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    nodes = F.transform(numbers(shards), lambda shard: F.transform(numbers(VIRTUAL_NODES), lambda node: F.struct(place(shard, node).alias("place"), shard.alias("shard"))))
    ring = F.array_sort(F.flatten(nodes))
    arc_width = 2 ** (63 - ARC_BITS)

    def walk(ring: Column, arc: Column) -> Column:
        passed = F.size(F.filter(ring, lambda node: node["place"] < arc.cast("long") * arc_width))
        return F.array_distinct(F.slice(F.concat(ring, ring), passed + 1, shards * VIRTUAL_NODES)["shard"])

    # The ring is bound in a one-element array, so that it is made once and not for each arc.
    return F.get(F.transform(F.array(ring), lambda ring: F.transform(numbers(ARCS), lambda arc: walk(ring, arc))), F.lit(0))


def assign_units(units: DataFrame, shards: int) -> DataFrame:
    """Give each of ``units`` (arc, key, part, load) a shard, none above the mean load where that can be kept.

    A unit goes to the first virtual node clockwise from its arc; while that shard has no
    room for it, to the next. One that fits nowhere goes to the least loaded shard.
    Units choose by the power of two of their load, large ones first, then by hash:
    small changes of the loads hardly change who comes first, so few units move.
    """
    order = F.struct((-F.floor(F.log2("load"))).alias("size"), F.xxhash64("arc", "key", "part").alias("hash"), "arc", "key", "part", "load")
    # Bounded: at most ARCS + 4 * shards * PARTS_PER_SHARD units reach this one row, however many documents there are.
    listed = units.agg(F.array_sort(F.collect_list(order)).alias("units"), F.ceil(F.sum("load") / shards).alias("room"))
    listed = listed.select("units", "room", walks(shards).alias("walks"))

    def step(state: Column, unit: Column) -> Column:
        walk = F.get("walks", unit["arc"])
        fits = F.get(F.filter(walk, lambda s: F.get(state["loads"], s) + unit["load"] <= F.col("room")), F.lit(0))
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(state["loads"].alias("loads"), state["chosen"].alias("chosen"), F.coalesce(fits, least).alias("shard"), unit["load"].alias("load"))

    def place(state: Column, unit: Column) -> Column:
        # The choice is made in a one-element array, so that it is evaluated once and used twice.
        return F.get(
            F.transform(
                F.array(step(state, unit)),
                lambda s: F.struct(
                    F.transform(s["loads"], lambda held, i: F.when(i == s["shard"], held + s["load"]).otherwise(held)).alias("loads"),
                    F.array_append(s["chosen"], s["shard"]).alias("chosen"),
                ),
            ),
            F.lit(0),
        )

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("chosen"))
    chosen = F.aggregate("units", start, place, lambda state: state["chosen"])
    return listed.select(F.explode(F.arrays_zip("units", chosen.alias("shard"))).alias("x")).select("x.units.arc", "x.units.key", "x.units.part", "x.shard")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal ``docs`` (doc_id, text) to ``shards`` shards whose bytes are near equal.

    Consistent hashing with bounded loads: a document's id and text give its place on a
    ring of virtual nodes, and keys that meet a full shard continue clockwise.
    The ring's arcs are weighed, not the documents. Only copies of one id and text that weigh
    too much for one place are dealt in parts, so the order of the rows decides nothing else.
    One more shard, or a few documents less, moves few of the others.

    Returns doc_id, size (bytes of the text and 16), text_crc32, law ("bytes"),
    shard, slot (the row's gapless number in its shard, from 0) and grown_shard (null).
    A null text has no bytes. A null id is a key like any other. Repeated rows
    each get a slot. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64("doc_id", "text").alias("place"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard_rows",
    ).withColumn("arc", F.shiftrightunsigned("place", 64 - ARC_BITS).cast("int"))
    weight = (F.sum("size").alias("load"), F.count(F.lit(1)).alias("rows"))
    arcs = saved(rows.groupBy("arc").agg(*weight), "shard_arcs")
    whole = arcs.agg(F.sum("load").alias("load"), F.sum("rows").alias("rows")).first()
    share = F.greatest(F.col("load") / F.lit(whole["load"] or 1), F.col("rows") / F.lit(whole["rows"] or 1))
    parts = F.ceil(share * (shards * PARTS_PER_SHARD))
    # A heavy key makes its arc heavy, so only the rows of heavy arcs are counted by key.
    heavy_arcs = arcs.where(parts > 1).select("arc")
    by_place = rows.join(F.broadcast(heavy_arcs), "arc", "left_semi").groupBy("place").agg(*weight)
    heavy = by_place.where(parts > 1).select("place", parts.alias("parts"))
    # At most 2 * shards * PARTS_PER_SHARD keys can be that heavy.
    marked = rows.join(F.broadcast(heavy), "place", "left").withColumns(
        {
            "key": F.when(F.col("parts").isNull(), F.lit(0).cast("long")).otherwise(F.col("place")),
            "part": F.coalesce(F.pmod(F.xxhash64("row"), "parts"), F.lit(0).cast("long")),
        }
    )
    unit = ["arc", "key", "part"]
    weighed = saved(marked.groupBy(*unit).agg(*weight), "shard_units")
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy(*unit)) - F.col("rows")
    placed = weighed.join(assign_units(weighed, shards), unit).select(*unit, "shard", before.alias("first_slot"))
    within = F.row_number().over(Window.partitionBy(*unit).orderBy("doc_id", "row")) - 1
    return marked.join(placed, unit).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first_slot") + within).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table in 40 shards."""
    return shard_documents(read_table(spark, folder, "documents"))
