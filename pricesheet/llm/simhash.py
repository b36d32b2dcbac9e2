"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricesheet.llm.common import saved
from pricesheet.llm.components import components
from pricesheet.sources.tables import read_table

SEED = 42
#: Fingerprints of one bucket that are compared at once; larger buckets are compared in parts.
BUCKET = 4096
#: Shingle hashes whose bits are spread out at once.
HASHES = 65_536
ALL = np.uint64(2**64 - 1)


def simhash(text: str, shingle: int) -> int:
    """The fingerprint: each bit is 1 if it is set in over half the shingles' hashes; 0 without words."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[shingle - 1 :] or ends[-1:]
    hashes = np.fromiter((xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], last)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES):
        part = hashes[at : at + HASHES].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The SimHash fingerprint of a text as a signed 64-bit number (null: 0)."""

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py() or "", shingle) for t in batch), np.uint64, len(batch))
            yield pa.array(prints.view(np.int64))

    return fingerprint(text)


def same_block(bits: int, distance: int) -> list[int]:
    """Masks of which at least one covers only equal bits of any two fingerprints within ``distance``.

    Of distance + 2 blocks, two at least have no differing bit.
    """
    edges = [bits * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of ``a`` and ``b``; ``root`` names the first row of each row's group."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def near_rows(group: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For rows sorted by ``group``, the first row that each is linked to, directly or not, inside its group.

    Bit-sliced: the fingerprints lie in blocks of 64 rows, stored as 64 vertical
    planes of one bit each. A row meets a whole block in each step: its bit
    is compared with 64 others at once, and the distances are kept as two bit
    counters and an overflow, carried over by bitwise operations. A row leaves
    a block as soon as all 64 distances exceed ``distance`` (at most 3).
    """
    n = len(prints)
    root = np.arange(n)
    blocks = -(-n // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[:n] = prints
    spread = np.unpackbits(padded.view(np.uint8).reshape(blocks, 64, 8), axis=2, bitorder="little")
    planes = np.packbits(spread.transpose(2, 0, 1), axis=2, bitorder="little").copy().view(np.uint64)[:, :, 0]
    first = np.searchsorted(group, group)
    end = np.searchsorted(group, group, "right")
    rows = np.flatnonzero(end - first > 1)
    at = rows // 64
    while len(rows):
        # Only later rows of the same group count.
        shift = lambda k: np.where(k >= 64, np.uint64(0), ALL << np.clip(k, 0, 63).astype(np.uint64))
        wanted = shift(rows + 1 - at * 64) & ~shift(end[rows] - at * 64)
        over, ones, twos = ~wanted, np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.uint64)
        live = np.arange(len(rows))
        for bit in range(64):
            own = np.uint64(0) - ((prints[rows[live]] >> np.uint64(bit)) & np.uint64(1))
            differs = planes[bit, at[live]] ^ own
            carry = ones[live] & differs
            ones[live] ^= differs
            over[live] |= twos[live] & carry
            twos[live] ^= carry
            if distance < 3:
                over[live] |= twos[live] & ones[live] if distance == 2 else twos[live] if distance == 1 else twos[live] | ones[live]
            if bit % 8 == 7:
                live = live[over[live] != ALL]
                if not len(live):
                    break
        near = ~over[live]
        for k in range(64):
            hit = live[(near >> np.uint64(k)) & np.uint64(1) == 1]
            if len(hit):
                merge(root, rows[hit], at[hit] * 64 + k)
        at = at + 1
        more = at * 64 < end[rows]
        rows, at = rows[more], at[more]
    return root


def link_buckets(buckets: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join the near fingerprints of each bucket; at most one fewer than the bucket's rows."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            root = near_rows(group, prints.view(np.uint64), distance)
            linked = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

        held = np.empty((2, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]], axis=1)
            done = np.searchsorted(held[0], held[0, -1:]).sum()
            if done:  # the last bucket may go on in the next batch
                yield links(*held[:, :done])
                held = held[:, done:]
        yield links(*held)

    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all of the distinct ``prints`` (fingerprint) within ``distance`` bits of each other."""
    masks = [mask - (mask >> 63 << 64) for mask in same_block(64, distance)]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BUCKET).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    # A large bucket is split, and every two of its parts meet in one task.
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    met = keyed.join(shared, "key").select("key", "fingerprint", F.explode(pairs).alias("pair"))
    return link_buckets(met.select(F.xxhash64("key", "pair").alias("bucket"), "fingerprint"), distance)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints differ in at most ``distance`` bits (0 to 3), directly or through others.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the least
    doc_id of the group. Equal fingerprints are one node of the graph, however
    many documents share them; texts without words have fingerprint 0 and are one
    group. A null doc_id belongs to its group but never names it unless it is alone.
    Repeated rows stay; other columns are ignored.
    """
    rows = saved(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    found = components(near_links(prints.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(found, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents of the documents table."""
    return near_duplicates(read_table(spark, folder, "documents"))
