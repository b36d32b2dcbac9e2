"""Near-duplicate documents by the words they share, found with HyperMinHash sketches and confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricesheet.llm.common import saved
from pricesheet.llm.components import components
from pricesheet.llm.divergence import FILTER_BITS, hash_filter
from pricesheet.llm.simhash import merge
from pricesheet.sources.tables import read_table

SHINGLE = 3
#: Linked documents share this many percent of all their shingles.
PERCENT = 85
#: A sketch has a 16-bit register for each bucket: 6 bits for leading zeros, 10 for the bits that follow.
BUCKETS = 192
HASH_BITS = 56
MANTISSA = 10
#: Registers of a band. At 85 %, two sketches have no band in common once in four million pairs.
BAND = 6
#: Registers that agree by chance, for large sets of like size: 0.17 in 2**MANTISSA.
CHANCE = 0.169919487 / 2**MANTISSA
#: Estimates this many standard deviations too low still go to the full comparison.
DEVIATIONS = 5
#: Members of one group that are compared at once; every two parts of a larger group meet in one task.
PART = 1024
#: Shingles of a group that are counted at once.
COLUMNS = 8192

#: An empty bucket takes the register of the first filled one in its own order.
ORDERS = np.random.default_rng(1).permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1)
BAND_FACTORS = np.random.default_rng(2).integers(0, 2**63, BAND, np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class WordHashes(dict):
    """Hashes of words, each computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = xxh64_intdigest(word)
        return self[word]


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of three words; with fewer words, of all of them together."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(own))
    if not size:
        return own
    sums = np.zeros(len(own) - size + 1, np.uint64)
    for i in range(size):
        sums += own[i : i + len(sums)] * FACTORS[i]
    sums = (sums ^ (sums >> np.uint64(32))) * FACTORS[0]
    return np.unique(sums ^ (sums >> np.uint64(29)))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a set that isn't empty.

    Each bucket keeps its least hash, as the number of its leading zeros and the ten bits after its first 1.
    """
    least = np.full(BUCKETS, 2**64 - 1, np.uint64)
    bucket = (shingles >> np.uint64(HASH_BITS - 24)) * np.uint64(BUCKETS) >> np.uint64(32)
    own = (shingles * FACTORS[1]) >> np.uint64(64 - HASH_BITS)
    np.minimum.at(least, bucket, own)
    filled = least < 2**HASH_BITS
    value = np.where(filled, least, 1).astype(np.uint64) | np.uint64(1)
    length = np.frexp(value.astype(np.float64))[1].astype(np.uint64)
    length -= value >> (length - np.uint64(1)) == 0  # rounded up to the next power of two
    after = (value << (np.uint64(64) - length) << np.uint64(1)) >> np.uint64(64 - MANTISSA)
    registers = (np.uint64(HASH_BITS) - length << np.uint64(MANTISSA) | after).astype("<u2")
    empty = np.flatnonzero(~filled)
    orders = ORDERS[empty]
    registers[empty] = registers[orders[np.arange(len(empty)), filled[orders].argmax(axis=1)]]
    return registers


def sketches(docs: DataFrame) -> DataFrame:
    """For each document: doc_id, text_key, n_shingles, node (a hash of its set), registers and a hash of each band of them."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), hashes) for text in batch["text"]]
            node = np.fromiter((xxh64_intdigest(s.tobytes()) for s in sets), np.uint64, len(sets)).view(np.int64)
            registers = [sketch(s) if len(s) else None for s in sets]
            bands = [None if r is None else (r.reshape(-1, BAND) * BAND_FACTORS).sum(axis=1, dtype=np.uint64).view(np.int64) for r in registers]
            columns = [pa.array(map(len, sets), pa.int64()), pa.array(node), pa.array([r if r is None else r.tobytes() for r in registers], pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], *columns], names)

    names = ["doc_id", "text_key", "n_shingles", "node", "registers", "bands"]
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(measure, "doc_id long, text_key long, n_shingles long, node long, registers binary, bands array<long>")


def in_parts(members: DataFrame, group: str) -> DataFrame:
    """``members`` (node and others) of each group with more than one, so that any two of them meet in a ``bucket`` of bounded size."""
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    met = members.join(sizes, group).withColumn("pair", F.explode(pairs))
    return met.withColumn("bucket", F.xxhash64(group, "pair")).drop(group, "n", "pair")


def link_members(buckets: DataFrame, link: Callable[[pa.Table, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b) between the members of each bucket; at most one fewer than its members.

    ``link`` takes rows sorted by bucket with the buckets, and returns for each row the first row it is linked to, directly or not.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            root, node = link(rows, rows["bucket"].to_numpy()), rows["node"].to_numpy()
            linked = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([*held, batch])
            keys = rows["bucket"].to_numpy()
            done = np.searchsorted(keys, keys[-1])  # the last bucket may go on in the next batch
            if done:
                yield links(rows.slice(0, done))
            held = rows.slice(done).to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")


def likely_near(percent: int) -> Callable[[pa.Table, np.ndarray], np.ndarray]:
    """Links rows whose Jaccard estimate, less the registers that agree by chance, allows ``percent``."""
    share = percent / 100
    enough = BUCKETS * (share + CHANCE - DEVIATIONS * sqrt(share * (1 - share) / BUCKETS))

    def link(rows: pa.Table, buckets: np.ndarray) -> np.ndarray:
        registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), "<u2").reshape(-1, BUCKETS)
        sizes = rows["n_shingles"].to_numpy()
        root, at = np.arange(len(rows)), np.arange(len(rows))
        for step in range(1, len(rows)):  # every row meets those after it in its bucket, one at a time
            at = at[at + step < len(rows)]
            at = at[buckets[at + step] == buckets[at]]
            if not len(at):
                break
            new = at[root[at] != root[at + step]]
            low, high = np.minimum(sizes[new], sizes[new + step]), np.maximum(sizes[new], sizes[new + step])
            new = new[100 * low >= percent * high]
            # The fewer shingles, the less independent the registers are.
            spread = np.maximum(1, np.sqrt(BUCKETS / np.maximum(high[100 * low >= percent * high], 1)))
            needed = BUCKETS * share - (BUCKETS * share - enough) * spread
            near = new[(registers[new] == registers[new + step]).sum(axis=1) >= needed]
            merge(root, near, near + step)
        return root

    return link


def truly_near(percent: int) -> Callable[[pa.Table, np.ndarray], np.ndarray]:
    """Links rows whose texts share ``percent`` of all their shingles."""
    hashes = WordHashes()

    def link(rows: pa.Table, buckets: np.ndarray) -> np.ndarray:
        root = np.arange(len(rows))
        edges = [*np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1)), len(rows)]
        for start, end in zip(edges, edges[1:]):
            sets = [shingle_set(text.as_py(), hashes) for text in rows["text"][start:end]]
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            shared = uses > 1
            column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
            common = np.zeros((len(sets), len(sets)), np.int64)
            for low in range(0, shared.sum(), COLUMNS):
                here = (column >= low) & (column < low + COLUMNS)
                holds = np.zeros((len(sets), min(COLUMNS, shared.sum() - low)), np.float32)
                holds[owner[here], column[here] - low] = 1
                common += (holds @ holds.T).astype(np.int64)
            a, b = np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1))
            merge(root, a + start, b + start)
        return root

    return link


def near_components(nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The groups of ``nodes`` that links connect, as (node, root); nodes without a link return no row.

    Nodes that share a band are compared by their registers. Groups that these estimates connect
    are compared on full sets, each text once. Tasks return only as many links as connect a
    group's members, so a large group gives no square of pairs.
    """
    keyed = nodes.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("key"))
    met = saved(in_parts(keyed, "key"), "shared_bands").join(nodes.select("node", "n_shingles", "registers"), "node")
    likely = components(saved(link_members(met, likely_near(percent)), "likely_links"))
    wanted = saved(likely.join(nodes.select("node", "text_key"), "node"), "likely_groups")
    bitmap = hash_filter(wanted, F.col("text_key"))

    @F.arrow_udf("boolean")
    def may_be_wanted(keys: pa.Array) -> pa.Array:
        place = keys.to_numpy().view(np.uint64) % np.uint64(FILTER_BITS)
        return pa.array((bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool))

    # Most texts have no near one; the bitmap, of fixed size, keeps them out of the shuffle.
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where(may_be_wanted("text_key"))
    texts = texts.join(wanted.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"])
    return components(saved(link_members(in_parts(wanted.join(texts, "text_key"), "root"), truly_near(percent)), "near_links"))


def find_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group ``docs`` (doc_id, text) that share ``percent`` of all their shingles of three words, directly or through others.

    Returns doc_id, n_shingles (distinct ones), component_id (the least doc_id of the group) and kept
    (whether it is the document's own). Words are split at ASCII white space and compared
    without ASCII case. A text of one or two words is one shingle; one without words, or
    a null, is alone. Equal sets are one node, however many documents have them. A null
    doc_id names a group only if no member has another. Repeated rows stay; other columns are ignored.
    """
    rows = saved(sketches(docs), "sketches")
    filled = rows.where("n_shingles > 0")
    nodes = saved(filled.groupBy("node").agg(F.min(F.struct("text_key", "n_shingles", "registers", "bands")).alias("one")).select("node", "one.*"), "shingle_sets")
    grouped = filled.join(near_components(nodes, docs, percent), "node", "left").select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    grouped = saved(grouped, "near_groups")
    named = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    every = grouped.join(named, "root").select("doc_id", "n_shingles", "component_id").unionByName(alone)
    return every.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of the documents table that share most of their shingles."""
    return find_near_duplicates(read_table(spark, folder, "documents"))
