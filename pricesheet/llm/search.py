"""The best documents for each item of a query set, by exact search in ball trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heappop, heappush
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricesheet.llm.common import saved
from pricesheet.sources.tables import read_table

BEST = 10
#: Items whose terms the executors hold at once; a larger query set is searched in blocks.
ITEMS = 1000
#: Numbers in the vectors of one tree (documents times terms), documents of a tree at most, and of a leaf.
NUMBERS = 16_000_000
DOCUMENTS = 4096
LEAF = 64
#: ASCII characters that are no letter or digit become spaces; A-Z become lower case.
LOWERED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWERED).split()


def term_vectors(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """For each document that has terms: doc_id, their number ``n``, and which of the ``known`` ones it has how many ``times``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = terms(text.as_py())
                found = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
                rows.append((len(words), *np.unique(found[found >= 0], return_counts=True)))
            n, which, times = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(which, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))], names)

    names = ["doc_id", "n", "terms", "times"]
    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>").where("n > 0")


class BallTree:
    """Documents as rows of term values, halved again and again; each node knows its centre and radius.

    Distances are taken with every term scaled by the root of its weight, which
    keeps frequent terms from widening the balls. Leaves are runs of rows.
    """

    def __init__(self, values: np.ndarray, ids: list, weights: np.ndarray):
        scaled = (values * np.sqrt(weights)).astype(np.float32)
        order = np.arange(len(ids))
        self.nodes: list[tuple[int, int, int]] = []  # first row, end, place of the first of two children (0: none)
        centres, radii = [], []
        waiting = [(0, len(ids))]
        while len(self.nodes) < len(waiting):
            start, end = waiting[len(self.nodes)]
            own = scaled[order[start:end]]
            centre = own.mean(axis=0, dtype=np.float64)
            from_centre = np.linalg.norm(own - centre, axis=1)
            centres.append(centre)
            radii.append(from_centre.max())
            self.nodes.append((start, end, len(waiting) if end - start > LEAF else 0))
            if end - start > LEAF:
                one = own[from_centre.argmax()]
                other = own[np.linalg.norm(own - one, axis=1).argmax()]
                order[start:end] = order[start:end][np.argsort(own @ (other - one), kind="stable")]
                waiting += [(start, (start + end) // 2), ((start + end) // 2, end)]
        self.values, self.ids = values[order], [ids[i] for i in order]
        self.centres, self.radii = np.array(centres) * np.sqrt(weights), np.array(radii)

    def bounds(self, items: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
        """No document below a node scores more for an item: centre plus radius, rounded up beyond any error of theirs."""
        found = np.empty((len(items), len(self.nodes)))
        for i, own in enumerate(items):
            found[i] = self.centres[:, own].sum(axis=1) + self.radii * np.sqrt(weights[own].sum())
        return found * (1 + 1e-4) + 1

    def search(self, own: np.ndarray, weights: np.ndarray, bounds: np.ndarray, best: list[tuple]) -> list[tuple]:
        """``best`` (negative score, whether the id is missing, id) with this tree's documents; the most promising node comes first."""
        heap = [(-bounds[0], 0)]
        while heap and (len(best) < BEST or -heap[0][0] >= -best[-1][0]):
            start, end, child = self.nodes[heappop(heap)[1]]
            if child:
                heappush(heap, (-bounds[child], child))
                heappush(heap, (-bounds[child + 1], child + 1))
                continue
            scores = self.values[start:end, own] @ weights[own]
            good = np.flatnonzero(scores >= max(1, -best[-1][0] if len(best) == BEST else 1))
            if len(good):
                found = [(-int(scores[i]), self.ids[start + i] is None, self.ids[start + i] or 0) for i in good]
                best = sorted(best + found)[:BEST]
        return best


def search_vectors(vectors: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, length: int) -> DataFrame:
    """The best documents of each task for each item: item (its place), doc_id and score."""
    # Whole numbers stay exact in doubles below 2**53; beyond that, integers are slower but as exact.
    exact = np.float64 if max(weights[own].sum() for own in items) * 10**6 < 2**53 else np.int64
    weights = weights.astype(exact)
    rows = max(LEAF, min(DOCUMENTS, NUMBERS // len(weights)))

    def trees(batches: Iterable[pa.RecordBatch]) -> Iterator[BallTree]:
        values, ids = np.zeros((rows, len(weights)), exact), []
        for batch in batches:
            for doc_id, n, which, times in zip(*(batch[name] for name in ("doc_id", "n", "terms", "times"))):
                middle = 8 * (10 + 90 * n.as_py() * documents // length)
                times = times.values.to_numpy()
                values[len(ids), which.values.to_numpy()] = 10**9 * times // (1000 * times + middle)
                ids.append(doc_id.as_py())
                if len(ids) == rows:
                    yield BallTree(values, ids, weights)
                    values, ids = np.zeros((rows, len(weights)), exact), []
        if ids:
            yield BallTree(values[: len(ids)], ids, weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in items]
        for tree in trees(batches):
            for i, bounds in enumerate(tree.bounds(items, weights)):
                best[i] = tree.search(items[i], weights, bounds, best[i])
        found = [(i, None if missing else doc_id, -score) for i, own in enumerate(best) for score, missing, doc_id in own]
        item, doc_id, score = zip(*found) if found else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc_id, pa.int64()), pa.array(score, pa.int64())], ["item", "doc_id", "score"])

    return vectors.select("doc_id", "n", "terms", "times").mapInArrow(search, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, benchmark: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` (10 at most) documents of ``docs`` (doc_id, text) for each item of ``benchmark`` (item_id, text).

    A document scores for each different term it shares with the item: more for rare
    terms and for repeated ones, less the longer it is. Terms are runs of letters,
    digits and characters beyond ASCII, compared without ASCII case. Scores are whole
    numbers, and exact. Each task puts its documents into ball trees and visits only
    subtrees that can still hold one of the best.

    Returns item_id, rank (from 1), doc_id and score, for scores above 0; equal scores go by
    doc_id, a missing one last. Texts without terms match nothing. Items that repeat
    id and text count once; repeated documents each count. Other columns are ignored.
    """
    queries = benchmark.select("item_id", "text").distinct()
    blocks = -(-queries.count() // ITEMS)
    found = []
    for block in range(blocks):
        rows = [(r.item_id, sorted(set(terms(r.text)))) for r in queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        known = {term: i for i, term in enumerate(sorted({t for _, own in rows for t in own}))}
        rows = [(item_id, np.array([known[t] for t in own])) for item_id, own in rows if own]
        vectors = saved(term_vectors(docs, known), "term_vectors")
        documents, length = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not documents or not rows:
            continue
        holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most one row for each known term
        weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(known))])
        names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(rows)], benchmark.select(F.lit(0).alias("item"), "item_id").schema)
        scored = search_vectors(vectors, [own for _, own in rows], weights, documents, length)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        found.append(scored.withColumn("rank", rank).where(F.col("rank") <= best).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if found:
        return reduce(DataFrame.unionByName, found)
    return benchmark.select("item_id", F.lit(1).alias("rank"), F.lit(1).cast("long").alias("doc_id"), F.lit(1).cast("long").alias("score")).limit(0)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of the documents table for each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
