"""Toxic documents, by a recurrent network trained on labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesheet.llm.common import by_bytes
from pricesheet.llm.recurrent import Network, Scorer, train
from pricesheet.sources.tables import read_table

#: Labelled documents of each class that are trained on, and the characters that one of them may have.
SAMPLE = 2500
SAMPLE_CHARS = 20_000
#: Characters scored at once.
BATCH_CHARS = 1_000_000
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is never trained on."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS)) == 0, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network | None:
    """Train on at most ``sample`` documents of each class of ``labels`` (doc_id, toxic), held-out ones excluded.

    The sample is the same in every run: the ids with the least hashes. Texts of over
    20,000 characters are left out of it, so it fits the driver at any corpus size.
    Without usable documents of both classes nothing can be learned: the result is None.
    """
    usable = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = [usable.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for y in (0, 1)]
    chosen = F.broadcast(by_hash[0].unionByName(by_hash[1]))  # 2 * sample rows of two numbers
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_CHARS)).join(chosen, "doc_id")
    rows = sorted(texts.dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic").collect())
    if len({row.toxic for row in rows}) < 2:
        return None
    return train([row.text for row in rows], [row.toxic for row in rows])


def toxicity(text: Column, network: Network | None) -> Column:
    """A text's highest toxicity over all its overlapping windows, from 0 to 1 (null, no words, or no network: 0)."""
    if network is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(network)
        for batch in batches:
            found: list[float] = []
            for group in by_bytes((t or "" for t in batch.to_pylist()), BATCH_CHARS):
                found += scorer.scores(group).tolist()
            yield pa.array(found, pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` (doc_id, toxic) and score every whole text of ``docs`` (doc_id, text): one row per row.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5). Only the
    text enters a score. Unlabelled rows and null labels aren't trained on; a
    null id is never held out; repeated rows stay; other columns are ignored.
    If the labels have no usable documents of both classes, every score is 0.
    """
    network = train_on_labels(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents table."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
