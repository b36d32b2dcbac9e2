"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, sf_dir) and returns a table, which is written and
read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesheet.llm.common import saved
from pricesheet.llm.decontamination import find_contamination
from pricesheet.llm.packing import pack_documents
from pricesheet.llm.repeats import drop_repeats
from pricesheet.llm.simhash import near_duplicates
from pricesheet.llm.toxicity import toxicity, train_on_labels
from pricesheet.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below 0.5."""
    network = train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), network) < 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the least id; of rows that repeat its id and text, one.

    A document is known by its id and text together, so missing and repeated ids
    cost no other text. One without an id stays only if its whole group has none.
    """
    # One key that is never null serves the join and the repeats, so texts are shuffled once.
    key = "_" + max(docs.columns, key=len)  # longer than any column, so none has its name
    own = F.xxhash64("doc_id", "text")
    ranked = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", own.alias("key"))
    groups = near_duplicates(docs.select(ranked.alias("doc_id"), "text"))
    first = groups.where("doc_id.key = component_id.key").select(F.col("doc_id.key").alias(key)).distinct()
    return docs.withColumn(key, own).join(first, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return drop_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item; each is judged by its text, whatever its id."""
    own = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_contamination(own, read_table(spark, sf_dir, "benchmark")).where("contaminated").select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["_found"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of 2048-token sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
