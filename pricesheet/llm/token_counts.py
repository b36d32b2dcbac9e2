"""Token counts of whole texts without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricesheet.llm.common import by_bytes
from pricesheet.sources.tables import read_table

#: Characters encoded in one call, and stretches whose counts a worker remembers.
BATCH_CHARS = 2_000_000
REMEMBERED = 600_000

# A piece can start with a space but never holds one after another character, so a single space
# between two other characters always separates pieces. The model writes spaces as U+2581.
SAFE_SPACE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
UNSAFE_EDGE = re.compile(r"^[\s▁]|[\s▁]$|^$")


@lru_cache(maxsize=4)
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def count_pieces(texts: list[str], model: sentencepiece.SentencePieceProcessor, known: dict[str, int | None]) -> list[int]:
    """Pieces of each text. Texts are cut at safe spaces and every distinct stretch is encoded once.

    ``known`` carries the counts from call to call; None marks a stretch whose
    neighbouring space isn't a safe boundary.
    """
    cut = [text.split(" ") for text in texts]
    new = [s for s in {s for parts in cut for s in parts} if s not in known]
    for stretch, ids in zip(new, model.encode(new, num_threads=1)):
        known[stretch] = None if UNSAFE_EDGE.search(stretch) else len(ids)
    counts = []
    for text, parts in zip(texts, cut):
        each = [known[s] for s in parts]
        if None in each:
            each = [len(ids) for ids in model.encode(SAFE_SPACE.split(text), num_threads=1)]
        counts.append(sum(each))
    return counts


def n_pieces(text: Column, model_file: str) -> Column:
    """The number of pieces that the SentencePiece model in ``model_file`` gives for a text (null: 0).

    The path must be readable on every worker.
    """

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model(model_file)
        known: dict[str, int | None] = {}
        for batch in batches:
            counts: list[int] = []
            for group in by_bytes((t or "" for t in batch.to_pylist()), BATCH_CHARS):
                if len(known) > REMEMBERED:
                    known.clear()
                counts += count_pieces(group, model, known)
            yield pa.array(counts, pa.int64())

    return lengths(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens and whether n_tokens exceeds ``limit``.

    Whole texts are counted, without begin or end tokens. A null text counts as
    empty; repeated rows stay; other columns are left out, whatever their names.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_pieces(F.col("text"), model_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table by the 32k piece model in TOKENIZER_DIR."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
