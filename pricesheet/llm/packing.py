"""Packing tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pricesheet.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
#: Rows of an output batch.
ROWS = 20_000

# The split pattern and the one special token of the 50k byte-level vocabulary.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary in a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def cut_lengths(n: int, capacity: int) -> list[tuple[int, int]]:
    """Cut ``n`` tokens into (length, class) pieces; ``k`` pieces of class ``k`` share a sequence.

    A class's share is ``capacity // k``. Whole sequences go first. What remains
    takes the smallest share that holds it when that leaves under a hundredth of
    a sequence unused, else it fills the next smaller share and the rest is cut again.
    """
    pieces = [(capacity, 1)] * (n // capacity)
    left = n % capacity
    while left:
        k = capacity // left
        if capacity // k - left <= capacity // 128:
            pieces.append((left, k))
            break
        share = capacity // (k + 1)
        pieces.append((share, k + 1))
        left -= share
    return pieces


def fill_rest(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """Put the pieces of unfinished sequences together, longest first, each where it first fits."""
    sequences: list[list[tuple]] = []
    room: list[int] = []
    for piece in sorted(pieces, key=lambda p: -p[2]):
        at = next((i for i, free in enumerate(room) if free >= piece[2]), len(room))
        if at == len(room):
            sequences.append([])
            room.append(capacity)
        sequences[at].append(piece)
        room[at] -= piece[2]
    return sequences


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every token into sequences of ``capacity``: one row per piece.

    Harmonic packing: a piece of class k always shares its sequence with k - 1
    others of that class, so each task fills sequences alone, without a shuffle.
    What a task has left in unfinished classes (under k pieces of each) it packs
    together at its end. Sequence ids hold the task's number and are unique.

    Returns doc_id, start (the document's tokens before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset and, if ``with_ids``, the ids themselves. A document is
    its text's ids and ``end_id``; a null or empty text is ``end_id`` alone.
    Repeated rows are packed as often as they occur. Other columns are ignored.
    ``vocabulary_file`` must be readable on every worker.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary_file)
        end = np.array([end_id], "<u4")
        waiting: dict[int, list[tuple]] = defaultdict(list)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for piece in pieces:
                rows.append((*piece[:5], sequence, offset, *piece[5:]))
                offset += piece[2]
            sequence += 1

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(schema)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for documents in batches:
            for doc_id, text in zip(documents["doc_id"].to_pylist(), documents["text"]):
                found = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                ids = np.concatenate([found.astype("<u4", copy=False), end])
                start = 0
                for length, k in cut_lengths(len(ids), capacity):
                    own = ids[start : start + length]
                    waiting[k].append((doc_id, start, length, zlib.crc32(own), len(ids), *([own] if with_ids else [])))
                    start += length
                    if len(waiting[k]) == k:
                        close(waiting.pop(k))
                if len(rows) >= ROWS:
                    yield batch()
        for pieces in fill_rest([p for held in waiting.values() for p in held], capacity):
            close(pieces)
        yield batch()

    names = [c.rsplit(" ", 1)[0] for c in PIECE_SCHEMA.split(", ")]
    schema = pa.schema([(name, pa.int64()) for name in names] + ([("ids", pa.list_(pa.int64()))] if with_ids else []))
    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA + (", ids array<long>" if with_ids else ""))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens of the 50k byte-level vocabulary in TOKENIZER_DIR."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
