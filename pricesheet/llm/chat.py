"""Chat conversations as training text with a loss mask, in Spark expressions only.

A formatted conversation is a chain of blocks, one for each run of turns of one role:

    <|im_start|>role
    first text<|im_next|>second text<|im_end|>

Inside texts and roles ``<|`` is written ``<~|`` (and ``<~|`` as ``<~~|``, and so
on), so no text can open or close a block, and removing one ``~`` gives it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
NEW_LINE = "<|nl|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<$1~|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)~\|", r"<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``turns`` (conv_id, turn, role, text).

    Returns conv_id, formatted (the text) and loss_spans: the start and length, in
    characters of ``formatted``, of each assistant text; only those are learned.

    Turns are ordered by turn, then role, then text; a null turn comes first.
    Repeated rows are turns of their own. A null role or text is empty. Turns
    without a conv_id form one conversation. Other columns are ignored.
    """
    ordered = turns.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )

    def opening(turn: Column, i: Column) -> Column:
        """What stands before a turn's text: the end of the block before and a new header, or a divider."""
        header = F.concat(F.lit(START), F.regexp_replace(escape(turn["role"]), "\n", NEW_LINE), F.lit("\n"))
        before = F.get("turns", i - 1)["role"]
        return F.when(i == 0, header).when(before == turn["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), header))

    parts = ordered.select(
        "conv_id",
        F.transform(
            "turns",
            lambda turn, i: F.struct(
                opening(turn, i).alias("opening"), escape(turn["text"]).alias("text"), (turn["role"] == LEARNED_ROLE).alias("learned")
            ),
        ).alias("parts"),
    )
    no_spans = F.array().cast("array<struct<start:long,length:long>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["opening"])
        length = F.length(part["text"]).cast("long")
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct(
            (start + length).alias("at"),
            F.when(part["learned"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    spans = F.aggregate("parts", F.struct(F.lit(0).cast("long").alias("at"), no_spans.alias("spans")), step, lambda state: state["spans"])
    return parts.select(
        "conv_id",
        F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["opening"], p["text"])), ""), F.lit(END)).alias("formatted"),
        spans.alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda block: block != "")

    def turns(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = unescape(F.regexp_replace(F.substring(header, len(START) + 1, 2**31 - 1), r"<\|nl\|>", "\n"))
        texts = F.split(F.substring(block, F.length(header) + 2, F.length(block)), r"<\|im_next\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read each conversation back from its formatted text and loss spans.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text and newline of each
    turn), loss_chars, loss_sha256 (of the learned text) and formatted_chars.
    """
    learned = F.array_join(
        F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int")))), ""
    )
    read = format_chats(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
