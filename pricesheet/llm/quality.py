"""Rule-based quality filter that runs its rules in the order that rejects most for least work."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricesheet.sources.tables import read_table

WHITE_SPACE = (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")
SYMBOLS = (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")
#: Texts of a task on which every rule is run and timed before the order is set.
SAMPLE = 200


class Text(NamedTuple):
    """A text with what every rule may use. Words are runs of anything but ASCII white space."""

    text: str
    words: list[bytes]
    lines: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    total = last = 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            total += i + 3 - max(i, last)
            last = i + 3
    return total


def measured(text: str) -> Text:
    raw = text.encode()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    words = raw.split()
    return Text(
        text,
        words,
        len(lines),
        len(text) - sum(map(raw.count, WHITE_SPACE)),
        sum(map(raw.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


#: Each rule says whether it rejects a text.
RULES: dict[str, Callable[[Text], bool]] = {
    "symbols": lambda t: t.n_symbols > 0.05 * t.word_chars,
    "repeated lines": lambda t: t.n_dup_lines > 0.5 * t.lines,
    "word length": lambda t: not 2 <= t.word_chars / len(t.words) <= 15,
    "capitals": lambda t: sum(map(str.isupper, t.text)) > 0.5 * t.word_chars,
    "few words": lambda t: len(set(t.words)) < 0.02 * len(t.words),
    "long words": lambda t: sum(len(w) > 100 for w in t.words) > 0.1 * len(t.words),
}


class Cascade:
    """Runs rules until one rejects. On the first texts it runs all of them, to learn their cost and selectivity."""

    def __init__(self, rules: dict[str, Callable[[Text], bool]], sample: int):
        self.order = list(rules.values())
        self.left = sample
        self.cost = dict.fromkeys(self.order, 1)
        self.rejected = dict.fromkeys(self.order, 0)

    def keeps(self, text: Text) -> bool:
        if not self.left:
            return not any(rule(text) for rule in self.order)
        verdicts = []
        for rule in self.order:
            began = time.perf_counter_ns()
            verdicts.append(rule(text))
            self.cost[rule] += time.perf_counter_ns() - began
            self.rejected[rule] += verdicts[-1]
        self.left -= 1
        if not self.left:
            self.order.sort(key=lambda rule: self.rejected[rule] / self.cost[rule], reverse=True)
        return not any(verdicts)


def apply_quality_rules(docs: DataFrame, rules: dict[str, Callable[[Text], bool]] = RULES, sample: int = SAMPLE) -> DataFrame:
    """Measure every text of ``docs`` (doc_id, text) and say whether it is kept: one row per row.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 50 words, or over half of them repeated) and kept, which
    is false when base_failed or any of ``rules`` rejects the text. The order of the
    rules, which each task sets after ``sample`` texts, changes the time but no verdict.

    A null or empty text has no words and fails. Repeated rows stay; other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules, sample)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                t = measured(text.as_py() or "")
                n = len(t.words)
                failed = n < 50 or 100 * t.n_repeat_words > 50 * n
                rows.append((n, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed, not failed and cascade.keeps(t)))
            columns = zip(*rows) if rows else [()] * 7
            arrays = [pa.array(c, pa.int64() if i < 5 else pa.bool_()) for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names)

    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names = ["doc_id", *measures, "base_failed", "kept"]
    schema = "doc_id long, " + ", ".join(f"{m} long" for m in measures) + ", base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document of the documents table."""
    return apply_quality_rules(read_table(spark, folder, "documents"))
