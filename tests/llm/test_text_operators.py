"""Each text operator against a plain recomputation on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricesheet.llm import chat, decontamination, license_scans, packing, quality, sharding, simhash, token_counts, toxicity
from pricesheet.llm.components import components
from pricesheet.llm.recurrent import WINDOW, windows
from pricesheet.sources.tables import read_table

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
# Made up: texts that are empty, odd in their white space or characters, long, or repeated.
PROSE = " ".join(f"word{i * 37 % 101} of{i}" for i in range(120))
TEXTS = [None, "", "   ", "one", "two  spaces \n\n and\ttabs ", "▁ a ▁b▁ c", "É é ß <|endoftext|> x", PROSE, PROSE, PROSE + " end", "a b " * 3000, "x" * 5000, "#$% " * 80]


@pytest.fixture(scope="module")
def docs(spark):
    """Every odd text twice under one id, with columns whose names the operators use themselves."""
    rows = [(i, t, 1, "x", 0.5) for i, t in enumerate(TEXTS)] + [(0, None, 1, "x", 0.5), (None, PROSE, 1, "x", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, key string, score double").repartition(3)


def collected(df):
    return [r.asDict() for r in df.collect()]


def test_token_counts_equal_those_of_whole_texts(docs):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = collected(token_counts.count_tokens(docs, path))
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = PROSE if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(model.encode(text)))
        assert row["over_limit"] == (row["n_tokens"] > 4096)


def test_packing_is_an_exact_round_trip(docs):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rows = collected(packing.pack_documents(docs.where("doc_id > 0"), os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), with_ids=True))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
    for doc_id, own in pieces.items():
        ids = [i for row in sorted(own, key=lambda r: r["start"]) for i in row["ids"]]
        assert ids == tokenizer.encode(TEXTS[doc_id], add_special_tokens=False).ids + [packing.END_ID]
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in own])
        assert [r["offset"] for r in own] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY


def test_quality_measures(docs):
    for row in collected(quality.apply_quality_rules(docs)):
        text = PROSE if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 1000 else range(len(words))
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert row["kept"] == (text.startswith("word"))


def test_rules_are_ordered_by_rejections_for_their_cost():
    cheap, useless = (lambda t: t.n_symbols > 0), (lambda t: sum(range(20_000)) < 0)
    cascade = quality.Cascade({"useless": useless, "cheap": cheap}, sample=5)
    assert not any(cascade.keeps(quality.measured("# a")) for _ in range(5))
    assert cascade.order == [cheap, useless]


def test_near_duplicates(docs):
    rows = collected(simhash.near_duplicates(docs))
    prints = {}
    for row in rows:
        text = PROSE if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        assert int(row["fingerprint"], 16) == simhash.simhash(text, 3)
        prints[row["fingerprint"]] = row["component_id"]
    assert {r["component_id"] for r in rows if r["doc_id"] in (0, 1, 2)} == {0}
    assert {r["component_id"] for r in rows if r["doc_id"] in (None, 7, 8)} == {7}
    assert len(rows) == len(TEXTS) + 2


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_bit_sliced_comparison_equals_brute_force(distance):
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.array([centres[i % 40] ^ np.uint64(sum(1 << int(b) for b in set(rng.integers(0, 64, i % 4)))) for i in range(700)], np.uint64)
    group = np.sort(rng.integers(0, 5, 700))
    near = (np.bitwise_count(prints[:, None] ^ prints) <= distance) & (group[:, None] == group)
    least = np.arange(700)
    while (least != (lower := np.where(near, least, 700).min(axis=1))).any():
        least = lower
    assert (simhash.near_rows(group, prints, distance) == least).all()


def test_components_of_a_long_path(spark):
    path = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = components(path.unionByName(spark.createDataFrame([(100, 101), (7, 7)], "a long, b long")))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(60)} | {(100, 100), (101, 100)}


def test_contamination_equals_brute_force(spark):
    items = ["The quick, brown fox jumps over the lazy dog and then it sleeps for the night", "only four words here", "dog", "...", None, "é É ß ö ü a b c d e f"]
    texts = ["x " + items[0].upper() + " y", items[0][:40], "ONLY four-words here; hot dog", items[5], None, "", "the quick brown fox"]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)] * 2, "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    rows = collected(decontamination.find_contamination(docs, benchmark))
    assert len(rows) == 2 * len(texts)
    for row in rows:
        own, hit, found = words(texts[row["doc_id"]]), set(), set()
        for item, text in enumerate(items):
            w = words(text)
            for window in [w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == (len(own), len(hit), len(found), digest, bool(hit))


def test_shards_are_even_and_their_slots_gapless(spark):
    texts = spark.range(6000).select(F.when(F.col("id") < 2000, 7).otherwise(F.col("id")).alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"), F.lit("x").alias("part"))
    rows = collected(sharding.shard_documents(texts, shards=10))
    slots, sizes = defaultdict(list), defaultdict(int)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert len(rows) == 6000 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 10 and max(sizes.values()) < 1.02 * min(sizes.values())


def test_few_documents_change_their_shard(spark):
    texts = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.pmod(F.xxhash64("id"), F.lit(900))).cast("int")).alias("text")).repartition(4)
    shards_of = lambda docs, shards: {r["doc_id"]: r["shard"] for r in collected(sharding.shard_documents(docs, shards))}
    now = shards_of(texts, 10)
    moved = lambda then: sum(now[doc_id] != shard for doc_id, shard in then.items()) / len(then)
    assert moved(shards_of(texts.repartition(7).sortWithinPartitions(F.desc("text")), 10)) == 0
    assert moved(shards_of(texts.where("doc_id % 100 != 7"), 10)) < 0.08
    # A new shard must take one document in eleven.
    assert moved(shards_of(texts, 11)) < 0.2


def test_rows_without_bytes_are_spread_too(spark):
    # A third of the rows are one empty document; by bytes alone they would count for nothing.
    texts = spark.range(6000).select(F.when(F.col("id") >= 2000, F.col("id")).alias("doc_id"), F.when(F.col("id") >= 2000, F.repeat(F.lit("long "), 2000)).alias("text"))
    held = defaultdict(int)
    for row in collected(sharding.shard_documents(texts, shards=10)):
        held[row["shard"]] += row["doc_id"] is None
    assert sum(held.values()) == 2000 and max(held.values()) < 800


def test_chats_are_read_back_whole(spark):
    # Made up: turns that hold the template's own markers, nulls, and repeated or unordered turns.
    turns = [(1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant\nno"), (1, 1, "assistant", "<~|x<|im_next|>"), (1, 2, "assistant", "<"), (1, 3, "a\nb", "|im_end|>"), (2, 1, None, "b"), (2, None, "user", None), (None, 0, "assistant", "z"), (1, 0, "user", "again")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in collected(chat.chat_digests(table))}
    for conv_id, row in found.items():
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv_id)
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert set(found) == {1, 2, None}


def test_licenses_in_other_spellings(spark):
    mit = (license_scans.TEXTS / "MIT.txt").read_text()
    texts = [mit.replace("<year> <copyright holders>", "2020 Somebody").upper(), "a\nThis work is released under the MIT Licence!\nb", "Licensed under Creative Commons BY-NC 4.0", "the MIT license is short", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("license", F.lit("x"))
    found = {tuple(r.values()) for r in collected(license_scans.find_licenses(docs, license_scans.known_licenses(spark)))}
    assert found == {(0, 0, "MIT"), (1, 2, "MIT"), (2, 0, "CC-BY-NC-4.0")}


def test_full_licenses_and_standard_headers(spark):
    apache = (license_scans.TEXTS / "Apache-2.0.txt").read_text()
    bsd = (license_scans.TEXTS / "BSD-3-Clause.txt").read_text()
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,"""
    others = {"the University": "the copyright holder", "its contributors": "its\ncontributors", "THE REGENTS AND": "THE COPYRIGHT HOLDERS AND", "THE REGENTS OR": "THE COPYRIGHT OWNER OR", "1. ": "* ", "2. ": "* ", "3. ": "* "}
    for old, new in others.items():
        bsd = bsd.replace(old, new)
    texts = [apache, apache[: apache.index("APPENDIX")], "BSD 3-Clause License\n\n" + bsd, "import os\n" + gpl, '/*\n * Licensed under the Apache License, Version 2.0 (the "License");\n */']
    texts += [(license_scans.TEXTS / f"{name}.txt").read_text() for name in ("GPL-2.0", "MPL-2.0")]
    found = {(r["doc_id"], r["line"], r["license"]) for r in collected(license_scans.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), license_scans.known_licenses(spark)))}
    expected = {(0, 0, "Apache-2.0"), (1, 0, "Apache-2.0"), (2, 0, "BSD-3-Clause"), (3, 2, "GPL-3.0-or-later"), (4, 2, "Apache-2.0"), (5, 0, "GPL-2.0"), (6, 0, "MPL-2.0")}
    assert expected <= found and {f for f in found if f[0] in (1, 2, 3)} <= expected


@pytest.mark.parametrize("words_a_line", [1, 2, 3, 4, 10])
def test_headers_are_read_to_the_next_blank_line(spark, words_a_line):
    later = dict(license_scans.gnu_headers())["GPL-3.0-or-later"].split()
    lines = [" * " + " ".join(later[i : i + words_a_line]) for i in range(0, len(later), words_a_line)]
    text = "\n".join(["/*", " * x.c", *lines, " *", " * It is distributed in the hope that it will be useful.", " */", "int x;"])
    found = license_scans.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), license_scans.known_licenses(spark))
    assert [tuple(r) for r in found.collect()] == [(1, 3, "GPL-3.0-or-later")]


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels")
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), labels).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double")), F.count(F.lit(1))).first()
    assert right[0] > 0.95 and right[1] > 500


def test_phrases_up_to_half_a_window_are_seen_whole():
    for n in (1, 16, 32, 33, 47, 48, 49, 500):
        starts = windows(n)
        assert all(any(s <= at and at + WINDOW // 2 <= s + WINDOW for s in starts) for at in range(max(1, n - WINDOW // 2 + 1)))


def test_toxicity_is_zero_without_labels_of_both_classes(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for rows in ([], [(1, 0), (2, 0)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert [(r["score"], r["predicted"]) for r in collected(toxicity.score_toxicity(docs, labels))] == [(0.0, 0)] * 2
