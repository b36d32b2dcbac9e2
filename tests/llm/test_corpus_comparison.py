"""Shingle duplicates, ranked search and source divergence against brute force."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricesheet.llm import divergence, minhash, search
from pricesheet.sources.tables import read_table

WORDS = "[^\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(WORDS, (text or "").translate(LOWER))
    return {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def groups_by_brute_force(rows, percent=85):
    """The least id that each row reaches through pairs of near texts."""
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)].append(doc_id)
    return [(doc_id, len(sets[i]), min((d for d in least[find(i)] if d is not None), default=None)) for i, (doc_id, _) in enumerate(rows)]


def check_groups(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("x")).repartition(4)
    found = minhash.find_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter(groups_by_brute_force(rows))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_shingle_duplicates_equal_brute_force(spark):
    # Made up: texts of all lengths with edited copies, chains of edits, repeats, odd and missing rows.
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "one two", "two one", "É é", "é é", "a " * 4000, "a " * 9000]
    for i in range(150):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 8, 15, 40, 100, 300]))]
        for _ in range(rng.randrange(6)):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    rows = [(i * 7 % 10007, t) for i, t in enumerate(texts)]
    check_groups(spark, rows + rows[-3:] + [(None, texts[20]), (None, "only without an id"), (None, None)])


def test_copies_linked_only_through_their_original(spark):
    """Made up: every copy is near the original, but two copies are not near each other; some lie a step further out."""
    rng = random.Random(4)
    original = [f"w{i}" for i in range(300)]
    edited = lambda words, n: [w if i not in at else f"x{rng.randrange(10**9)}" for at in [set(rng.sample(range(len(words)), n))] for i, w in enumerate(words)]
    copies = [edited(original, 7) for _ in range(120)]
    rows = [(i, " ".join(t)) for i, t in enumerate(copies[:60] + [original] + copies[60:] + [edited(c, 7) for c in copies[:30]], 5)]
    check_groups(spark, rows)


def test_sketches_estimate_the_shared_part():
    rng = np.random.default_rng(5)
    for size in (20, 500, 100_000):
        errors = []
        for _ in range(20):
            every = rng.integers(0, 2**63, size, np.uint64) * np.uint64(2)
            one, other = (np.unique(every[part]) for part in (slice(0, int(size * 0.9)), slice(int(size * 0.1), None)))
            errors.append((minhash.sketch(one) == minhash.sketch(other)).mean() - minhash.CHANCE - len(np.intersect1d(one, other)) / len(np.union1d(one, other)))
        assert abs(np.mean(errors)) < 0.05


def ranked_by_brute_force(docs, items, best=10):
    terms = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, own, sum(own.values())) for doc_id, own in counts if own]
    documents, length = len(counts), sum(n for *_, n in counts)
    holding = Counter(t for _, own, _ in counts for t in own)
    for item_id, text in items:
        scores = []
        for doc_id, own, n in counts:
            m = 100 - 90 + (90 * n * documents) // length
            weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in set(terms(text)) if t in own)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:best], 1):
            yield item_id, rank, None if missing else doc_id, -score


def test_search_equals_brute_force(spark, monkeypatch):
    # Made up: frequent and rare terms, copies that tie, missing ids and texts, an item that comes twice.
    monkeypatch.setattr(search, "DOCUMENTS", 150)
    monkeypatch.setattr(search, "ITEMS", 20)
    rng = random.Random(7)
    text = lambda n: " ".join(f"t{int(rng.paretovariate(0.6)) % 4000}" for _ in range(n))
    docs = [(i * 13 % 5003, text(rng.choice([1, 5, 30, 200]))) for i in range(900)]
    docs += [(6000 + i, docs[5][1]) for i in range(40)] + [(None, docs[5][1]), (None, None), (7000, ""), (7001, "?!"), (7002, "É-é T1"), (7003, text(30_000))]
    items = [(i, text(rng.choice([1, 6, 40]))) for i in range(45)] + [(90, docs[5][1]), (91, None), (92, "..."), (93, "unseen"), (94, "É t1,T1"), (None, "t1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    found = search.rank_documents(table, spark.createDataFrame(items + items[:2], "item_id long, text string"))
    assert Counter(tuple(r) for r in found.collect()) == Counter(ranked_by_brute_force(docs, items))


def divergence_by_brute_force(rows, documents, listed):
    terms = lambda t: re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    rows = [(lang or "", source or "", Counter(terms(text))) for text, lang, source in rows]
    for lang in {r[0] for r in rows}:
        holding = Counter(t for own_lang, _, own in rows if own_lang == lang for t in own)
        kept = [t for t, n in holding.items() if n >= documents]
        counts, whole = {s: Counter() for own_lang, s, _ in rows if own_lang == lang}, Counter()
        for own_lang, source, own in rows:
            if own_lang == lang:
                counts[source].update(own)
                whole.update(own)

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        share, lang_share = {s: shares(own) for s, own in counts.items()}, shares(whole)
        for source, own in share.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), item) for item, other in share.items() if item != source]
            special = [(lang_share[t] - own[t], t) for t in kept if counts[source][t] and own[t] > lang_share[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(special)[:listed])):
                yield from ((lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1))


def test_divergence_equals_brute_force(spark):
    # Made up: terms in many spellings around the limit of documents, missing columns, sources without terms.
    rng = random.Random(9)
    spell = lambda t: rng.choice([t, t.upper(), f"{t},", f"({t})", f"{t}-{t}", f"1{t}2", f"{t}é"])
    text = lambda: rng.choice([" ", "\n", "\t "]).join(spell("abcdefghijklmnop"[min(15, int(rng.paretovariate(0.7)))] * 2) for _ in range(rng.randrange(12)))
    rows = [(text(), rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", "é"])) for _ in range(300)]
    rows += [(None, "en", None), ("12 ?", "en", "s9"), ("few words", "xx", "a"), (None, "xx", "b"), ("zz " * 5000, "en", "s1")] + rows[:20]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("chunk", F.lit(1)).repartition(3)
    for documents in (1, 8, 30):
        found = divergence.source_divergence(docs, documents, listed=4).collect()
        assert Counter(tuple(r) for r in found) == Counter(divergence_by_brute_force(rows, documents, 4))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_document_table_equals_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    pairs = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = search.benchmark_search(spark, folder).collect()
    assert Counter(tuple(r) for r in found) == Counter(ranked_by_brute_force(pairs, [tuple(r) for r in items.select("item_id", "text").collect()]))
    found = minhash.document_shingle_duplicates(spark, folder).collect()
    assert Counter(tuple(r)[:3] for r in found) == Counter(groups_by_brute_force(pairs))
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    found = divergence.document_divergence(spark, folder).collect()
    assert Counter(tuple(r) for r in found) == Counter(divergence_by_brute_force(rows, 30, 50))


def test_comparisons_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for found in (minhash.find_near_duplicates(docs), search.rank_documents(docs, items), search.rank_documents(docs, items.limit(0)), divergence.source_divergence(docs)):
        assert found.collect() == []
