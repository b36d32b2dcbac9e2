"""Stages of the corpus pipeline on odd rows: missing ids, repeated rows, extra columns."""

from __future__ import annotations

import corpus_pipeline


def test_one_of_each_group_of_near_duplicates_stays(spark):
    text, other = " ".join(f"word{i}" for i in range(80)), " ".join(f"other{i}" for i in range(80))
    rows = [(3, text, 1), (2, text, 2), (2, text, 2), (None, text, 3), (7, other, 4), (8, None, 5), (9, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _first long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(2, text, 2), (7, other, 4), (8, None, 5)]


def test_repeated_passages_are_cut_from_the_later_document(spark):
    shared = " ".join(f"word{i}" for i in range(90))
    rows = [(1, shared, 5), (2, "Before it " + shared + " and after", 5), (3, shared + " ", 5), (4, None, None), (5, "short", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert kept == {1: (shared, 5), 2: ("Before it and after", 19), 4: (None, None), 5: ("short", 5)}


def test_different_texts_under_missing_and_repeated_ids_stay(spark, tmp_path):
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1] + " "), (4, texts[2]), (4, texts[3]), (4, texts[3]), (5, texts[4]), (None, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text.strip()) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, texts[0]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (5, texts[4]), (None, texts[5])], key=str)

    spark.createDataFrame([(1, texts[0]), (2, texts[2])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, clean), key=str) == sorted([r for r in rows if r[1] not in (texts[0], texts[2])], key=str)


def test_stages_on_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    docs.withColumnRenamed("doc_id", "item_id").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == []
