"""The corpus pipeline keeps clean documents and removes the rest.  All texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa

import corpus_pipeline
from tidemark.session import BATCH_BYTES, new_work_dir


def _prose(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(words))


def test_every_stage_takes_effect(spark):
    passage, near = _prose(1, 20), _prose(2).split()
    near[50] = "changed"
    rows = [(1, _prose(2)), (2, " ".join(near)), (3, _prose(3)), (4, _prose(3)), (5, _prose(4) + " " + passage), (6, None), (7, "12 34"), (8, _prose(5))]
    folder = new_work_dir(spark, "test-corpus")
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {1, 3, 8}


def test_a_corpus_without_languages_keeps_its_texts(spark):
    rows = [(1, "some words", None), (2, "é", None), (3, "12 34", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in found) == [(1, "some words", None), (2, "é", None)]


def test_two_texts_under_one_id_are_two_documents(spark):
    rows = [(1, _prose(1)), (2, _prose(1)), (2, _prose(2)), (None, _prose(3)), (None, _prose(3)), (None, _prose(1))]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted([("1", _prose(1)), ("2", _prose(2)), ("None", _prose(3))])


def test_stages_hand_long_texts_to_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    docs = spark.range(200).selectExpr("id as doc_id", "repeat('some words ', 10000) as text", "'en' as lang", "'made up' as source", "110000L as n_chars").coalesce(1)
    sizes = lambda batches: (pa.record_batch({"size": pa.array([batch.nbytes], pa.int64())}) for batch in batches)
    try:
        for _, stage in corpus_pipeline.STAGES[:2]:
            spark.conf.set(name, "256000000")
            stage(spark, docs, "")
            found = [r.size for r in docs.mapInArrow(sizes, "size long").collect()]
            assert sum(found) > 200 * 110_000 and max(found) <= BATCH_BYTES + 110_000 * 2
    finally:
        spark.conf.set(name, before)
