"""The corpus pipeline end to end on small tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_without_a_known_language_stay(spark):
    rows = [(1, "Some words.", None), (2, "été", None), (3, "12 ...", None), (4, None, "en"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted(tuple(r) for r in got) == [(1, "Some words.", "und"), (2, "été", "und")]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_their_contract(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.columns == columns, name
        assert docs.count() > 0.8 * left
        left = docs.select("doc_id").distinct().count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd).cache()
    assert packed.select("doc_id").distinct().count() == left
    assert packed.where("size(ids) = length").count() == packed.count()
    readings = packed.groupBy("doc_id", "reading", "doc_tokens").agg(F.sum("length").alias("held"))
    assert readings.count() == docs.count() and readings.where("held <> doc_tokens").isEmpty()
    assert packed.select("doc_id", "lang", "source").distinct().exceptAll(docs.select("doc_id", "lang", "source").distinct()).isEmpty()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_languages_and_the_mix_reach_the_sequences(spark, tmp_path):
    """Invented texts of a large and a small source, half of them without a language."""
    rows = [(i, f"{'alpha beta gamma' if i % 2 else 'мир дом лес'} {i} {i * 7} {i * 13}", ("aa" if i % 2 else "bb") if i % 4 < 2 else None,
             "small" if i % 10 == 0 else "large", 0) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "lang", "source", "reading").distinct().collect()
    assert {(r.doc_id % 2, r.lang) for r in got} == {(1, "aa"), (0, "bb")}
    read = {r.doc_id: 0 for r in got}
    for r in got:
        read[r.doc_id] += 1
    assert {n for i, n in read.items() if i % 10 == 0} == {2} and {n for i, n in read.items() if i % 10} == {1}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
