"""Each stage from raw documents to packed sequences, on small tables with missing and repeated ids."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm.sampling import remainder

SCHEMA = "doc_id long, text string, n_chars int, given string"


def passage(seed: int, words: int = 60) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(3, 9))) for _ in range(words))


def rows(docs) -> list[tuple]:
    return sorted(((d["doc_id"], d["given"]) for d in docs.collect()), key=repr)


def test_one_document_of_each_group_stays(spark):
    a, b, c = map(passage, range(3))
    unique = spark.createDataFrame([(1, a, 1, "a"), (2, a + " more", 1, "copy"), (3, b, 1, "b"), (4, None, 1, "null"), (5, "", 1, "empty")], SCHEMA)
    found = corpus_pipeline.one_of_each(spark, unique, "")
    assert found.columns == unique.columns and rows(found) == [(1, "a"), (3, "b"), (4, "null"), (5, "empty")]
    repeated = [(1, a, 1, "a"), (1, a, 1, "a"), (1, b, 1, "b"), (None, c, 1, "c"), (None, None, 1, "null"), (6, None, 1, "null")]
    found = corpus_pipeline.one_of_each(spark, spark.createDataFrame(repeated, SCHEMA), "")
    assert found.columns == unique.columns and rows(found) == [(1, "a"), (1, "b"), (6, "null"), (None, "c"), (None, "null")]
    assert corpus_pipeline.one_of_each(spark, unique.limit(0), "").count() == 0


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item = passage(7, 20)
    spark.createDataFrame([(1, item), (2, "yes"), (3, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = [(1, f"{passage(1)} {item} {passage(2)}", 1, "leak"), (1, passage(3), 1, "clean"), (2, "yes and no", 1, "short"), (None, None, 1, "null")]
    found = corpus_pipeline.without_benchmark(spark, spark.createDataFrame(docs, SCHEMA), str(tmp_path))
    assert rows(found) == [(1, "clean"), (2, "short"), (None, "null")]


def test_personal_data_is_replaced_in_place(spark):
    # The address is made up for this test.
    docs = spark.createDataFrame([(1, "write to ann@example.org now", 28, "mail"), (1, "nothing here", 12, "none"), (2, None, None, "null")], SCHEMA)
    found = {d.given: d for d in corpus_pipeline.without_personal_data(spark, docs, "").collect()}
    assert set(found) == {"mail", "none", "null"} and found["none"].text == "nothing here"
    assert "ann@" not in found["mail"].text and found["mail"].text.startswith("write to ") and found["mail"].n_chars == len(found["mail"].text)


def test_poor_documents_go(spark, sf_mid):
    docs = corpus_pipeline.table(spark, sf_mid, "documents")
    labels = corpus_pipeline.table(spark, sf_mid, "labels").filter((remainder("doc_id", 5) == 0) & F.col("quality").isNotNull())
    kept = corpus_pipeline.good_texts(spark, docs, sf_mid)
    assert kept.columns == docs.columns
    judged = labels.join(docs, "doc_id", "left_semi").join(kept.select("doc_id", F.lit(1).alias("stays")), "doc_id", "left")
    right = judged.agg(F.avg((F.coalesce("stays", F.lit(0)) == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_all_stages_run_on_odd_tables(spark):
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")):
        pytest.skip("set TOKENIZER_DIR to the folder with the tokenizer files")
    pieces = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert filled and all(s.length == s.end <= 2048 for s in filled)
