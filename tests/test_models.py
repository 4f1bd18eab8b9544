"""Topic-table operators, the discriminant, splits, near-duplicates and fitted models."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from quire.operators import discriminant as lda_clf
from quire.operators import topics as tp
from quire.plans.topics import split_of


def test_box_stats(spark):
    df = spark.createDataFrame([(1, 1, float(v)) for v in [1, 2, 3, 4, 5, 100]], "work_id long, topic int, gamma double")
    r = tp.box_stats(df, ["work_id", "topic"]).collect()[0]
    assert (r.q1, r.median, r.q3) == (2.25, 3.5, 4.75)
    assert (r.lower, r.upper, r.outliers, r.n) == (1.0, 5.0, 1, 6)


def test_jensen_shannon(spark):
    rows = [(1, "a", 0.5), (1, "b", 0.5), (2, "a", 0.5), (2, "b", 0.5), (3, "c", 1.0)]
    beta = spark.createDataFrame(rows, "topic int, term string, beta double")
    got = {(r.topic_a, r.topic_b): r.jsd for r in tp.distances(beta).collect()}
    assert got[(1, 2)] == pytest.approx(0.0, abs=1e-12)
    assert got[(1, 3)] == pytest.approx(math.log(2))
    assert got[(2, 3)] == pytest.approx(math.log(2))


def test_uniform_beta_gives_vocabulary_size(spark):
    terms = [f"t{i}" for i in range(7)]
    beta = spark.createDataFrame([(1, t, 1 / 7) for t in terms], "topic int, term string, beta double")
    gamma = spark.createDataFrame([(1, 1, 1, 1.0)], "work_id long, chapter long, topic int, gamma double")
    cells = spark.createDataFrame([(1, 1, t, 3) for t in terms[:4]], "work_id long, chapter long, word string, n long")
    r = tp.heldout_perplexity(cells, beta, gamma, ["work_id", "chapter"]).collect()[0]
    assert r.perplexity == pytest.approx(7.0)
    assert (r.documents, r.tokens) == (1, 12)


def test_tied_topics_both_kept(spark):
    gamma = spark.createDataFrame([(1, 1, 1, 0.5), (1, 1, 2, 0.5)], "work_id long, chapter long, topic int, gamma double")
    assert tp.classify(gamma, ["work_id", "chapter"]).count() == 2


def test_discriminant_two_classes(spark):
    train = spark.createDataFrame(
        [("a", 0.0), ("a", 2.0), ("b", 4.0), ("b", 6.0)], "label string, x double"
    ).withColumn("y", 1 - F.col("x"))
    test = spark.createDataFrame([(2.0,)], "x double").withColumn("y", 1 - F.col("x"))
    for feats in (["x"], ["x", "y"]):
        params = lda_clf.fit(train, feats)
        cov = params.filter("kind = 'cov' AND i = 1 AND j = 1").collect()[0].value
        assert cov == pytest.approx(2.0)
        r = lda_clf.predict(test, params, feats).collect()[0]
        assert r.predicted == "a"
        assert r.posterior == pytest.approx(0.880797, abs=1e-6)


def test_exact_split(spark):
    rows = [(i, 1) for i in range(10)]
    df = spark.createDataFrame(rows, "work_id long, chapter long")
    got = split_of(df, 0.8, 1234).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in got} == {"train": 8, "test": 2}


def test_discriminant_takes_any_number_of_classes(spark):
    # Two rows of each of 10,500 classes, spread along one feature.
    rows = spark.range(21_000).select((F.col("id") % 10_500).alias("c"), F.col("id"))
    train = rows.select(F.col("c").cast("string").alias("label"), (F.col("c") + F.col("id") / 1e7).alias("x"), F.lit(0.0).alias("y"))
    params = lda_clf.fit(train, ["x", "y"])
    found = lda_clf.predict(train.filter("label % 500 = 0"), params, ["x", "y"])
    assert found.count() == 42 and found.filter("label <> predicted or posterior > 1.0001").count() == 0


def planted_counts(spark, works=4, chapters=12, seed=5):
    """Word counts of chapters, and of each work's own words only."""
    rnd = random.Random(seed)
    rows = []
    for work in range(works):
        for chapter in range(1, chapters + 1):
            words = [f"g{work}w{rnd.randrange(25)}" for _ in range(150)]
            rows += [(work, chapter, w, words.count(w)) for w in set(words)]
    return spark.createDataFrame(rows, "work_id long, chapter long, word string, n long")


@pytest.mark.parametrize("job", ["prediction_accuracy", "classify_documents", "consensus_topics", "discriminant_axes"])
def test_topic_shares_need_no_counts_by_chapter(spark, sf_small, monkeypatch, job):
    from quire.plans import documents, topics

    def counted(*args):
        raise AssertionError("every word of every chapter is counted")

    monkeypatch.setattr(documents, "chapter_counts", counted)
    assert getattr(topics, job)(spark, sf_small).count()
