"""Tokenisers and word-list joins on small hand-built rows."""

from __future__ import annotations

from quire.operators.ordinals import consecutive_ids
from quire.operators.tokens import (
    tokenize_characters,
    tokenize_ngrams,
    tokenize_regex,
    tokenize_sentences,
    tokenize_words,
)
from quire.operators.wordlists import remove_stop_words, stop_words


def test_word_pattern(spark):
    df = spark.createDataFrame([(1, "_Angry_ Emma's well-known 1815, don’t! 3.14 Été")], "id int, text string")
    words = [r.word for r in tokenize_words(df).orderBy("pos").collect()]
    assert words == ["_angry_", "emma's", "well", "known", "1815", "don’t", "3", "14", "été"]


def test_empty_and_null_lines_give_no_tokens(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "  \t"), (4, "one")], "id int, text string")
    assert [(r.id, r.pos, r.word) for r in tokenize_words(df).collect()] == [(4, 1, "one")]


def test_ngrams_stay_within_lines(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, "d"), (3, None)], "id int, text string")
    got = sorted(r.ngram for r in tokenize_ngrams(df, 2).collect())
    assert got == ["a b", "b c"]


def test_sentences_and_clauses(spark):
    df = spark.createDataFrame([(1, "Dr. Who came. Did he? Yes!!  ")], "id int, text string")
    got = [r.text for r in tokenize_sentences(df).orderBy("sentence").collect()]
    assert got == ["Dr.", "Who came.", "Did he?", "Yes!!"]
    clauses = spark.createDataFrame([(1, "a, b;; c :d"), (2, None)], "id int, text string")
    got = [(r.piece, r.text) for r in tokenize_regex(clauses).orderBy("piece").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_characters_skip_marks_and_punctuation(spark):
    df = spark.createDataFrame([(1, "Ab_1é!")], "id int, text string")
    assert sorted(r.character for r in tokenize_characters(df).collect()) == ["1", "a", "b", "é"]


def test_stop_words_are_cleaned_and_never_duplicate_tokens(spark):
    stops = spark.createDataFrame(
        [("The ", "core", "en"), ("the", "extended", "en"), ("A", "core", "en")],
        "word string, lexicon string, lang string",
    )
    df = spark.createDataFrame([(1, "The cat and a dog the end")], "id int, text string")
    kept = remove_stop_words(tokenize_words(df), stop_words(stops))
    assert sorted(r.word for r in kept.collect()) == ["and", "cat", "dog", "end"]


def test_consecutive_ids_match_a_global_sort(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.randint(1, 20), "".join(rnd.choice("abcé") for _ in range(rnd.randint(1, 4)))) for _ in range(400)]
    rows = list({r[1]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "n long, w string").repartition(5)
    from pyspark.sql import functions as F

    got = consecutive_ids(df, [F.col("n").desc(), F.col("w")], "id", partitions=4)
    want = sorted(rows, key=lambda r: (-r[0], r[1].encode()))
    assert [(r.n, r.w) for r in got.orderBy("id").collect()] == want
    assert [r.id for r in got.orderBy("id").collect()] == list(range(1, len(rows) + 1))


def test_consecutive_ids_with_a_hot_leading_key(spark):
    # Most rows share one count, as rare words do in a real vocabulary; the
    # ids must still follow (count desc, word) exactly across partitions.
    from pyspark.sql import functions as F

    rows = [(1, f"w{i:04d}") for i in range(600)] + [(5, "a"), (5, "b"), (9, "z"), (2, "")]
    df = spark.createDataFrame(rows, "n long, w string").repartition(7)
    got = consecutive_ids(df, [F.col("n").desc(), F.col("w")], "id", start=0, partitions=6)
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    out = got.orderBy("id").collect()
    assert [(r.n, r.w) for r in out] == want
    assert [r.id for r in out] == list(range(len(rows)))
