"""Vocabulary jobs over a dictionary of word forms: stemming and spelling audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.wordlists import sized_broadcast


def lemma_table(lexemes: DataFrame) -> DataFrame:
    """One lemma per (word, lang): the shortest, ties to the smaller string."""
    distinct = lexemes.select("word", "lang", "lemma").distinct()
    best = distinct.groupBy("word", "lang").agg(
        F.min(F.struct(F.length("lemma").alias("len"), F.col("lemma"))).alias("b")
    )
    return best.select("word", "lang", F.col("b.lemma").alias("lemma"))


def stemmed_counts(tokens: DataFrame, lexemes: DataFrame) -> DataFrame:
    """Tokens (with ``lang``) mapped to lemmas and counted per (lang, lemma).

    Words missing from the dictionary are their own lemma. ``forms`` is the
    number of distinct words mapped to the lemma.
    """
    lemmas = sized_broadcast(lemma_table(lexemes))
    mapped = tokens.select("word", "lang").join(lemmas, ["word", "lang"], "left").withColumn(
        "lemma", F.coalesce("lemma", "word")
    )
    return mapped.groupBy("lang", "lemma").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("word").alias("forms")
    )


def unknown_words(tokens: DataFrame, lexemes: DataFrame) -> DataFrame:
    """Words with a letter that are not in the dictionary of their language.

    Returns one row per (lang, word) with its token count and the number of
    distinct works using it.
    """
    known = sized_broadcast(lexemes.select("word", "lang").distinct())
    candidates = tokens.filter(F.col("word").rlike(r"\p{L}")).select("lang", "word", "work_id")
    unknown = candidates.join(known, ["word", "lang"], "left_anti")
    return unknown.groupBy("lang", "word").agg(
        F.count(F.lit(1)).alias("tokens"), F.count_distinct("work_id").alias("works")
    )


def shortened(word: Column, most: int) -> Column:
    """The word and all strings left of it when up to ``most`` characters are deleted, each once."""
    found = latest = F.array(word)
    for _ in range(most):
        one_less = lambda w: F.transform(
            F.filter(F.sequence(F.lit(0), F.char_length(w)), lambda k: k > 0),
            lambda k: F.concat(F.substring(w, F.lit(1), k - 1), F.substring(w, k + 1, F.char_length(w))),
        )
        latest = F.array_distinct(F.flatten(F.transform(latest, one_less)))
        found = F.concat(found, latest)
    return F.array_distinct(found)


def closest_words(unknown: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each unknown (lang, word), the known words of its language at the smallest edit distance found.

    Two words within ``max_distance`` edits have a string in common that is
    left of each after deleting at most as many characters. So close words meet
    in an equality join on such strings, and only they are compared. Words much
    longer than any known word have no suggestion and take no part.
    """
    known = known.select("lang", F.col("word").alias("suggestion")).distinct()
    longest = known.agg(F.max(F.char_length("suggestion"))).first()[0] or 0
    key = lambda word: F.explode(F.transform(shortened(F.col(word), max_distance), lambda s: F.xxhash64(s))).alias("key")
    near = unknown.filter(F.char_length("word") <= longest + max_distance).select("lang", "word", key("word"))
    pairs = near.join(known.select("lang", "suggestion", key("suggestion")), ["lang", "key"]).select("lang", "word", "suggestion").distinct()
    measured = pairs.withColumn("distance", F.levenshtein("word", "suggestion")).filter(F.col("distance") <= max_distance)
    nearest = F.rank().over(Window.partitionBy("lang", "word").orderBy("distance"))
    return measured.withColumn("_rank", nearest).filter("_rank = 1").drop("_rank")
