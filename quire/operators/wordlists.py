"""Word lists (stop words, sentiment lexicons, dictionaries) and their joins.

Lists are normalised the way tokens are (trimmed, lower-cased) and joined on
the word. A list is broadcast only after its row count is checked against a
limit; above it the join falls back to a shuffle join chosen by the planner.
Token tables are never shuffled just to meet a list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import clean_word

# Largest list broadcast to every task (rows). A list of short words at this
# size is a few tens of megabytes.
BROADCAST_ROW_LIMIT = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The count is one cheap job over a small table. Larger tables are left to
    the planner, which then plans a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def stop_words(stop_lists: DataFrame, lists: Iterable[str] | None = None) -> DataFrame:
    """Distinct stop words (``word``) from the chosen lists, any language."""
    src = stop_lists if lists is None else stop_lists.filter(F.col("lexicon").isin(list(lists)))
    return src.select(clean_word("word").alias("word")).distinct()


def stop_word_list(stop_lists: DataFrame, lists: Iterable[str] | None = None) -> DataFrame:
    """One row per (lang, word) with ``lists``, the sorted distinct list names."""
    src = stop_lists if lists is None else stop_lists.filter(F.col("lexicon").isin(list(lists)))
    return src.groupBy("lang", clean_word("word").alias("word")).agg(
        F.array_sort(F.collect_set("lexicon")).alias("lists")
    )


def extend_stop_words(spark_stop_lists: DataFrame, words: Iterable[str] = ("miss",)) -> DataFrame:
    """All stop-list rows, repeats kept, plus one ``custom`` row per word."""
    spark = spark_stop_lists.sparkSession
    extra = spark.createDataFrame(
        [(w, "custom", None) for w in words], "word string, lexicon string, lang string"
    )
    return spark_stop_lists.select("word", "lexicon", "lang").unionByName(extra)


def remove_stop_words(tokens: DataFrame, stops: DataFrame) -> DataFrame:
    """Drop tokens whose word is a stop word; other columns unchanged."""
    return tokens.join(sized_broadcast(stops.select("word").distinct()), "word", "left_anti").select(
        *tokens.columns
    )


def lexicon_words(
    lexicon_entries: DataFrame, lexicon: str = "polarity", label: str | None = None
) -> DataFrame:
    """Distinct normalised (word, sentiment, score) rows of one lexicon."""
    src = lexicon_entries.filter(F.col("lexicon") == lexicon)
    if label is not None:
        src = src.filter(F.col("sentiment") == label)
    return src.select(clean_word("word").alias("word"), "sentiment", "score").distinct()


def lexicon_label_counts(lexicon_entries: DataFrame) -> DataFrame:
    """Distinct words per lexicon and label, null labels left out."""
    return (
        lexicon_entries.filter(F.col("sentiment").isNotNull())
        .select("lexicon", "sentiment", clean_word("word").alias("word"))
        .groupBy("lexicon", "sentiment")
        .agg(F.count_distinct("word").alias("words"))
    )
