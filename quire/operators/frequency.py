"""Counting and ranking words.

Counts are hash aggregates with a map-side partial step, so a word that
makes up a large share of all tokens collapses to one row per task before
the shuffle. Per-group top-k uses ``rank() <= k``, which Spark plans with a
group limit ahead of the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import letter_form
from quire.operators.ordinals import consecutive_ids


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Number of rows per key combination, as ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k_with_ties(
    df: DataFrame,
    by: Sequence[str],
    weight: str,
    k: int,
    rank_col: str = "rank",
    digits: int | None = None,
) -> DataFrame:
    """Rows whose rank within their group is at most k, ties kept.

    A row's rank is 1 plus the number of rows of its group with a greater
    weight. With ``digits`` the weights are compared after rounding, so
    values equal up to floating-point noise tie.
    """
    key = F.round(F.col(weight), digits) if digits is not None else F.col(weight)
    w = Window.partitionBy(*by).orderBy(key.desc())
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).filter(F.col(rank_col) <= k)


def rank_by_count(df: DataFrame, count: str = "n", word: str = "word", rank_col: str = "rank") -> DataFrame:
    """Distinct consecutive ranks from 1 by count descending, then word ascending."""
    return consecutive_ids(df, [F.col(count).desc(), F.col(word)], id_col=rank_col).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def form_counts(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Token counts of each non-null letter-only form (``form``, ``n``)."""
    forms = tokens.select(*by, letter_form("word").alias("form")).filter(F.col("form").isNotNull())
    return count_by(forms, [*by, "form"])


def word_frequency_profile(tokens: DataFrame) -> DataFrame:
    """Each token with its letter-only form and that form's corpus and work counts.

    Both counts come from aggregates joined back, not from windows, so a
    frequent form never gathers its tokens in one task. The corpus count is
    summed from the per-work counts and joined to them first, so the tokens
    are read twice (count, then one join) rather than three times.
    """
    t = tokens.select("work_id", "line_id", "pos", letter_form("word").alias("form"))
    by_work = count_by(t.filter(F.col("form").isNotNull()), ["work_id", "form"], "n_bywork")
    all_works = by_work.groupBy("form").agg(F.sum("n_bywork").alias("n_allworks"))
    both = by_work.join(all_works, "form")
    return t.join(both, ["work_id", "form"], "left").select(
        "work_id", "line_id", "pos", "form", "n_allworks", "n_bywork"
    )


def attach_corpus_counts(tokens: DataFrame) -> DataFrame:
    """Each raw token with the corpus count of the letter-only form equal to it.

    This is a literal join of raw words to letter-only forms: words with
    digits, apostrophes or underscores find no form and get null.
    """
    forms = form_counts(tokens).withColumnRenamed("form", "word")
    return tokens.select("work_id", "line_id", "pos", "word").join(forms, "word", "left").select(
        "work_id", "line_id", "pos", "word", "n"
    )


def first_appearance(tokens: DataFrame) -> DataFrame:
    """Per work and word: the earliest token by (linenumber, pos), and uses.

    ``min`` over a struct is a partial aggregate, so no group is gathered.
    """
    agg = tokens.groupBy("work_id", "word").agg(
        F.min(F.struct("linenumber", "pos", "chapter")).alias("f"),
        F.count(F.lit(1)).alias("uses"),
    )
    return agg.select(
        "work_id",
        "word",
        F.col("f.linenumber").alias("linenumber"),
        F.col("f.pos").alias("pos"),
        F.col("f.chapter").alias("chapter"),
        "uses",
    )


def distinctive_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """Each work's words of highest tf-idf, ties kept: (work_id, word, n, tf_idf, rank).

    ``counts`` has work_id, word and n, and is read several times.
    """
    works = counts.groupBy("work_id").agg(F.sum("n").alias("_tokens"))
    used = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_works"))
    weight = F.col("n") / F.col("_tokens") * F.log(F.lit(float(works.count())) / F.col("_works"))
    weighted = counts.join(works, "work_id").join(used, "word").select("work_id", "word", "n", weight.alias("tf_idf"))
    return top_k_with_ties(weighted, ["work_id"], "tf_idf", k, digits=12)


def associated_pairs(pairs: DataFrame, min_count: int = 5, min_llr: float = 10.83) -> DataFrame:
    """Pairs (first, second, n) that come oftener than by chance, by the likelihood-ratio test.

    A pair's table sets its own count against those of pairs that share one
    word with it or none. Rare pairs are dropped before the totals are joined.
    """
    total = float(pairs.agg(F.sum("n")).first()[0] or 0)
    firsts = pairs.groupBy("first").agg(F.sum("n").alias("_a"))
    seconds = pairs.groupBy("second").agg(F.sum("n").alias("_b"))
    n, a, b = F.col("n"), F.col("_a"), F.col("_b")
    cells = [(n, a, b), (a - n, a, total - b), (b - n, total - a, b), (total - a - b + n, total - a, total - b)]
    gain = lambda seen, row, column: F.when(seen > 0, seen * F.log(seen * total / (row.cast("double") * column))).otherwise(0.0)
    llr = 2 * sum((gain(*c) for c in cells[1:]), gain(*cells[0]))
    scored = pairs.filter(n >= min_count).join(firsts, "first").join(seconds, "second")
    scored = scored.select("first", "second", "n", (a.cast("double") * b / total).alias("expected"), llr.alias("llr"))
    return scored.filter((F.col("n") > F.col("expected")) & (F.col("llr") >= min_llr))


def trends(counts: DataFrame) -> DataFrame:
    """How each word's share of a decade's tokens changes per decade, by least squares: (word, n, first_decade, last_decade, slope).

    ``counts`` has word, decade and n, and is read several times. A decade
    without the word counts as 0: such zeros add nothing to the sum above the
    fraction line, so they are never stored.
    """
    totals = counts.groupBy("decade").agg(F.sum("n").alias("_tokens"))
    x = F.col("decade") / 10
    decades, mean, squares = totals.agg(F.count(F.lit(1)), F.avg(x), F.sum(x * x)).first()
    spread = squares - decades * mean * mean if decades > 1 else None
    part = (x - F.lit(mean)) * F.col("n") * 1e6 / F.col("_tokens")
    return counts.join(totals, "decade").groupBy("word").agg(
        F.sum("n").alias("n"),
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
        F.round(F.sum(part) / F.lit(spread).cast("double"), 6).alias("slope"),
    )
