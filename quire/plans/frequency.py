"""Word frequency jobs: corpus counts, top words per work, profiles, stems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import is_blank, letter_form
from quire.operators import frequency as freq
from quire.operators.tokens import tokenize_ngrams
from quire.operators.vocabulary import closest_words
from quire.operators.vocabulary import stemmed_counts as _stemmed_counts
from quire.operators.vocabulary import unknown_words as _unknown_words
from quire.plans import sql_fragments as S
from quire.plans.common import kept_tokens, kept_words, line_words, lines_of, materialize, open_tables


def top_words_by_work(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most used non-stop words of each work, ties kept.

    Counts are a partial-then-final hash aggregate on (work_id, word); the
    rank filter runs on the counts, never on tokens.
    """
    t = open_tables(spark, tables_dir)
    counts = freq.count_by(kept_words(t), ["work_id", "word"])
    top = freq.top_k_with_ties(counts, ["work_id"], "n", k)
    return top.join(t.works().select("work_id", "title"), "work_id").select(
        "work_id", "title", "word", "n", "rank"
    )


def corpus_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per distinct non-stop word over the whole corpus."""
    return freq.count_by(kept_words(open_tables(spark, tables_dir)), ["word"])


def frequent_words(spark: SparkSession, tables_dir: str, threshold: int = 600) -> DataFrame:
    """Non-stop words used more than ``threshold`` times, ranked by use."""
    counts = corpus_word_counts(spark, tables_dir).filter(F.col("n") > threshold)
    return freq.rank_by_count(counts).select("word", "n", "rank")


def word_frequency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-stop token with its letter-only form and its corpus and work counts."""
    return freq.word_frequency_profile(kept_words(open_tables(spark, tables_dir)))


def attach_corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw non-stop token with the corpus count of the form equal to it."""
    return freq.attach_corpus_counts(kept_words(open_tables(spark, tables_dir)))


def word_first_appearance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concordance index: where each non-stop word first appears in each work."""
    return freq.first_appearance(kept_tokens(open_tables(spark, tables_dir)))


def work_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, blank lines, tokens, distinct words and type-token ratio per work."""
    t = open_tables(spark, tables_dir)
    line_stats = lines_of(t).groupBy("work_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(F.col("text"))).alias("blank_lines"),
    )
    token_stats = line_words(t).groupBy("work_id").agg(
        F.count(F.lit(1)).alias("tokens"), F.count_distinct("word").alias("distinct_words")
    )
    out = line_stats.join(token_stats, "work_id", "left").fillna(0, ["tokens", "distinct_words"])
    return out.select(
        "work_id",
        "lines",
        "blank_lines",
        "tokens",
        "distinct_words",
        F.when(F.col("tokens") > 0, F.col("distinct_words") / F.col("tokens")).alias("ttr"),
    )


def bigram_counts(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Occurrences of each run of n consecutive words within a line."""
    lines = lines_of(open_tables(spark, tables_dir)).select("text")
    grams = tokenize_ngrams(lines, n, keep=[])
    return freq.count_by(grams, ["ngram"], "n_occurrences")


def stemmed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of inflected forms merged into their lemma, per language."""
    t = open_tables(spark, tables_dir)
    tokens = kept_words(t).join(t.works().select("work_id", "lang"), "work_id")
    return _stemmed_counts(tokens, t.lexemes())


def unknown_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling audit: words missing from their language's dictionary."""
    t = open_tables(spark, tables_dir)
    tokens = line_words(t).join(t.works().select("work_id", "lang"), "work_id")
    return _unknown_words(tokens, t.lexemes())


def spelling_suggestions(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """For every word that the dictionary lacks, its closest dictionary words, the most used first."""
    t = open_tables(spark, tables_dir)
    tokens = line_words(t).join(t.works().select("work_id", "lang"), "work_id")
    counts = materialize(freq.count_by(tokens, ["lang", "word"], "uses"))
    known = t.lexemes().select("lang", "word").distinct()
    unknown = counts.filter(F.col("word").rlike(r"\p{L}")).join(known, ["lang", "word"], "left_anti")
    found = closest_words(unknown.select("lang", "word"), known, max_distance)
    used = found.join(counts.withColumnRenamed("word", "suggestion"), ["lang", "suggestion"], "left").fillna(0, ["uses"])
    order = Window.partitionBy("lang", "word").orderBy(F.desc("uses"), "suggestion")
    return used.select("lang", "word", "suggestion", "distance", "uses", F.row_number().over(order).alias("rank"))


def distinctive_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The words that set each work apart from the others."""
    return freq.distinctive_words(materialize(freq.count_by(kept_words(open_tables(spark, tables_dir)), ["work_id", "word"])), k)


def phrase_candidates(spark: SparkSession, tables_dir: str, min_count: int = 5, min_llr: float = 10.83) -> DataFrame:
    """Neighbouring words that may be one term, as they come together far oftener than by chance."""
    words = F.split("ngram", " ")
    pairs = bigram_counts(spark, tables_dir).select(words[0].alias("first"), words[1].alias("second"), F.col("n_occurrences").alias("n"))
    return freq.associated_pairs(materialize(pairs), min_count, min_llr)


def word_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the use of each non-stop word rises or falls over the decades in which works first appeared."""
    t = open_tables(spark, tables_dir)
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade")
    dated = kept_words(t).join(t.works().filter("release_year is not null").select("work_id", decade), "work_id")
    return freq.trends(materialize(freq.count_by(dated, ["word", "decade"])))


# ---- statements of the results, for DuckDB ----

TOP_WORDS_BY_WORK_SQL = S.BASE_KEPT + """
, counts AS (SELECT work_id, word, count(*) AS n FROM kept GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY work_id ORDER BY n DESC) AS rank FROM counts)
SELECT r.work_id, c.title, r.word, r.n, r.rank::INT AS rank
FROM ranked r JOIN catalog c USING (work_id) WHERE r.rank <= 3
"""

CORPUS_WORD_COUNTS_SQL = S.BASE_KEPT + "SELECT word, count(*) AS n FROM kept GROUP BY word"

FREQUENT_WORDS_SQL = S.BASE_KEPT + """
SELECT word, n, (row_number() OVER (ORDER BY n DESC, word))::INT AS rank
FROM (SELECT word, count(*) AS n FROM kept GROUP BY word) WHERE n > 600
"""

WORD_FREQUENCY_PROFILE_SQL = S.BASE_KEPT + r"""
, f AS (SELECT work_id, line_id, pos, regexp_extract(word, '\p{L}+') AS form FROM kept),
f2 AS (SELECT work_id, line_id, pos, CASE WHEN form = '' THEN NULL ELSE form END AS form FROM f),
a AS (SELECT form, count(*) AS n_allworks FROM f2 WHERE form IS NOT NULL GROUP BY form),
b AS (SELECT work_id, form, count(*) AS n_bywork FROM f2 WHERE form IS NOT NULL GROUP BY 1, 2)
SELECT f2.work_id, f2.line_id, f2.pos::INT AS pos, f2.form, a.n_allworks, b.n_bywork
FROM f2 LEFT JOIN a USING (form) LEFT JOIN b ON b.work_id = f2.work_id AND b.form = f2.form
"""

ATTACH_CORPUS_COUNTS_SQL = S.BASE_KEPT + r"""
, f AS (SELECT regexp_extract(word, '\p{L}+') AS form FROM kept),
a AS (SELECT form, count(*) AS n FROM f WHERE form <> '' GROUP BY form)
SELECT k.work_id, k.line_id, k.pos::INT AS pos, k.word, a.n FROM kept k LEFT JOIN a ON a.form = k.word
"""

WORD_FIRST_APPEARANCE_SQL = S.BASE_KEPT + """
SELECT work_id, word, arg_min(linenumber, linenumber * 1000000 + pos) AS linenumber,
  arg_min(pos, linenumber * 1000000 + pos)::INT AS pos,
  arg_min(chapter, linenumber * 1000000 + pos) AS chapter, count(*) AS uses
FROM kept GROUP BY work_id, word
"""

WORK_WORD_STATS_SQL = S.BASE_TOKENS + r"""
, l AS (SELECT work_id, count(*) AS lines,
    count(*) FILTER (WHERE text IS NULL OR NOT regexp_matches(text, '\S')) AS blank_lines
  FROM clean GROUP BY work_id),
t AS (SELECT work_id, count(*) AS tokens, count(DISTINCT word) AS distinct_words FROM tok GROUP BY work_id)
SELECT l.work_id, l.lines, l.blank_lines, coalesce(t.tokens, 0) AS tokens,
  coalesce(t.distinct_words, 0) AS distinct_words,
  CASE WHEN coalesce(t.tokens, 0) > 0 THEN t.distinct_words / t.tokens END AS ttr
FROM l LEFT JOIN t USING (work_id)
"""

BIGRAM_COUNTS_SQL = S.BASE_TOKENS + """
SELECT a.word || ' ' || b.word AS ngram, count(*) AS n_occurrences
FROM tok a JOIN tok b ON a.line_id = b.line_id AND b.pos = a.pos + 1
GROUP BY 1
"""

STEMMED_COUNTS_SQL = S.BASE_KEPT + """
, lex AS (SELECT word, lang, first(lemma ORDER BY length(lemma), lemma) AS lemma FROM (
    SELECT DISTINCT word, lang, lemma FROM lexemes) GROUP BY word, lang),
m AS (SELECT c.lang, coalesce(x.lemma, k.word) AS lemma, k.word
  FROM kept k JOIN catalog c USING (work_id) LEFT JOIN lex x ON x.word = k.word AND x.lang = c.lang)
SELECT lang, lemma, count(*) AS n, count(DISTINCT word) AS forms FROM m GROUP BY lang, lemma
"""

UNKNOWN_WORDS_SQL = S.BASE_TOKENS + r"""
, m AS (SELECT c.lang, t.word, t.work_id FROM tok t JOIN catalog c USING (work_id)
  WHERE regexp_matches(t.word, '\p{L}'))
SELECT lang, word, count(*) AS tokens, count(DISTINCT work_id) AS works FROM m
WHERE NOT EXISTS (SELECT 1 FROM lexemes x WHERE x.word = m.word AND x.lang = m.lang)
GROUP BY lang, word
"""

DISTINCTIVE_WORDS_SQL = S.BASE_KEPT + """
, c AS (SELECT work_id, word, count(*) AS n FROM kept GROUP BY 1, 2),
x AS (SELECT work_id, word, n,
    n / sum(n) OVER (PARTITION BY work_id) * ln((SELECT count(DISTINCT work_id) FROM c) / count(*) OVER (PARTITION BY word)) AS tf_idf
  FROM c)
SELECT * FROM (SELECT *, (rank() OVER (PARTITION BY work_id ORDER BY round(tf_idf, 12) DESC))::INT AS rank FROM x) WHERE rank <= 10
"""

PHRASE_CANDIDATES_SQL = S.BASE_TOKENS + """
, p AS (SELECT a.word AS first, b.word AS second, count(*)::DOUBLE AS n
  FROM tok a JOIN tok b ON a.line_id = b.line_id AND b.pos = a.pos + 1 GROUP BY 1, 2),
m AS (SELECT *, sum(n) OVER (PARTITION BY first) AS a, sum(n) OVER (PARTITION BY second) AS b, sum(n) OVER () AS t FROM p),
l AS (SELECT first, second, n::BIGINT AS n, a * b / t AS expected, 2 * (n * ln(n * t / (a * b))
    + CASE WHEN a > n THEN (a - n) * ln((a - n) * t / (a * (t - b))) ELSE 0 END
    + CASE WHEN b > n THEN (b - n) * ln((b - n) * t / ((t - a) * b)) ELSE 0 END
    + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) * t / ((t - a) * (t - b))) ELSE 0 END) AS llr
  FROM m WHERE n >= 5)
SELECT * FROM l WHERE n > expected AND llr >= 10.83
"""

WORD_TRENDS_SQL = S.BASE_KEPT + """
, y AS (SELECT DISTINCT work_id, (floor(release_year / 10) * 10)::INT AS decade FROM works WHERE release_year IS NOT NULL),
c AS (SELECT word, decade, count(*) AS n FROM kept JOIN y USING (work_id) GROUP BY 1, 2),
d AS (SELECT decade, sum(n) AS tokens FROM c GROUP BY 1),
every AS (SELECT w.word, d.decade, coalesce(c.n, 0) * 1e6 / d.tokens AS share, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT word FROM c) w CROSS JOIN d LEFT JOIN c ON c.word = w.word AND c.decade = d.decade)
SELECT word, sum(n)::BIGINT AS n, min(decade) FILTER (WHERE n > 0) AS first_decade, max(decade) FILTER (WHERE n > 0) AS last_decade,
  CASE WHEN count(*) > 1 THEN round(regr_slope(share, decade / 10), 6) END AS slope
FROM every GROUP BY word
"""
