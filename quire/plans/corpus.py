"""Corpus jobs: ingest, catalog, line order, chapters, tokens and stop words.

Each public function takes ``(spark, tables_dir)`` plus optional parameters
and returns a DataFrame. Jobs that keep a table write it to the shared output
folder (see ``quire.config``) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import CHAPTER_STRICT, strip_ws
from quire.operators.lines import latest_copies
from quire.operators.wordlists import extend_stop_words as _extend_stop_words
from quire.operators.wordlists import stop_word_list as _stop_word_list
from quire.plans import sql_fragments as S
from quire.plans.common import (
    TOKEN_COLUMNS,
    kept_tokens,
    lines_of,
    numbered_lines,
    open_tables,
    segmented_lines,
    table_path,
    tokens_of,
    write_table,
    write_token_table,
)
from quire.sources.tables import BOOK_LINES_SCHEMA

LINE_COLUMNS = ["line_id", "work_id", "text", "loaded_at"]


def load_book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest delivered lines into the clean line table.

    Keeps the latest copy of each line_id (by loaded_at) and writes one
    table partitioned by ``status``: ``clean`` for lines of catalogued works,
    ``quarantine`` for the rest. The latest-copy aggregate (a shuffle of all
    delivered rows) therefore runs once for both. Text is kept exactly as
    delivered. The write replaces the table, so a rerun leaves the same
    table; the clean partition is returned.
    """
    t = open_tables(spark, tables_dir)
    ids = t.works_raw().select("work_id").distinct().withColumn("_in", F.lit(True))
    flagged = latest_copies(t.book_lines()).join(ids, "work_id", "left").select(
        *LINE_COLUMNS,
        F.when(F.col("_in"), F.lit("clean")).otherwise(F.lit("quarantine")).alias("status"),
    )
    path = table_path(spark, tables_dir, "ingested_lines")
    flagged.write.mode("overwrite").partitionBy("status").parquet(path)
    stored = spark.read.schema(f"{BOOK_LINES_SCHEMA}, status string").parquet(path)
    return stored.filter(F.col("status") == "clean").select(*LINE_COLUMNS)


def catalog_lines(
    spark: SparkSession, tables_dir: str, langs: Iterable[str] = ("en", "fr", "de", "es")
) -> DataFrame:
    """Clean lines of the works in the chosen languages, with title and lang."""
    t = open_tables(spark, tables_dir)
    works = t.works().filter(F.col("lang").isin(list(langs))).select("work_id", "title", "lang")
    return lines_of(t).join(works, "work_id").select("line_id", "work_id", "text", "title", "lang")


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean line with its position from 1 in its work (line_id order)."""
    return numbered_lines(open_tables(spark, tables_dir)).select("line_id", "work_id", "linenumber")


def segment_chapters(
    spark: SparkSession, tables_dir: str, heading_pattern: str = CHAPTER_STRICT
) -> DataFrame:
    """Each clean line with its line number and chapter number."""
    return segmented_lines(open_tables(spark, tables_dir), heading_pattern).select(
        "line_id", "work_id", "linenumber", "chapter", "text"
    )


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the one-word-per-row token table."""
    path = table_path(spark, tables_dir, "tokens")
    write_token_table(tokens_of(open_tables(spark, tables_dir)), path)
    return spark.read.parquet(path).select(*TOKEN_COLUMNS)


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the token table without stop words."""
    kept = kept_tokens(open_tables(spark, tables_dir))
    return write_table(kept, spark, tables_dir, "kept_tokens").select(*TOKEN_COLUMNS)


def stop_word_list(spark: SparkSession, tables_dir: str, lists: Iterable[str] | None = None) -> DataFrame:
    """Clean stop words per language, each with the lists that hold it."""
    return _stop_word_list(open_tables(spark, tables_dir).stop_lists(), lists).select(
        "lang", "word", "lists"
    )


def extend_stop_words(spark: SparkSession, tables_dir: str, words: Iterable[str] = ("miss",)) -> DataFrame:
    """The stop-list table plus custom words in a ``custom`` list."""
    return _extend_stop_words(open_tables(spark, tables_dir).stop_lists(), words)


def work_opening_lines(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """The first n lines of every work, text as delivered.

    Line numbers follow line_id order, so these are the n smallest line_ids
    of each work: a per-work ``row_number() <= n``, which Spark plans with a
    partial group limit before the shuffle (n rows per work per task), not a
    numbering of the whole corpus.
    """
    lines = lines_of(open_tables(spark, tables_dir)).select("line_id", "work_id", "text")
    first = Window.partitionBy("work_id").orderBy("line_id")
    return (
        lines.withColumn("linenumber", F.row_number().over(first).cast("long"))
        .filter(F.col("linenumber") <= n)
        .select("work_id", "linenumber", "text")
    )


def work_closing_lines(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """The last n lines of every work, in linenumber order.

    The n largest line_ids per work (a group-limited window) get their line
    numbers from the work's line count, a partial aggregate.
    """
    lines = lines_of(open_tables(spark, tables_dir)).select("line_id", "work_id", "text")
    sizes = lines.groupBy("work_id").agg(F.count(F.lit(1)).alias("_m"))
    last = Window.partitionBy("work_id").orderBy(F.desc("line_id"))
    tail = lines.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") <= n)
    return (
        tail.join(sizes, "work_id")
        .select("work_id", (F.col("_m") - F.col("_r") + 1).cast("long").alias("linenumber"), "text")
        .orderBy("work_id", "linenumber")
    )


def line_range(spark: SparkSession, tables_dir: str, work_id: int = 77, a: int = 1, b: int = 500) -> DataFrame:
    """Lines a to b (inclusive) of one work, for reading a passage."""
    if not 1 <= a <= b:
        raise ValueError("need 1 <= a <= b")
    t = open_tables(spark, tables_dir)
    lines = numbered_lines(t, [work_id])
    return (
        lines.filter(F.col("linenumber").between(a, b))
        .select("linenumber", "line_id", "text")
        .orderBy("linenumber")
    )


def chapter_index(spark: SparkSession, tables_dir: str, heading_pattern: str = CHAPTER_STRICT) -> DataFrame:
    """Table of contents: chapters with heading, first line and line count."""
    seg = segmented_lines(open_tables(spark, tables_dir), heading_pattern)
    agg = seg.groupBy("work_id", "chapter").agg(
        F.min(F.struct("linenumber", "text")).alias("_first"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select(
        "work_id",
        "chapter",
        F.col("_first.linenumber").alias("first_line"),
        "lines",
        F.when(F.col("chapter") == 0, F.lit(None).cast("string"))
        .otherwise(strip_ws(F.col("_first.text")))
        .alias("heading"),
    )


# ---- statements of the results, for DuckDB ----

LOAD_BOOK_LINES_SQL = S.with_ctes(S.CLEAN) + "SELECT line_id, work_id, text, loaded_at FROM clean"

CATALOG_LINES_SQL = (
    S.with_ctes(S.CATALOG, S.CLEAN)
    + "SELECT c.line_id, c.work_id, c.text, k.title, k.lang FROM clean c JOIN catalog k USING (work_id) "
    "WHERE k.lang IN ('en', 'fr', 'de', 'es')"
)

NUMBER_LINES_SQL = (
    S.with_ctes(S.CLEAN, S.segments()) + "SELECT line_id, work_id, linenumber FROM seg"
)

SEGMENT_CHAPTERS_SQL = (
    S.with_ctes(S.CLEAN, S.segments()) + "SELECT line_id, work_id, linenumber, chapter, text FROM seg"
)

TOKENIZE_WORDS_SQL = (
    S.with_ctes(S.CLEAN, S.segments(), S.tokens())
    + "SELECT work_id, line_id, linenumber, chapter, pos::INT AS pos, word FROM tok"
)

REMOVE_STOP_WORDS_SQL = (
    S.with_ctes(S.CLEAN, S.STOPS, S.segments(), S.tokens(), S.KEPT)
    + "SELECT work_id, line_id, linenumber, chapter, pos::INT AS pos, word FROM kept"
)

STOP_WORD_LIST_SQL = r"""
SELECT lang, lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word,
  list_sort(list_distinct(list(lexicon))) AS lists
FROM stop_lists GROUP BY 1, 2
"""

EXTEND_STOP_WORDS_SQL = """
SELECT word, lexicon, lang FROM stop_lists
UNION ALL SELECT 'miss' AS word, 'custom' AS lexicon, NULL::VARCHAR AS lang
"""

WORK_OPENING_LINES_SQL = (
    S.with_ctes(S.CLEAN, S.segments()) + "SELECT work_id, linenumber, text FROM seg WHERE linenumber <= 6"
)

WORK_CLOSING_LINES_SQL = (
    S.with_ctes(S.CLEAN, S.segments())
    + "SELECT work_id, linenumber, text FROM ("
    "SELECT *, max(linenumber) OVER (PARTITION BY work_id) AS m FROM seg) WHERE linenumber > m - 6"
)

LINE_RANGE_SQL = (
    S.with_ctes(S.CLEAN, S.segments())
    + "SELECT linenumber, line_id, text FROM seg WHERE work_id = 77 AND linenumber BETWEEN 1 AND 500"
)

CHAPTER_INDEX_SQL = S.with_ctes(S.CLEAN, S.segments()) + r"""
SELECT work_id, chapter, min(linenumber) AS first_line, count(*) AS lines,
  CASE WHEN chapter = 0 THEN NULL
       ELSE regexp_replace(arg_min_null(text, linenumber), '^\s+|\s+$', '', 'g') END AS heading
FROM seg GROUP BY work_id, chapter
"""
