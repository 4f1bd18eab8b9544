"""Shared steps of the corpus jobs: clean lines, ordered lines, tokens.

Every job starts from the same chain, declared lazily so Catalyst prunes
columns and pushes filters into the Parquet scans:

    book_lines -> latest copy per line -> catalogued works only
      -> linenumber, chapter -> word tokens -> stop words removed
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import ensure_checkpoint_dir, job_dir
from quire.functions.text import CHAPTER_STRICT
from quire.operators.lines import annotate_lines, clean_lines, number_lines
from quire.operators.tokens import tokenize_words
from quire.operators.wordlists import remove_stop_words, sized_broadcast, stop_words
from quire.sources.tables import Tables

TOKEN_COLUMNS = ["work_id", "line_id", "linenumber", "chapter", "pos", "word"]
TOKEN_BUCKETS = 64
WORD_COLUMNS = ["work_id", "line_id", "pos", "word"]


def open_tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def lines_of(t: Tables, work_ids: Sequence[int] | None = None) -> DataFrame:
    """Clean lines: the latest copy of each line of a catalogued work.

    With ``work_ids``, only lines of these works. Lines without any copy in
    them are left out before the latest copies are taken, so only these works
    are shuffled.
    """
    copies = t.book_lines()
    if work_ids is None:
        return clean_lines(copies, t.works_raw())
    wanted = F.col("work_id").isin(list(work_ids))
    ids = copies.filter(wanted).select(F.col("line_id").alias("_id")).distinct()
    near = copies.join(sized_broadcast(ids), F.col("line_id").eqNullSafe(F.col("_id")), "left_semi")
    return clean_lines(near, t.works_raw()).filter(wanted)


def ordered_input(t: Tables, work_ids: Sequence[int] | None = None) -> DataFrame:
    """Clean lines for the line-ordering steps, checkpointed.

    Ordering reads its input twice (per-block totals, then the lines joined
    to their block offsets). Without the checkpoint each read would redo the
    latest-copy aggregate, a full shuffle of the corpus; with it the shuffle
    runs once and both reads scan the checkpoint. A job about some works
    names them, so only their lines are written.
    """
    return materialize(lines_of(t, work_ids).select("line_id", "work_id", "text"))


def numbered_lines(t: Tables, work_ids: Sequence[int] | None = None) -> DataFrame:
    return number_lines(ordered_input(t, work_ids))


def segmented_lines(t: Tables, heading_pattern: str = CHAPTER_STRICT) -> DataFrame:
    return annotate_lines(ordered_input(t), heading_pattern)


def tokens_of(t: Tables, heading_pattern: str = CHAPTER_STRICT) -> DataFrame:
    """Word tokens of the clean lines, with linenumber and chapter."""
    return tokenize_words(
        segmented_lines(t, heading_pattern), keep=["work_id", "line_id", "linenumber", "chapter"]
    ).select(*TOKEN_COLUMNS)


def kept_tokens(t: Tables, heading_pattern: str = CHAPTER_STRICT) -> DataFrame:
    """Word tokens with stop words removed."""
    return remove_stop_words(tokens_of(t, heading_pattern), stop_words(t.stop_lists()))


def line_words(t: Tables, work_ids: Sequence[int] | None = None) -> DataFrame:
    """Word tokens of the clean lines without line numbers or chapters.

    Counting jobs need only (work_id, line_id, pos, word). Skipping the line
    ordering saves a second pass over the lines (block totals, their prefix
    sums and the join back), so the tokens come straight out of the scan's
    stage after the latest-copy aggregate.
    """
    return tokenize_words(
        lines_of(t, work_ids).select("line_id", "work_id", "text"), keep=["work_id", "line_id"]
    ).select(*WORD_COLUMNS)


def kept_words(t: Tables) -> DataFrame:
    """``line_words`` with stop words removed."""
    return remove_stop_words(line_words(t), stop_words(t.stop_lists())).select(*WORD_COLUMNS)


def write_table(df: DataFrame, spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Write a job's table to the shared output folder and read it back.

    The write replaces the whole table in one job commit, so a rerun on the
    same input leaves the same table, and a lost executor only reruns its
    tasks. Reading back cuts the lineage for later steps.
    """
    path = f"{job_dir(spark, tables_dir)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{job_dir(spark, tables_dir)}/{name}"


def token_bucket() -> Column:
    return F.pmod(F.col("work_id"), F.lit(TOKEN_BUCKETS))


def write_token_table(tokens: DataFrame, path: str) -> None:
    """Write tokens partitioned by work bucket, so a refresh rewrites only some buckets."""
    tokens.withColumn("bucket", token_bucket()).write.mode("overwrite").partitionBy("bucket").parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint an intermediate that a job reads several times.

    The rows go to the shared checkpoint folder (reliable storage, not an
    executor's local disk), so later stages read them back instead of
    recomputing the chain, and a lost executor does not force a recompute.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
