"""Rebuild longer text units (paragraphs, chapters) from ordered lines.

A unit's text is its lines, trimmed and joined by single spaces in reading
order. Only the unit's own lines meet in one group; lengths are computed
from per-line sums without building the string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import strip_ws, word_count


def join_lines(lines: DataFrame, keys: Sequence[str], order: str = "linenumber") -> DataFrame:
    """One row per unit with ``lines`` (count) and ``text`` (trimmed lines joined).

    Null lines and lines that are empty after trimming are skipped.
    """
    trimmed = lines.select(*keys, order, strip_ws(F.col("text")).alias("_t")).filter(
        F.col("_t").isNotNull() & (F.length("_t") > 0)
    )
    grouped = trimmed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_list(F.struct(F.col(order), F.col("_t")))).alias("_parts"),
    )
    return grouped.select(
        *keys, "lines", F.array_join(F.col("_parts._t"), " ").alias("text")
    )


def unit_lengths(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Words and characters of each unit's joined text, from per-line sums.

    Joining trimmed lines with single spaces neither merges nor splits runs
    of non-white-space, so words add up, and characters add up plus one
    space between consecutive lines.
    """
    trimmed = lines.select(*keys, strip_ws(F.col("text")).alias("_t")).filter(
        F.col("_t").isNotNull() & (F.length("_t") > 0)
    )
    return trimmed.groupBy(*keys).agg(
        F.sum(word_count(F.col("_t"))).cast("long").alias("words"),
        (F.sum(F.length("_t")) + F.count(F.lit(1)) - 1).cast("long").alias("chars"),
    )


def paragraph_texts(paragraph_lines: DataFrame) -> DataFrame:
    """One row per (work_id, paragraph) with first_line, lines and text."""
    trimmed = paragraph_lines.select(
        "work_id", "paragraph", "linenumber", strip_ws(F.col("text")).alias("_t")
    )
    grouped = trimmed.groupBy("work_id", "paragraph").agg(
        F.min("linenumber").alias("first_line"),
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_list(F.struct("linenumber", "_t"))).alias("_parts"),
    )
    return grouped.select(
        "work_id", "paragraph", "first_line", "lines", F.array_join(F.col("_parts._t"), " ").alias("text")
    )
