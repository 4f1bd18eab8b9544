"""Data-quality reports over delivered lines.

Counts are built from aggregates: exact copies collapse in a partial
aggregate, lines are summarised once per line_id, and only the per-line
summary (one row per line) meets the tiny per-work table, which the planner
broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import is_blank, normalized_spacing


def line_quality_report(book_lines: DataFrame, works: DataFrame) -> DataFrame:
    """Per work_id: rows, distinct rows, lines, re-sends, null, blank, late, in_catalog.

    ``late_lines`` counts line_ids whose earliest load is more than one day
    after the work's earliest load.
    """
    # Rows equal in these two keys and loaded_at are copies, so texts need no comparing.
    text = F.col("text")
    latest = F.struct("loaded_at", text.isNull().alias("null"), (text.isNotNull() & is_blank(text)).alias("blank"))
    per_line = book_lines.groupBy("work_id", "line_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("loaded_at").alias("_distinct"),
        F.min("loaded_at").alias("_first"),
        F.max(latest).alias("_latest"),
    )
    work_first = book_lines.groupBy("work_id").agg(F.min("loaded_at").alias("_work_first"))
    flagged = per_line.join(work_first, "work_id").select(
        "work_id",
        "_rows",
        "_distinct",
        (F.col("_distinct") > 1).alias("_resent"),
        F.col("_latest.null").alias("_null"),
        F.col("_latest.blank").alias("_blank"),
        (F.col("_first") > F.col("_work_first") + F.expr("INTERVAL 1 DAY")).alias("_late"),
    )
    report = flagged.groupBy("work_id").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_distinct").alias("distinct_rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_resent").alias("resent_lines"),
        F.count_if("_null").alias("null_text"),
        F.count_if("_blank").alias("blank_text"),
        F.count_if("_late").alias("late_lines"),
    )
    ids = works.select("work_id").distinct().withColumn("in_catalog", F.lit(True))
    return report.join(ids, "work_id", "left").select(
        "work_id",
        F.col("rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        "lines",
        "resent_lines",
        "null_text",
        "blank_text",
        "late_lines",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def duplicate_line_texts(lines: DataFrame) -> DataFrame:
    """Normalised line texts found in at least two distinct lines."""
    normed = lines.select("line_id", "work_id", normalized_spacing(F.col("text")).alias("norm")).filter(
        F.col("norm").isNotNull() & (F.length("norm") > 0)
    )
    return (
        normed.groupBy("norm")
        .agg(F.count_distinct("line_id").alias("lines"), F.count_distinct("work_id").alias("works"))
        .filter(F.col("lines") >= 2)
    )
