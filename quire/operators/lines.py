"""Clean and order delivered book lines.

Row order is data here: a line's number and chapter depend on every earlier
line of its work. A window partitioned by work would put a whole work in one
task, and one work may hold a third of the corpus. So ordering is done in
two levels:

1. Lines are grouped into blocks of consecutive ``line_id`` values
   (``line_id >> block_bits``). A block holds at most ``2**block_bits`` lines,
   because line ids are unique, so each window task is bounded.
2. Per-block totals (line count, heading count, paragraph starts) are
   prefix-summed over the blocks of each work, a table thousands of times
   smaller than the lines, and joined back as offsets.

The result equals a per-work window in line_id order and does not depend on
how the input is ordered or split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.config import stored
from quire.functions.text import CHAPTER_STRICT, is_blank, matches
from quire.operators.wordlists import sized_broadcast

BLOCK_BITS = 16

# Ids of lines with several copies that are broadcast at most (8 bytes each).
RESENT_SENT = 4_000_000

# Chapters are looked up in blocks of this many line ids, so a block has few headings.
CHAPTER_BLOCK_BITS = 12


def latest_copies(book_lines: DataFrame) -> DataFrame:
    """One row per line_id: the copy with the greatest loaded_at.

    Copies sharing line_id and loaded_at are identical, so the maximum of the
    struct (loaded_at first) is a well-defined pick. Most lines are delivered
    once: only the ids are grouped over the whole table, and lines of which there is one
    copy stay where they are. If too many lines have more copies for a
    broadcast of their ids, all lines are grouped.
    """
    columns = ["line_id", "work_id", "text", "loaded_at"]
    again = stored(book_lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1 OR line_id IS NULL").select("line_id"))
    if again.count() > RESENT_SENT:
        return _grouped_copies(book_lines).select(*columns)
    again = F.broadcast(again.filter("line_id IS NOT NULL").withColumn("_again", F.lit(True)))
    marked = book_lines.select(*columns).join(again, "line_id", "left")
    several = F.coalesce("_again", F.col("line_id").isNull())
    once = marked.filter(~several).select(*columns)
    return once.unionByName(_grouped_copies(marked.filter(several)).select(*columns))


def _grouped_copies(book_lines: DataFrame) -> DataFrame:
    """``max`` is a partial aggregate, so repeats collapse before the shuffle."""
    latest = book_lines.groupBy("line_id").agg(F.max(F.struct("loaded_at", "work_id", "text")).alias("c"))
    return latest.select("line_id", "c.work_id", "c.text", "c.loaded_at")


def split_catalogued(lines: DataFrame, works: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of catalogued works, and the rest (the quarantine)."""
    ids = works.select("work_id").distinct()
    return (
        lines.join(ids, "work_id", "left_semi"),
        lines.join(ids, "work_id", "left_anti"),
    )


def clean_lines(book_lines: DataFrame, works: DataFrame) -> DataFrame:
    """Latest copy of every line of a catalogued work, text as delivered."""
    kept, _ = split_catalogued(latest_copies(book_lines), works)
    return kept.select("line_id", "work_id", "text", "loaded_at")


def _block_offsets(blocks: DataFrame, sums: list[str]) -> DataFrame:
    """Exclusive prefix sums of per-block totals within each work."""
    w = Window.partitionBy("work_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        "work_id",
        "_block",
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_before") for c in sums],
    )


def annotate_lines(
    lines: DataFrame,
    heading_pattern: str = CHAPTER_STRICT,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``linenumber`` (from 1 in line_id order) and ``chapter`` per work.

    ``chapter`` counts the heading lines of the work at or before the line,
    so a heading opens its own chapter and front matter is chapter 0. A line
    is a heading when its raw text matches ``heading_pattern`` ignoring case;
    null text is never a heading.
    """
    flagged = lines.withColumn("_block", F.shiftright("line_id", block_bits)).withColumn(
        "_head", matches(F.col("text"), heading_pattern).cast("long")
    )
    blocks = flagged.groupBy("work_id", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_head").alias("_h")
    )
    offsets = _block_offsets(blocks, ["_n", "_h"])
    inner = Window.partitionBy("work_id", "_block").orderBy("line_id")
    running = inner.rowsBetween(Window.unboundedPreceding, 0)
    out = (
        flagged.join(offsets, ["work_id", "_block"])
        .withColumn("linenumber", F.col("_n_before") + F.row_number().over(inner))
        .withColumn("chapter", F.col("_h_before") + F.sum("_head").over(running))
    )
    return out.drop("_block", "_head", "_n_before", "_h_before")


def add_chapters(lines: DataFrame, heading_pattern: str = CHAPTER_STRICT, block_bits: int = CHAPTER_BLOCK_BITS) -> DataFrame:
    """Add ``chapter`` as ``annotate_lines`` does, without moving or sorting the lines.

    Headings are few. Each block of line ids has the number of headings
    before it and the ids of its own, and a line counts those up to its own id.
    """
    flagged = lines.withColumn("_block", F.shiftright("line_id", block_bits))
    head = matches(F.col("text"), heading_pattern)
    blocks = flagged.groupBy("work_id", "_block").agg(F.count_if(head).alias("_h"))
    heads = flagged.filter(head).groupBy("work_id", "_block").agg(F.collect_list("line_id").alias("_heads"))
    table = stored(_block_offsets(blocks, ["_h"]).join(heads, ["work_id", "_block"], "left"))
    within = F.when(F.col("_heads").isNull(), F.lit(0)).otherwise(F.size(F.filter("_heads", lambda h: h <= F.col("line_id"))))
    return (
        flagged.join(sized_broadcast(table), ["work_id", "_block"])
        .withColumn("chapter", F.col("_h_before") + within)
        .drop("_block", "_heads", "_h_before")
    )


def number_lines(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``linenumber`` only."""
    flagged = lines.withColumn("_block", F.shiftright("line_id", block_bits))
    blocks = flagged.groupBy("work_id", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _block_offsets(blocks, ["_n"])
    inner = Window.partitionBy("work_id", "_block").orderBy("line_id")
    return (
        flagged.join(offsets, ["work_id", "_block"])
        .withColumn("linenumber", F.col("_n_before") + F.row_number().over(inner))
        .drop("_block", "_n_before")
    )


def total_before(lines: DataFrame, value: Column, name: str, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add as ``name`` the sum of a whole number over all earlier lines of the work."""
    flagged = lines.withColumn("_block", F.shiftright("line_id", block_bits)).withColumn("_value", value.cast("long"))
    offsets = _block_offsets(flagged.groupBy("work_id", "_block").agg(F.sum("_value").alias("_n")), ["_n"])
    earlier = Window.partitionBy("work_id", "_block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        flagged.join(offsets, ["work_id", "_block"])
        .withColumn(name, F.col("_n_before") + F.coalesce(F.sum("_value").over(earlier), F.lit(0)))
        .drop("_block", "_value", "_n_before")
    )


def last_before(lines: DataFrame, state: Column, name: str, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add as ``name`` the last state that isn't null among all earlier lines of the work."""
    flagged = lines.withColumn("_block", F.shiftright("line_id", block_bits)).withColumn("_state", state)
    latest = F.max(F.when(F.col("_state").isNotNull(), F.struct("line_id", "_state")))
    blocks = flagged.groupBy("work_id", "_block").agg(latest.alias("_latest"))
    before = Window.partitionBy("work_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("work_id", "_block", F.last("_latest", ignorenulls=True).over(before).alias("_carried"))
    earlier = Window.partitionBy("work_id", "_block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        flagged.join(carried, ["work_id", "_block"])
        .withColumn(name, F.coalesce(F.last("_state", ignorenulls=True).over(earlier), F.col("_carried._state")))
        .drop("_block", "_state", "_carried")
    )


def paragraph_lines(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """The non-blank lines of numbered lines, each with its ``paragraph`` and whether it ``opens`` it.

    A paragraph is a maximal run of consecutive non-blank lines of a work in
    linenumber order, numbered from 1 per work. A line opens a paragraph when
    it is non-blank and the line before it is blank or absent. Whether the
    previous block ended blank is carried across block edges by a lag over
    the per-block table.
    """
    flagged = (
        lines.withColumn("_block", F.shiftright("line_id", block_bits))
        .withColumn("_blank", is_blank(F.col("text")))
    )
    inner = Window.partitionBy("work_id", "_block").orderBy("line_id")
    flagged = flagged.withColumn("_prev_blank", F.lag("_blank").over(inner))
    blocks = flagged.groupBy("work_id", "_block").agg(
        F.sum(
            (F.col("_prev_blank").isNotNull() & F.col("_prev_blank") & ~F.col("_blank")).cast("long")
        ).alias("_inner_starts"),
        F.min_by("_blank", "line_id").alias("_first_blank"),
        F.max_by("_blank", "line_id").alias("_last_blank"),
    )
    wb = Window.partitionBy("work_id").orderBy("_block")
    blocks = blocks.withColumn(
        "_edge_blank", F.coalesce(F.lag("_last_blank").over(wb), F.lit(True))
    ).withColumn(
        "_starts",
        F.col("_inner_starts") + (F.col("_edge_blank") & ~F.col("_first_blank")).cast("long"),
    )
    offsets = blocks.select(
        "work_id",
        "_block",
        "_edge_blank",
        F.coalesce(
            F.sum("_starts").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_p_before"),
    )
    running = inner.rowsBetween(Window.unboundedPreceding, 0)
    starts = F.when(
        F.col("_prev_blank").isNull(), F.col("_edge_blank") & ~F.col("_blank")
    ).otherwise(F.col("_prev_blank") & ~F.col("_blank"))
    out = (
        flagged.join(offsets, ["work_id", "_block"])
        .withColumn("_start", starts.cast("long"))
        .withColumn("paragraph", F.col("_p_before") + F.sum("_start").over(running))
        .filter(~F.col("_blank"))
    )
    return out.withColumn("opens", F.col("_start") == 1).drop("_block", "_blank", "_prev_blank", "_edge_blank", "_p_before", "_start")
