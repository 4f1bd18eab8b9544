"""Words in the company of their neighbours: contexts that reach across lines, blocks and tasks.

Every word has a place in its work, counted from 0. Lines are cut at fixed
places into short runs of words, and a use asks only for the runs that its
context touches, so neighbours meet in an equality join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.config import stored
from quire.functions.text import words_of
from quire.operators.lines import BLOCK_BITS, total_before
from quire.operators.wordlists import sized_broadcast

RUN = 64


def _cells(start: Column, end: Column) -> Column:
    """The numbers of the runs that hold the places from ``start`` to ``end``."""
    return F.sequence(F.floor(start / RUN), F.floor(end / RUN))


def keyword_contexts(lines: DataFrame, words: Sequence[str], width: int = 5, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Each use of the words with up to ``width`` words of its work before and after it.

    ``lines`` have work_id, line_id, linenumber, chapter and text, and are read
    four times. Returns work_id, linenumber, pos, chapter, word, before, after.
    """
    wanted = sorted({w.lower() for w in words})
    said = lines.select("work_id", "line_id", F.greatest(F.size(words_of("text")), F.lit(0)).alias("size"))
    placed = stored(total_before(said, F.col("size"), "first", block_bits).filter("size > 0"))
    spoken = lines.select("work_id", "line_id", "linenumber", "chapter", F.posexplode(words_of("text")).alias("k", "word"))
    found = stored(spoken.filter(F.col("word").isin(wanted)))
    uses = stored(
        placed.join(sized_broadcast(found), ["work_id", "line_id"])
        .select("work_id", "linenumber", "chapter", "word", (F.col("k") + 1).alias("pos"), (F.col("first") + F.col("k")).alias("at"))
        .withColumn("cell", F.explode(_cells(F.greatest(F.col("at") - width, F.lit(0)), F.col("at") + width)))
    )
    # Places are numbers. Texts are read only of the lines that a context touches.
    first, size = F.col("first"), F.col("size")
    touched = placed.withColumn("cell", F.explode(_cells(first, first + size - 1)))
    touched = stored(touched.join(sized_broadcast(uses.select("work_id", "cell").distinct()), ["work_id", "cell"], "left_semi"))
    runs = lines.select("work_id", "line_id", "text").join(sized_broadcast(touched), ["work_id", "line_id"])
    start = F.greatest(first, F.col("cell") * RUN)
    end = F.least(first + size, (F.col("cell") + 1) * RUN)
    run = F.slice(words_of("text"), (start - first + 1).cast("int"), (end - start).cast("int"))
    runs = runs.select("work_id", "cell", start.alias("start"), run.alias("run"))

    def between(low: Column, high: Column) -> Column:
        """The words of a run that stand from place ``low`` up to ``high``."""
        a, b = F.greatest(low, F.col("start")), F.least(high, F.col("start") + F.size("run"))
        return F.slice("run", (F.when(b > a, a - F.col("start")).otherwise(0) + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))

    near = uses.join(runs, ["work_id", "cell"])
    part = F.struct("start", between(F.col("at") - width, F.col("at")).alias("before"), between(F.col("at") + 1, F.col("at") + width + 1).alias("after"))
    whole = near.groupBy("work_id", "linenumber", "pos", "chapter", "word").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    text = lambda side: F.array_join(F.flatten(f"parts.{side}"), " ").alias(side)
    return whole.select("work_id", "linenumber", F.col("pos").cast("int"), "chapter", "word", text("before"), text("after"))
