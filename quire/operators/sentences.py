"""Sentences read line by line, without building the text of any paragraph.

A sentence may run over many lines, and a work without blank lines is one
paragraph. What a line needs to know of those before it is little: how many
sentences have ended in the work so far, or the last word if its sentence goes
on. Both are carried from block to block (``operators.lines``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import SENTENCE_PATTERN, strip_ws, words_of
from quire.operators.lines import BLOCK_BITS, last_before, total_before
from quire.operators.wordlists import sized_broadcast

NEGATORS = ("no", "not", "never")
NEGATED_ENDING = "n['\u2019]t$"


def _parts() -> Column:
    """The parts of sentences on a line; only a paragraph's first line can start with lone closing marks."""
    text = strip_ws("text")
    joined = F.when(F.col("opens"), text).otherwise(F.concat(F.lit(" "), text))
    return F.regexp_extract_all(joined, F.lit(SENTENCE_PATTERN), 0)


def sentence_parts(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row for each sentence that a line of a paragraph has part in: (work_id, paragraph, sentence, part, line_id, text).

    ``lines`` come from ``paragraph_lines``, and are read twice. ``sentence``
    grows along the work by one from sentence to sentence; numbers within a
    paragraph are told from its smallest. ``part`` counts the parts of the line.
    """
    inside = F.when(F.col("opens"), F.regexp_replace(strip_ws("text"), "^[.!?]+", "")).otherwise(F.col("text"))
    numbered = total_before(lines, F.regexp_count(inside, F.lit("[.!?]+")), "ended", block_bits)
    return numbered.select("work_id", "paragraph", "line_id", "ended", F.posexplode(_parts()).alias("part", "text")).select(
        "work_id", "paragraph", (F.col("ended") + F.col("part")).alias("sentence"), "part", "line_id", "text"
    )


def words_in_context(lines: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Each word with the one before it in its sentence, or null: (work_id, line_id, word, previous).

    ``lines`` come from ``paragraph_lines``, and are read twice.
    """
    parts = lines.select("work_id", "line_id", "opens", F.transform(_parts(), words_of).alias("words"), F.col("text").rlike(r"[.!?]\s*$").alias("ends"))
    last = F.element_at(F.flatten(F.slice("words", F.greatest(F.size("words"), F.lit(1)), 1)), -1)
    # A line without words leaves the sentence as it was, unless it starts or ends one.
    wordless = (F.size(F.flatten("words")) == 0) & ~F.col("opens") & ~F.col("ends")
    last = F.when(F.size(F.flatten(F.slice("words", F.greatest(F.size("words"), F.lit(1)), 1))) > 0, last)
    state = F.when(~wordless, F.struct(F.when(~F.col("ends"), last).alias("word")))
    known = last_before(parts, state, "before", block_bits)
    carried = F.when(~F.col("opens"), F.col("before.word"))

    def pairs(words: Column, part: Column) -> Column:
        previous = lambda k: F.when(k > 0, F.get(words, k - 1)).when(part == 0, carried)
        return F.transform(words, lambda word, k: F.struct(word.alias("word"), previous(k).alias("previous")))

    return known.select("work_id", "line_id", F.inline(F.flatten(F.transform("words", pairs))))


def negation(words: DataFrame, pairs: DataFrame, negators: tuple[str, ...] = NEGATORS) -> DataFrame:
    """Polarity per work with and without regard to negation: (work_id, matches, negated, net, corrected).

    ``words`` come from ``words_in_context``. A match right behind a negator counts for the
    opposite label in ``corrected``.
    """
    denied = F.coalesce(F.col("previous").isin(*negators) | F.col("previous").rlike(NEGATED_ENDING), F.lit(False))
    sign = F.when(F.col("sentiment") == "positive", 1).otherwise(-1)
    pairs = pairs.filter(F.col("sentiment").isin("positive", "negative"))
    tagged = words.join(sized_broadcast(pairs), "word").select("work_id", denied.alias("denied"), sign.alias("sign"))
    return tagged.groupBy("work_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if("denied").alias("negated"),
        F.sum("sign").alias("net"),
        F.sum(F.when(F.col("denied"), -F.col("sign")).otherwise(F.col("sign"))).alias("corrected"),
    )
