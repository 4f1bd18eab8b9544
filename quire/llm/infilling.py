"""Fill-in-the-middle training texts: a text cut in three, with its middle moved to the end.

A model that reads prefix and suffix first learns to write what belongs
between them. Where a text is cut is drawn from a hash of its id, so each run
gives the same result. The cut itself is one regular expression for each row,
with counted groups for prefix and middle, whose match puts the parts in
their new order. All of it runs inside Spark's own expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Signs that open the prefix, the suffix and the middle. A text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# With this flag a point stands for any one character (code point), line ends included.
ANY = "(?s)"
BLOCK = 1000

# The order of the parts in each form, as the groups of a match in reading order.
ORDERS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def units(text: Column) -> Column:
    """The number of characters of a text.

    Counting matches makes a string of each, so whole blocks are counted
    first and single characters only in what is left: a long text costs its
    own length again, not many times it.
    """
    blocks = F.regexp_count(text, F.lit(f"{ANY}.{{{BLOCK}}}")).cast("long")
    rest = F.regexp_replace(text, f"{ANY}\\A(?:.{{{BLOCK}}})++", "")
    return blocks * BLOCK + F.regexp_count(rest, F.lit(f"{ANY}."))


def draws(key: str, seed: int) -> list[Column]:
    """Four whole numbers below 2 ** 32, drawn from the hash of seed and key. A null key draws like an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def infilled(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Every text in its training form: (doc_id, n, form, prefix_chars, middle_chars, output).

    ``n`` counts characters. Of the texts, ``plain_percent`` stay plain, and so do
    empty ones and those that hold one of the signs; of the others,
    ``spm_percent`` have their suffix first. A null text is an empty one.
    Repeated rows come out alike, once each.
    """
    one, two, three, four = draws("doc_id", seed)
    text = F.coalesce(F.col("text"), F.lit(""))
    signs = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    counted = documents.select("doc_id", text.alias("text")).select(
        "doc_id", "text", units(F.col("text")).alias("n"), one.alias("one"), two.alias("two"),
        F.when((F.col("text") == "") | signs | (three % 100 >= 100 - plain_percent), "plain")
        .when(four % 100 < spm_percent, "spm").otherwise("psm").alias("form"),
    )
    cuts = [F.col(c) % (F.col("n") + 1) for c in ("one", "two")]
    cut = F.col("form") != "plain"
    placed = counted.select(
        "doc_id", "text", "n", "form",
        F.when(cut, F.least(*cuts)).alias("prefix_chars"),
        F.when(cut, F.greatest(*cuts) - F.least(*cuts)).alias("middle_chars"),
    )
    pattern = F.format_string(ANY + r"\A(.{%d}+)(.{%d}+)(.*+)\z", "prefix_chars", "middle_chars")
    order = F.when(F.col("form") == "spm", ORDERS["spm"]).otherwise(ORDERS["psm"])
    output = F.when(cut, F.regexp_replace("text", pattern, order)).otherwise(F.col("text"))
    return placed.select("doc_id", "n", "form", "prefix_chars", "middle_chars", output.alias("output"))


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that a training form was made of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    p, s, m = map(re.escape, (PREFIX, SUFFIX, MIDDLE))
    return (
        F.when(form == "psm", F.regexp_replace(output, f"{ANY}\\A{p}(.*?){s}(.*?){m}(.*+)\\z", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, f"{ANY}\\A{s}(.*?){p}(.*?){m}(.*+)\\z", "$2$3$1"))
        .otherwise(output)
    )
