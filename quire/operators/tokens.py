"""Tokenisers: table-generating operators from text to one row per piece.

Each is a ``posexplode`` over a built-in regex array function, so tokens are
generated inside the scan's stage with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import (
    CHARACTER_PATTERN,
    CLAUSE_PATTERN,
    SENTENCE_PATTERN,
    strip_ws,
    words_of,
)


def tokenize_words(lines: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per word of each line, with ``pos`` from 1 and the ``word``.

    Words are the matches of the word pattern in the lower-cased text. Null,
    empty and blank texts give no rows. ``keep`` names the columns carried
    over (all but ``text`` by default).
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != text]
    return lines.select(*keep, F.posexplode(words_of(F.col(text))).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def tokenize_characters(lines: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per letter or digit of the lower-cased text, as ``character``."""
    keep = keep if keep is not None else [c for c in lines.columns if c != text]
    chars = F.regexp_extract_all(F.lower(F.col(text)), F.lit(CHARACTER_PATTERN), 0)
    return lines.select(*keep, F.explode(chars).alias("character"))


def ngrams_of(words: Column, n: int) -> Column:
    """The n-grams of a word array, joined by single spaces.

    Arrays shorter than n give an empty array (``sequence`` would otherwise
    count down).
    """
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda s: F.array_join(F.slice(words, s, n), " "))


def tokenize_ngrams(lines: DataFrame, n: int = 2, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per run of n consecutive words within a line, as ``ngram``.

    The word array is computed once per line in its own projection; the
    n-gram lambda then slices that column instead of re-running the word
    regex for every n-gram.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != text]
    words = lines.select(*keep, words_of(F.col(text)).alias("_words"))
    return words.select(*keep, F.explode(ngrams_of(F.col("_words"), n)).alias("ngram"))


def split_pieces(text: Column, pattern: str) -> Column:
    """Split around a pattern, trim the pieces and drop empty ones."""
    pieces = F.transform(F.split(text, pattern), lambda p: strip_ws(p))
    return F.filter(pieces, lambda p: F.length(p) > 0)


def tokenize_sentences(paragraphs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per sentence, numbered from 1 as ``sentence``.

    Sentences are the matches of ``[^.!?]+[.!?]*``, trimmed, empty ones
    dropped. Abbreviations and decimal points also end a sentence.
    """
    keep = keep if keep is not None else [c for c in paragraphs.columns if c != text]
    found = F.regexp_extract_all(F.col(text), F.lit(SENTENCE_PATTERN), 0)
    trimmed = F.filter(F.transform(found, lambda s: strip_ws(s)), lambda s: F.length(s) > 0)
    return paragraphs.select(*keep, F.posexplode(trimmed).alias("sentence", "text")).withColumn(
        "sentence", (F.col("sentence") + 1).cast("int")
    )


def tokenize_regex(lines: DataFrame, pattern: str = CLAUSE_PATTERN, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Split each non-null text around a pattern: one row per kept ``piece``."""
    keep = keep if keep is not None else [c for c in lines.columns if c != text]
    return lines.select(
        *keep, F.posexplode(split_pieces(F.col(text), pattern)).alias("piece", "text")
    ).withColumn("piece", (F.col("piece") + 1).cast("int"))


def tokenize_lines(texts: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per non-empty line of each text; ``line`` is its position in the text from 1."""
    keep = keep if keep is not None else [c for c in texts.columns if c != text]
    pieces = F.split(F.col(text), r"\r?\n")
    numbered = texts.select(*keep, F.posexplode(pieces).alias("line", "text"))
    return numbered.filter(F.length(strip_ws(F.col("text"))) > 0).withColumn(
        "line", (F.col("line") + 1).cast("int")
    )


def tokenize_paragraphs(texts: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per block of each text between blank lines, trimmed, as ``paragraph``."""
    keep = keep if keep is not None else [c for c in texts.columns if c != text]
    return texts.select(
        *keep, F.posexplode(split_pieces(F.col(text), r"\r?\n\s*\r?\n")).alias("paragraph", "text")
    ).withColumn("paragraph", (F.col("paragraph") + 1).cast("int"))
