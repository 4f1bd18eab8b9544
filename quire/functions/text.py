"""Column expressions for text: the word pattern, normalisation and tests.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the JVM and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: letters, combining marks, digits and underscores, with inner
# apostrophes (straight or curly) kept. Punctuation and hyphens split words.
# Naming a-z apart and never giving back a match (++) change no word, but save a third of the time.
WORD_PATTERN = r"[a-z\p{L}\p{M}\p{N}_]++(?:['’][a-z\p{L}\p{M}\p{N}_]++)*+"

# The first run of letters of a word: its letter-only form.
LETTER_RUN = r"\p{L}+"

# One counted character: a letter or a digit.
CHARACTER_PATTERN = r"[\p{L}\p{N}]"

# Chapter headings. The strict form needs a digit or roman numeral after the
# word; the loose form only the word and one space. Both ignore case.
CHAPTER_STRICT = r"^chapter [\divxlc]"
CHAPTER_LOOSE = r"^chapter "

# A sentence: text up to and including a run of closing punctuation.
SENTENCE_PATTERN = r"[^.!?]+[.!?]*"

# Default clause separators.
CLAUSE_PATTERN = r"[,;:]"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns, newlines)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def clean_word(c: Column | str) -> Column:
    """A list word as it is matched: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def words_of(text: Column | str) -> Column:
    """The words of a text, left to right, lower-cased, as an array."""
    return F.regexp_extract_all(F.lower(col(text)), F.lit(WORD_PATTERN), 0)


def letter_form(word: Column | str) -> Column:
    """The first run of letters of a word, or null when it has none."""
    return F.regexp_substr(col(word), F.lit(LETTER_RUN))


def is_blank(text: Column | str) -> Column:
    """True for null, empty and white-space-only text."""
    t = col(text)
    return t.isNull() | ~t.rlike(r"\S")


def matches(text: Column | str, pattern: str, ignore_case: bool = True) -> Column:
    """Regex test of the raw text; null text never matches."""
    prefix = "(?i)" if ignore_case else ""
    return F.coalesce(col(text).rlike(prefix + pattern), F.lit(False))


def normalized_spacing(text: Column | str) -> Column:
    """Lower-cased, trimmed, each run of white space made one space."""
    return strip_ws(F.regexp_replace(F.lower(col(text)), r"\s+", " "))


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(col(text), F.lit(r"\S+"))


def detect_pattern(text: Column | str, pattern: str, ignore_case: bool = False) -> Column:
    """Regex test that keeps null: null text gives null, unlike ``matches``."""
    prefix = "(?i)" if ignore_case else ""
    return col(text).rlike(prefix + pattern)


def replace_first(text: Column | str, pattern: str, replacement: str) -> Column:
    """Replace only the first match of ``pattern`` with the literal ``replacement``.

    The match is located with ``regexp_instr`` and ``regexp_substr`` and
    overwritten with ``overlay``; text without a match is returned as is.
    """
    t = col(text)
    at = F.regexp_instr(t, F.lit(pattern))
    found = F.regexp_substr(t, F.lit(pattern))
    return F.when(at > 0, F.overlay(t, F.lit(replacement), at, F.coalesce(F.length(found), F.lit(0)))).otherwise(t)


def paste(*parts: Column | str, sep: str = "") -> Column:
    """Concatenate literal strings and columns (numbers cast to text).

    Strings are taken as literal text, not column names. The result is null
    when any column is null.
    """
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i and sep:
            cols.append(F.lit(sep))
        cols.append(F.lit(p) if isinstance(p, str) else p.cast("string"))
    return F.concat(*cols)
