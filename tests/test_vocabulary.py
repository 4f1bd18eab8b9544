"""Spelling suggestions against all pairs, and word statistics worked out by hand."""

from __future__ import annotations

import random

import pytest

from quire.operators import frequency as freq
from quire.operators.vocabulary import closest_words


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_suggestions_equal_all_pairs(spark, most):
    r = random.Random(most)
    word = lambda: "".join(r.choice("abé😀") for _ in range(r.randrange(1, 8)))
    known = {(r.choice(["en", "fr"]), word()) for _ in range(150)}
    unknown = {(r.choice(["en", "fr"]), word()) for _ in range(150)} - known | {("en", "ab" * 30), ("de", "a")}
    rows = lambda pairs: spark.createDataFrame(sorted(pairs) * 2, "lang string, word string").distinct()
    found = {(f.lang, f.word, f.suggestion, f.distance) for f in closest_words(rows(unknown), rows(known), most).collect()}
    want = set()
    for lang, w in unknown:
        near = [(distance(w, k), k) for other, k in known if other == lang]
        least = min(near, default=(99, ""))[0]
        want |= {(lang, w, k, d) for d, k in near if d == least <= most}
    assert found == want and want


def test_shares_of_missing_decades_count_as_zero(spark):
    # Shares of 10, 0 and 40 in a million, and the other words that fill the decades.
    rows = [("a", 1800, 10), ("b", 1800, 999_990), ("b", 1810, 5), ("a", 1830, 40), ("b", 1830, 999_960)]
    found = {r.word: r for r in freq.trends(spark.createDataFrame(rows, "word string, decade int, n long")).collect()}
    assert found["a"].slope == pytest.approx(11.428571) and (found["a"].first_decade, found["a"].last_decade, found["a"].n) == (1800, 1830, 50)
    only = freq.trends(spark.createDataFrame(rows[:2], "word string, decade int, n long")).collect()
    assert [r.slope for r in only] == [None, None]


def test_pairs_bound_by_more_than_chance(spark):
    # By hand: 2 * (10 ln 2 + 10 ln 2), as each word of the first pair comes only with the other.
    rows = [("new", "york", 10), ("old", "town", 10), ("x", "y", 1)]
    found = freq.associated_pairs(spark.createDataFrame(rows[:2], "first string, second string, n long"), 5, 0.0).collect()
    assert [r.llr for r in found] == pytest.approx([27.725887, 27.725887]) and [r.expected for r in found] == [5.0, 5.0]
    assert freq.associated_pairs(spark.createDataFrame(rows, "first string, second string, n long"), 5, 1000.0).count() == 0
