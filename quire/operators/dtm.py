"""Sparse document-term matrices kept as DataFrames.

The canonical form is long: (document keys, word, n). The matrix form has
one row per document with ascending ``indices`` (term ids) and ``values``
(counts as doubles), ready for MLlib's sparse vectors. The vocabulary numbers
terms from 0 by total count descending, then term ascending, using
range-partitioned consecutive ids (no single-task window over the vocabulary).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.hashing import document_key, seeded_hash
from quire.operators.ordinals import consecutive_ids

DOC_KEYS = ["work_id", "chapter"]


def build_vocabulary(
    counts: DataFrame,
    word: str = "word",
    min_df: int | None = None,
    max_terms: int | None = None,
) -> DataFrame:
    """(term_id, term, total) over the words of long counts.

    ``min_df`` keeps terms found in at least that many documents and
    ``max_terms`` keeps the most frequent terms; both are off by default.
    """
    totals = counts.groupBy(F.col(word).alias("term")).agg(
        F.sum("n").cast("long").alias("total"), F.count(F.lit(1)).alias("_df")
    )
    if min_df is not None:
        totals = totals.filter(F.col("_df") >= min_df)
    vocab = consecutive_ids(totals, [F.col("total").desc(), F.col("term")], id_col="term_id", start=0)
    if max_terms is not None:
        vocab = vocab.filter(F.col("term_id") < max_terms)
    return vocab.select(F.col("term_id").cast("int"), "term", "total")


def to_matrix(counts: DataFrame, vocab: DataFrame, keys: Sequence[str] = DOC_KEYS, word: str = "word") -> DataFrame:
    """Long counts to one row per document with indices, values and length.

    Terms outside the vocabulary are dropped; documents left with no term
    have no row.
    """
    cells = counts.join(
        vocab.select(F.col("term").alias(word), "term_id"), word, "inner"
    ).select(*keys, "term_id", "n")
    grouped = cells.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("term_id", F.col("n").cast("double").alias("v")))).alias("_c")
    )
    return grouped.select(
        *keys,
        F.col("_c.term_id").alias("indices"),
        F.col("_c.v").alias("values"),
        F.aggregate(F.col("_c.v"), F.lit(0.0), lambda acc, x: acc + x).alias("length"),
    )


def matrix_cells(matrix: DataFrame, vocab: DataFrame, keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """The non-zero cells of a matrix with their terms (n as a whole number)."""
    cells = matrix.select(*keys, F.inline(F.arrays_zip("indices", "values")))
    return cells.join(vocab.select(F.col("term_id").alias("indices"), "term"), "indices").select(
        *keys,
        F.col("indices").cast("int").alias("term_id"),
        "term",
        F.col("values").cast("long").alias("n"),
    )


def matrix_summary(matrix: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row: documents, terms, nonzero, sparsity, total and max_term_length."""
    m = matrix.agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.size("indices")).cast("long").alias("nonzero"),
        F.sum("length").cast("long").alias("total"),
    )
    v = vocab.agg(
        F.count(F.lit(1)).alias("terms"), F.max(F.length("term")).cast("int").alias("max_term_length")
    )
    # Two one-row aggregates side by side, without a join.
    both = m.unionByName(v, allowMissingColumns=True)
    row = both.agg(*[F.max(c).alias(c) for c in ["documents", "terms", "nonzero", "total", "max_term_length"]])
    return row.select(
        "documents",
        "terms",
        "nonzero",
        (F.lit(1.0) - F.col("nonzero") / (F.col("documents") * F.col("terms"))).alias("sparsity"),
        "total",
        "max_term_length",
    )


def term_frequencies(matrix: DataFrame, vocab: DataFrame) -> DataFrame:
    """Each term with its column total and document frequency."""
    cells = matrix.select(F.explode(F.arrays_zip("indices", "values")).alias("c")).select(
        F.col("c.indices").alias("term_id"), F.col("c.values").alias("v")
    )
    agg = cells.groupBy("term_id").agg(
        F.sum("v").cast("long").alias("total"), F.count(F.lit(1)).alias("doc_freq")
    )
    return agg.join(vocab.select("term_id", "term"), "term_id").select(
        F.col("term_id").cast("int"), "term", "total", "doc_freq"
    )


def fold_of(folds: int = 5, seed: int = 1234) -> Column:
    """fold = h(work_id '_' chapter) mod folds + 1, drawn independently per document."""
    return (F.pmod(seeded_hash(document_key(), seed), F.lit(folds)) + 1).cast("int")


def assign_folds(documents: DataFrame, folds: int = 5, seed: int = 1234) -> DataFrame:
    """The fold of each document."""
    return documents.select(*DOC_KEYS, fold_of(folds, seed).alias("fold"))


def fold_subset(matrix: DataFrame, folds: DataFrame, fold: int = 1, side: str = "train") -> DataFrame:
    """Rows of the matrix for training (fold != i) or held out (fold == i)."""
    if side not in ("train", "heldout"):
        raise ValueError("side must be 'train' or 'heldout'")
    cond = F.col("fold") != fold if side == "train" else F.col("fold") == fold
    return matrix.join(folds.filter(cond), DOC_KEYS, "left_semi")
