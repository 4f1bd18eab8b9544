"""Chapter documents and the document-term matrix.

A chapter document is (work_id, chapter) under the loose heading pattern
(the word 'chapter' and a space at the start of a line), front matter
dropped. Its display key is title '_' chapter, but titles repeat across
works, so (work_id, chapter) is the key everywhere.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import stored
from quire.functions.hashing import document_key
from quire.functions.text import CHAPTER_LOOSE
from quire.operators import dtm
from quire.operators.lines import add_chapters
from quire.operators.neighbours import similar_documents
from quire.operators.ordinals import consecutive_ids
from quire.operators.tokens import tokenize_words
from quire.operators.wordlists import remove_stop_words, stop_words
from quire.plans import sql_fragments as S
from quire.plans.common import lines_of, materialize, open_tables, write_table
from quire.sources.tables import Tables

DOC_KEYS = dtm.DOC_KEYS


def chapter_words(t: Tables) -> DataFrame:
    """The non-stop words of chapters 1 and up, one row for each use."""
    lines = add_chapters(lines_of(t).select("line_id", "work_id", "text"), CHAPTER_LOOSE).filter(F.col("chapter") > 0)
    return remove_stop_words(tokenize_words(lines, keep=["work_id", "chapter"]), stop_words(t.stop_lists()))


def chapter_counts(t: Tables, words: DataFrame | None = None) -> DataFrame:
    """(work_id, title, chapter, document, word, n) for chapters 1 and up.

    ``words`` are the ``chapter_words``, if the job has them already.
    """
    counts = (chapter_words(t) if words is None else words).groupBy("work_id", "chapter", "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(t.works().select("work_id", "title"), "work_id").select(
        "work_id",
        "title",
        "chapter",
        F.concat(F.col("title"), F.lit("_"), F.col("chapter").cast("string")).alias("document"),
        "word",
        "n",
    )


class ChapterCorpus:
    """The chapter word counts of one job, checkpointed once, and what derives from them.

    A job that needs the counts, the vocabulary and the matrix several times
    builds one of these, so the chain from the raw lines runs once and every
    later step reads the checkpoint.
    """

    def __init__(self, t: Tables, min_df: int | None = None, max_terms: int | None = None):
        self.t = t
        self.min_df = min_df
        self.max_terms = max_terms

    @cached_property
    def counts(self) -> DataFrame:
        return materialize(chapter_counts(self.t))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return dtm.build_vocabulary(self.counts, min_df=self.min_df, max_terms=self.max_terms)

    @cached_property
    def matrix(self) -> DataFrame:
        return dtm.to_matrix(self.counts, self.vocabulary)


def matrix_and_vocabulary(t: Tables, min_df: int | None = None, max_terms: int | None = None):
    c = ChapterCorpus(t, min_df, max_terms)
    return c.matrix, c.vocabulary


def chapter_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return non-stop word counts per chapter document."""
    counts = chapter_counts(open_tables(spark, tables_dir))
    return write_table(counts, spark, tables_dir, "chapter_word_counts")


def document_term_matrix(
    spark: SparkSession, tables_dir: str, min_df: int | None = None, max_terms: int | None = None
) -> DataFrame:
    """Write the vocabulary and the sparse matrix; return the matrix."""
    matrix, vocab = matrix_and_vocabulary(open_tables(spark, tables_dir), min_df, max_terms)
    write_table(vocab, spark, tables_dir, "vocabulary")
    return write_table(matrix, spark, tables_dir, "document_term_matrix").select(
        *DOC_KEYS, "indices", "values", "length"
    )


def dtm_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix back as non-zero cells with their terms."""
    matrix, vocab = matrix_and_vocabulary(open_tables(spark, tables_dir))
    return dtm.matrix_cells(matrix, vocab)


def dtm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, sparsity, total and longest term of the matrix."""
    matrix, vocab = matrix_and_vocabulary(open_tables(spark, tables_dir))
    return dtm.matrix_summary(matrix, vocab)


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vocabulary term with its total and document frequency."""
    matrix, vocab = matrix_and_vocabulary(open_tables(spark, tables_dir))
    return dtm.term_frequencies(matrix, vocab)


def similar_chapters(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For each chapter document, those of other works whose vocabulary is most like it."""
    matrix, _ = matrix_and_vocabulary(open_tables(spark, tables_dir))
    return similar_documents(stored(matrix), n)


def folds_of(t: Tables, folds: int = 5, seed: int = 1234) -> DataFrame:
    # Which documents there are needs no count of each word.
    return dtm.assign_folds(chapter_words(t).select(*DOC_KEYS).distinct(), folds, seed)


def assign_folds(spark: SparkSession, tables_dir: str, folds: int = 5, seed: int = 1234) -> DataFrame:
    """A cross-validation fold for each chapter document, drawn by a seeded hash."""
    return folds_of(open_tables(spark, tables_dir), folds, seed)


def dtm_fold_subset(
    spark: SparkSession, tables_dir: str, fold: int = 1, side: str = "train", folds: int = 5, seed: int = 1234
) -> DataFrame:
    """Matrix rows for training on (side='train') or holding out (side='heldout') one fold."""
    t = open_tables(spark, tables_dir)
    matrix, _ = matrix_and_vocabulary(t)
    assigned = dtm.assign_folds(matrix.select(*DOC_KEYS), folds, seed)
    return dtm.fold_subset(matrix, assigned, fold, side).select(*DOC_KEYS, "indices", "values", "length")


def document_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive ids from 1 for chapter documents ordered by title, chapter, work_id."""
    docs = chapter_counts(open_tables(spark, tables_dir)).select("work_id", "title", "chapter").distinct()
    ids = consecutive_ids(docs, [F.col("title"), F.col("chapter"), F.col("work_id")], id_col="id")
    return ids.select("work_id", "title", "chapter", "id")


def document_key_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display keys split at the last '_' into title and chapter number."""
    docs = chapter_counts(open_tables(spark, tables_dir)).select("document").distinct()
    parts = F.regexp_extract("document", r"^(.*)_([^_]*)$", 2)
    has_sep = F.col("document").contains("_")
    return docs.select(
        "document",
        F.when(has_sep, F.regexp_extract("document", r"^(.*)_([^_]*)$", 1))
        .otherwise(F.col("document"))
        .alias("title"),
        F.when(has_sep & parts.rlike(r"^-?[0-9]+$"), parts.cast("long")).alias("chapter"),
    )


def title_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalog titles numbered from 1 in binary string order."""
    titles = open_tables(spark, tables_dir).works().select("title").distinct()
    ids = consecutive_ids(titles, [F.col("title")], id_col="level")
    return ids.select("title", F.col("level").cast("int"))


# ---- statements of the results, for DuckDB ----

CHAPTER_COUNTS = S.with_ctes(
    S.CATALOG,
    S.CLEAN,
    S.STOPS,
    S.segments(S.LOOSE_RE),
    S.tokens(),
    S.KEPT,
    """cc AS (
  SELECT k.work_id, c.title, k.chapter::BIGINT AS chapter, c.title || '_' || k.chapter::BIGINT AS document,
    k.word, count(*) AS n
  FROM kept k JOIN catalog c USING (work_id) WHERE k.chapter > 0 GROUP BY ALL
)""",
    """vocab AS (
  SELECT (row_number() OVER (ORDER BY total DESC, term) - 1)::INT AS term_id, term, total
  FROM (SELECT word AS term, sum(n)::BIGINT AS total FROM cc GROUP BY word)
)""",
    """cells AS (
  SELECT cc.work_id, cc.chapter, v.term_id, v.term, cc.n FROM cc JOIN vocab v ON v.term = cc.word
)""",
    """folds AS (
  SELECT DISTINCT work_id, chapter,
    (('0x' || substr(md5('1234:' || work_id::VARCHAR || '_' || chapter::VARCHAR), 1, 15))::BIGINT % 5 + 1)::INT AS fold
  FROM cc
)""",
)

CHAPTER_DOCUMENTS_SQL = CHAPTER_COUNTS + "SELECT work_id, title, chapter, document, word, n FROM cc"

DOCUMENT_TERM_MATRIX_SQL = CHAPTER_COUNTS + """
SELECT work_id, chapter, list(term_id ORDER BY term_id) AS indices,
  list(n::DOUBLE ORDER BY term_id) AS "values", sum(n)::DOUBLE AS length
FROM cells GROUP BY work_id, chapter
"""

DTM_CELLS_SQL = CHAPTER_COUNTS + "SELECT work_id, chapter, term_id, term, n FROM cells"

DTM_SUMMARY_SQL = CHAPTER_COUNTS + """
SELECT (SELECT count(DISTINCT (work_id, chapter)) FROM cells) AS documents,
  (SELECT count(*) FROM vocab) AS terms, (SELECT count(*) FROM cells) AS nonzero,
  1 - (SELECT count(*) FROM cells) / ((SELECT count(DISTINCT (work_id, chapter)) FROM cells) * (SELECT count(*) FROM vocab)) AS sparsity,
  (SELECT sum(n) FROM cells)::BIGINT AS total, (SELECT max(length(term)) FROM vocab)::INT AS max_term_length
"""

TERM_FREQUENCIES_SQL = CHAPTER_COUNTS + """
SELECT term_id, term, sum(n)::BIGINT AS total, count(*) AS doc_freq FROM cells GROUP BY term_id, term
"""

ASSIGN_FOLDS_SQL = CHAPTER_COUNTS + "SELECT work_id, chapter, fold FROM folds"

DTM_FOLD_SUBSET_SQL = CHAPTER_COUNTS + """
SELECT c.work_id, c.chapter, list(term_id ORDER BY term_id) AS indices,
  list(n::DOUBLE ORDER BY term_id) AS "values", sum(n)::DOUBLE AS length
FROM cells c JOIN folds f USING (work_id, chapter) WHERE f.fold <> 1 GROUP BY c.work_id, c.chapter
"""

DOCUMENT_ROW_IDS_SQL = CHAPTER_COUNTS + """
SELECT work_id, title, chapter, row_number() OVER (ORDER BY title, chapter, work_id) AS id
FROM (SELECT DISTINCT work_id, title, chapter FROM cc)
"""

DOCUMENT_KEY_SPLIT_SQL = CHAPTER_COUNTS + r"""
SELECT document, regexp_extract(document, '^(.*)_([^_]*)$', 1) AS title,
  TRY_CAST(regexp_extract(document, '^(.*)_([^_]*)$', 2) AS BIGINT) AS chapter
FROM (SELECT DISTINCT document FROM cc)
"""

TITLE_LEVELS_SQL = S.with_ctes(S.CATALOG) + """
SELECT title, (row_number() OVER (ORDER BY title))::INT AS level FROM (SELECT DISTINCT title FROM catalog)
"""
