"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, with their columns:

1. quality: poor texts go;
2. near duplicates: one document of each group stays;
3. decontamination: documents that hold a benchmark item go;
4. personal data: it is replaced in the texts;
5. packing: the texts are tokenised and dealt into sequences.

Rows that share a doc_id, or have none, are judged each for itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.decontaminate import contaminated
from quire.llm.near_dedup import near_duplicates
from quire.llm.packing import pack_documents
from quire.llm.pii import redact
from quire.llm.quality import fit_quality, quality_score
from quire.llm.queries import GOOD_QUALITY, table
from quire.llm.sampling import remainder
from quire.llm.storage import stored

# Words that packing keeps in each worker. Workers serve all stages, so it is fewer than packing alone can afford.
KNOWN_WORDS = 50_000


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of good quality, as learned from four fifths of the labels."""
    labels = table(spark, tables_dir, "labels").filter(remainder("doc_id", 5) != 0)
    return docs.filter(quality_score(fit_quality(docs, labels)) >= GOOD_QUALITY)


def without(docs: DataFrame, found: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose doc_id ``found`` returns for them.

    If ids are missing or come twice, ``found`` sees the rows under new ones.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.join(found(docs).select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("given")))
    gone = found(rows.select("doc_id", "given.text")).select("doc_id")
    return rows.join(gone, "doc_id", "left_anti").select("given.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the near copies of others."""
    return without(docs, lambda rows: near_duplicates(rows).filter(~F.col("kept")))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of five words or more; shorter ones, such as "yes", stand in any text."""
    benchmark = table(spark, tables_dir, "benchmark")
    return without(docs, lambda rows: contaminated(rows, benchmark, least_words=5).select("doc_id").distinct())


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced and their lengths set anew."""
    cleaned = redact(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def in_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), known_words=KNOWN_WORDS)


STAGES = [
    ("quality", good_texts),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", in_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
