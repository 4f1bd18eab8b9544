"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.storage import stored


def remainder(key: str, n: int) -> Column:
    """The row's share of ``n``, from the checksum of its key written as text."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(n))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts (``text``) and labels (``label``) of at most ``rows`` labelled documents.

    Rows are picked by the hash of their id, so the same rows are picked each
    time and the pick doesn't depend on order or partitioning. Only ids and
    labels are compared; the chosen ids, at most ``rows`` of them, are then
    broadcast to fetch their texts without moving any other text. The sample
    is written to the shared checkpoint folder, as fitting reads it repeatedly.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))


def sample_per_label(documents: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels of at most ``rows`` documents of each value of a column.

    The rank filter over the window lets each task drop all but its own first
    ``rows`` ids of a label before the shuffle, so a hot label costs no more
    than a rare one.
    """
    first = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        documents.filter(F.col(label).isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .withColumn("place", F.row_number().over(first))
        .filter(F.col("place") <= rows)
        .drop("place")
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
