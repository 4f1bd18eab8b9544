"""Jobs over the stored text tables, each applying one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.decontaminate import contaminated
from quire.llm.infilling import infilled, restored
from quire.llm.language_id import fit_languages, predict_languages
from quire.llm.near_dedup import near_duplicates
from quire.llm.packing import pack_documents
from quire.llm.pii import BASE_KINDS, KINDS, personal_spans, written
from quire.llm.quality import fit_quality, quality_score
from quire.llm.resampling import resampled
from quire.llm.sampling import remainder
from quire.llm.sharding import shard_of, slots
from quire.llm.storage import stored
from quire.llm.toxicity import fit_toxicity, toxicity_score
from quire.llm.vector_search import top_scores
from quire.llm.warc import archived_pages

# Least score of a text that is kept as good.
GOOD_QUALITY = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    ``held_out`` marks the documents that the model never learns from.
    """
    documents = table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = fit_languages(documents.filter(~held_out))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = remainder("doc_id", 5) == 0
    model = fit_quality(documents, labels.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY).cast("int")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = remainder("doc_id", 5) == 0
    model = fit_toxicity(documents, labels.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, and the one document of each that stays."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best scores of every fiftieth vector with all others.

    Components become whole numbers, 256 to the unit, rounded down. Vectors
    that are null or hold a null or non-finite component take no part, nor do
    rows without a vec_id.
    """
    x = F.col("embedding")
    whole = F.transform(x, lambda v: F.floor(256 * v.cast("double")))
    sound = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    vectors = table(spark, tables_dir, "embeddings").filter(sound & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("embedding"))
    return top_scores(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """A stable shard and a place in it for every document, and its shard if one more were added."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(shards, "doc_id").alias("shard"), shard_of(shards + 1, "doc_id").alias("grown_shard"),
    )
    return slots(stored(rows), "shard", "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, tables_dir, "documents"), file)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by certain kind, and all spans."""
    found = personal_spans(table(spark, tables_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = map(count, range(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(written("base").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, whole but for a few changed words."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in a form that teaches filling in the middle: its cuts, and digests of the form and of the text rebuilt from it."""
    forms = infilled(table(spark, tables_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return forms.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored("output", "form")).alias("restored_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble the benchmark's; all documents with weight and rank."""
    return resampled(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages, written to web archives and read back from them."""
    return archived_pages(table(spark, tables_dir, "pages"))
