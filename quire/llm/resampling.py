"""Draw documents so that the chosen ones resemble a target, by importance weights.

The words and word pairs of all documents and of the target texts are counted
in a fixed number of buckets. A bucket's gain says how much more of the target
than of the documents falls into it, and a document weighs the mean gain of its
features. Noise from a hash of its id (of Gumbel's distribution) turns taking
the highest sums into drawing without replacement by these weights.

Texts are read many at once: joined with a separator, one regular expression
finds all words, and the places where documents begin tell which neighbours
belong to one document. Words are taken from the joined texts in runs of fixed
length, so memory depends on neither the length nor the number of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.storage import stored
from quire.llm.text_bytes import SLICE_BYTES
from quire.operators.ordinals import consecutive_ids

BUCKETS = 10_000
WORDS_AT_ONCE = 1 << 16
# Letters, digits and every character beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\0"


def joined(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[bytes, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes, lower-cased and joined, with the place where each begins."""
    texts, size = [], 0
    for text in column:
        texts.append((text.as_buffer().to_pybytes() if text.is_valid else b"").lower())
        size += len(texts[-1]) + 1
        if size >= limit:
            yield SEPARATOR.join(texts), np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
            texts, size = [], 0
    if texts:
        yield SEPARATOR.join(texts), np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])


def features(data: bytes, begins: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The features of joined texts, run by run: each one's text and bucket, and how many are single words.

    A pair's checksum goes on from that of its first word. The last word of a
    run is carried over, so pairs reach across runs but never across texts.
    """
    found = WORD.finditer(data)
    last: list[re.Match] = []
    while run := list(islice(found, WORDS_AT_ONCE)):
        matches = last + run
        words = [m[0] for m in matches]
        row = np.searchsorted(begins, np.fromiter((m.start() for m in matches), np.int64, len(matches)), "right") - 1
        single = list(map(crc32, words))
        pair = np.fromiter(map(crc32, words[1:], map(crc32, repeat(b" "), single)), np.int64, len(words) - 1)
        within = row[1:] == row[:-1]
        single, rows = np.array(single[len(last) :], np.int64), row[len(last) :]
        yield np.concatenate([rows, row[1:][within]]), np.concatenate([single, pair[within]]) % buckets, len(rows)
        last = run[-1:]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data, begins in joined(batch.column("text")):
                for _, bucket, _ in features(data, begins, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy(np.int64)] = sums["n"]
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much larger a bucket's share is in the target, rounded down."""
    raw, target = raw.astype(float), target.astype(float)
    n = len(raw)
    return np.floor(1000 * np.log((target + 1) * (raw.sum() + n) / ((raw + 1) * (target.sum() + n)))).astype(np.int64)


def weighed(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Each document's words, features and mean gain, rounded down: (doc_id, n_words, n_features, weight)."""
    key = documents.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for data, begins in joined(batch.column("text")):
                n = len(begins)
                words, count, total = np.zeros((3, n), np.int64)
                for row, bucket, single in features(data, begins, len(gains)):
                    words += np.bincount(row[:single], minlength=n)
                    count += np.bincount(row, minlength=n)
                    total += np.bincount(row, gains[bucket], n).astype(np.int64)
                columns = [words, count, total // np.maximum(count, 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, n), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"]
                )
                low += n

    return documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {key}, n_words long, n_features long, weight long")


def noise(key: str, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number, rounded down, from the hash of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(share)))


def resampled(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Every document's weight and its place in the draw: (doc_id, n_features, weight, score, rank).

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn, the
    highest scores first and ties to the smaller doc_id; the others have no
    rank. Null texts have no features and weigh 0. Rows with equal doc_id are
    documents of their own; such ties fall either way.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = stored(weighed(documents, gains)).withColumn("score", F.col("weight") + noise("doc_id", seed)).withColumn("fits", F.col("n_words") >= least_words)
    order = [F.col("fits").desc(), F.col("score").desc(), F.col("doc_id")]
    placed = consecutive_ids(scored, order, id_col="place")
    drawn = placed.agg(F.count_if("fits")).first()[0] * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
