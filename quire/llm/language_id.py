"""Language identification with a blended-spectrum string kernel.

The kernel of two texts is the share of byte n-grams, of several lengths
together, that are present in both: |A ∩ B| / sqrt(|A| |B|). Texts are
compared with a few landmark texts only (the Nyström approximation), and one
ridge regression per language over these kernel values tells each language
from the rest. Presence, not frequency, counts, so a page that repeats one
word is judged like any other.

A text's n-grams are folded into a fixed number of slots. With the landmarks'
presence rows L and the regression weights a, a text x scores x·(Lᵀa)/|x|^½,
so a batch of texts is scored by one product of its presence matrix with a
small matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.sampling import sample_per_label
from quire.llm.text_bytes import LOWER, WORD, slices

SLOT_BITS = 14
LENGTHS = (1, 2, 3, 4)
ROWS_AT_ONCE = 128


@dataclass
class LanguageModel:
    """``weights``: one row per slot, one column per language."""

    languages: list[str]
    weights: np.ndarray


def presence(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows of 0 and 1: which slots hold an n-gram of the text.

    N-grams are taken over the lower-cased bytes of whole texts, with every
    byte that is neither letter nor digit read as a space.
    """
    fold = np.where(WORD, LOWER, np.uint8(0x20))
    fold[ord("0") : ord("9") + 1] = 0x20
    for _, data, offsets in slices(column):
        codes = fold[data].astype(np.uint32)
        for low in range(0, len(offsets) - 1, ROWS_AT_ONCE):
            ends = offsets[low : low + ROWS_AT_ONCE + 1]
            part = codes[ends[0] : ends[-1]]
            sizes = np.diff(ends)
            base = np.repeat(np.arange(len(sizes), dtype=np.int32) << SLOT_BITS, sizes)
            left = np.repeat(ends[1:] - ends[0], sizes) - np.arange(len(part))
            found = np.zeros(len(sizes) << SLOT_BITS, np.uint8)
            gram = np.zeros(len(part), np.uint32)
            for n in range(1, max(LENGTHS) + 1):
                if n > len(part):
                    break
                gram = gram[: len(part) - n + 1] * np.uint32(257) + part[n - 1 :]
                if n in LENGTHS:
                    slot = ((gram + np.uint32(n)) * np.uint32(2654435769)) >> np.uint32(32 - SLOT_BITS)
                    at = base[: len(slot)] + slot.astype(np.int32)
                    found[at[left[: len(slot)] >= n]] = 1
            yield found.reshape(len(sizes), 1 << SLOT_BITS)


def fit_languages(
    documents: DataFrame, label: str = "lang", rows_per_language: int = 400, landmarks_per_language: int = 48, ridge: float = 1e-3
) -> LanguageModel:
    """Learn languages from at most ``rows_per_language`` texts of each.

    Only the texts' fixed-size presence rows go to the driver, packed to bits,
    however long the texts are. Without labelled texts the model knows no
    language.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [row.tobytes() for block in presence(batch.column("text")) for row in np.packbits(block, axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(bits, pa.binary())], ["label", "bits"])

    rows = (
        sample_per_label(documents, label, rows_per_language)
        .select(F.col("label").cast("string").alias("label"), "text")
        .mapInArrow(packed, "label string, bits binary")
        .collect()
    )
    rows = sorted((r.label, bytes(r.bits)) for r in rows)
    names = sorted({name for name, _ in rows})
    if not names:
        return LanguageModel([], np.zeros((1 << SLOT_BITS, 0), np.float32))
    x = np.unpackbits(np.array([np.frombuffer(bits, np.uint8) for _, bits in rows]), axis=1).astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    y = np.array([[1.0 if name == other else -1.0 for other in names] for name, _ in rows])
    place = pd.Series([name for name, _ in rows]).groupby([name for name, _ in rows]).cumcount().to_numpy()
    marks = x[place < landmarks_per_language]
    near, among = (x @ marks.T).astype(np.float64), (marks @ marks.T).astype(np.float64)
    share = (1 / pd.Series([name for name, _ in rows]).map(pd.Series([name for name, _ in rows]).value_counts())).to_numpy()
    weighted = near * share[:, None]
    left = weighted.T @ near + ridge * len(names) * (among + 1e-6 * np.eye(len(marks)))
    return LanguageModel(names, (marks.T @ np.linalg.solve(left, weighted.T @ y)).astype(np.float32))


def predict_languages(documents: DataFrame, model: LanguageModel, unknown: str = "und") -> DataFrame:
    """Language of every whole text: (doc_id, lang_pred, score).

    ``score`` is the winning language's share of the positive regression
    values, 0 to 1; ties go to the first language by name. A text that is
    null or holds no letter gets ``unknown`` and score 0, as does every text
    if the model knows no language.
    """
    names = pa.array([*model.languages, unknown])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, share = [np.zeros(0, np.int64)], [np.zeros(0)]
            for found in presence(batch.column("text")):
                if not model.languages:
                    best.append(np.zeros(len(found), np.int64))
                    share.append(np.zeros(len(found)))
                    continue
                x = found.astype(np.float32)
                value = (x @ model.weights) / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
                value = np.clip((value + 1) / 2, 1e-6, 1)
                best.append(value.argmax(axis=1))
                share.append(value.max(axis=1) / value.sum(axis=1))
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            picked = np.where(letters, np.concatenate(best), len(model.languages))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), names.take(pa.array(picked)), pa.array(np.where(letters, np.concatenate(share), 0.0))],
                ["doc_id", "lang_pred", "score"],
            )

    key = documents.schema["doc_id"].dataType.simpleString()
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return documents.select("doc_id", "text", letters).mapInArrow(score, f"doc_id {key}, lang_pred string, score double")
