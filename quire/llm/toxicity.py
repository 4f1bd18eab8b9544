"""Toxic passages as maximum-scoring segments of word log-odds.

Every word has a score: the log-odds of meeting it in toxic rather than clean
text, smoothed by a Dirichlet prior in proportion to the word's use in both.
Words without a clear leaning get a small negative score, so a run of words
scores high only where toxic words stand close together. One pass over a
text finds all its maximal segments (Ruzzo and Tompa). How high the best
segment of a clean text of the same length would score by chance follows an
extreme-value law, which turns the best score into a surprise that means the
same for short and long texts; a logistic curve maps surprise to probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.sampling import labelled_sample
from quire.llm.text_bytes import LOWER, WORD, mixed, row_counts, slices, without_signs, word_hashes, words

DRIFT = -0.5


@dataclass
class ToxicityModel:
    """``hashes`` (sorted) and ``odds``: the words with a clear leaning and their scores.

    ``decay`` and ``rate`` are the extreme-value law's parameters, ``slope``
    and ``shift`` those of the logistic curve.
    """

    hashes: np.ndarray
    odds: np.ndarray
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    shift: float = 0.0

    def look_up(self, found: np.ndarray) -> np.ndarray:
        out = np.full(len(found), DRIFT)
        if len(self.hashes):
            likely = np.zeros(1 << 16, bool)
            likely[(self.hashes >> np.uint64(48)).astype(np.int64)] = True
            at = np.flatnonzero(likely[(found >> np.uint64(48)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.hashes, found[at]), len(self.hashes) - 1)
            same = self.hashes[place] == found[at]
            out[at[same]] = self.odds[place[same]]
        return out

    def surprise(self, best: np.ndarray, length: np.ndarray) -> np.ndarray:
        """-log of the chance that a clean text of this length has such a segment."""
        expected = self.rate * np.maximum(length, 1) * np.exp(-self.decay * best)
        return np.where(best > 0, -np.log(np.maximum(-np.expm1(-expected), 1e-20)), 0.0)

    def probability(self, best: np.ndarray, length: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.surprise(best, length) + self.shift, -30, 30)))


def maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) in linear time.

    They are disjoint and in order; each scores more than any segment that it
    could be cut or grown to.
    """
    done: list[tuple[int, int, float, float]] = []  # start, end, sum before the start, sum at the end
    total = 0.0
    for i, s in enumerate(scores):
        before, total = total, total + s
        if s <= 0:
            continue
        start, low, high = i, before, total
        while done:
            j = len(done) - 1
            while j >= 0 and done[j][2] >= low:
                j -= 1
            if j < 0 or done[j][3] >= high:
                break
            start, low = done[j][0], done[j][2]
            del done[j:]
        done.append((start, i + 1, low, high))
    return [(a, b, high - low) for a, b, low, high in done]


def passages(column: pa.Array, model: ToxicityModel) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int, float]]]]:
    """For each slice of rows: the texts' word counts, and their segments.

    A segment is (row in the slice, first byte, end byte, score). Only
    texts with a word of positive score are walked, and each stretch of other
    words between two such words is one step.
    """
    for _, data, offsets in slices(column):
        data = without_signs(data)
        starts, ends, rows = words(data, offsets, WORD)
        scores = model.look_up(word_hashes(LOWER[data], starts, ends))
        sums = np.concatenate([[0.0], np.cumsum(scores)])
        cuts = row_counts(rows, len(offsets) - 1)
        high = np.flatnonzero(scores > 0)
        found = []
        for at in np.split(high, np.flatnonzero(np.diff(rows[high])) + 1) if len(high) else ():
            steps = np.empty(2 * len(at) - 1)
            steps[::2] = scores[at]
            steps[1::2] = sums[at[1:]] - sums[at[:-1] + 1]
            row = int(rows[at[0]])
            for a, b, score in maximal_segments(steps.tolist()):
                first, last = at[a // 2], at[(b - 1) // 2]
                found.append((row, int(starts[first] - offsets[row]), int(ends[last] - offsets[row]), score))
        yield np.diff(cuts), found


def best_scores(column: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Each text's best segment score (0 if it has none) and number of words."""
    best, lengths = [np.zeros(0)], [np.zeros(0)]
    for count, found in passages(column, model):
        top = np.zeros(len(count))
        np.maximum.at(top, [f[0] for f in found], [f[3] for f in found])
        best.append(top)
        lengths.append(count)
    return np.concatenate(best), np.concatenate(lengths)


def _leaning(counts: DataFrame, toxic: float, clean: float, prior: float, clear: float, most: int) -> ToxicityModel:
    """The words of ``counts`` whose use in toxic and clean texts differs clearly."""
    # The prior's pseudo-counts: half a use for every word, the rest in proportion to its uses.
    share = 0.5 + F.lit(prior / (toxic + clean)) * (F.col("toxic") + F.col("clean"))
    odds = [F.log((F.col(c) + share) / (F.lit(n + prior) - F.col(c) + share)) for c, n in (("toxic", toxic), ("clean", clean))]
    error = F.sqrt(1 / (F.col("toxic") + share) + 1 / (F.col("clean") + share))
    found = (
        counts.select("word", (odds[0] - odds[1]).alias("odds"), F.abs((odds[0] - odds[1]) / error).alias("clear"))
        .filter(F.col("clear") >= clear)
        .orderBy(F.desc("clear"), "word")
        .limit(most)
        .toPandas()
    )
    hashes = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return ToxicityModel(hashes[order], found["odds"].to_numpy(float)[order])


def word_odds(documents: DataFrame, prior: float = 500.0, clear: float = 3.0, most: int = 100_000) -> ToxicityModel:
    """Score words from labelled texts: those at least ``clear`` standard errors from even.

    A word counts once per text, so no text makes a word toxic by repeating
    it. Copies of one toxic text would still make all its rare words toxic.
    So the words that lean clearly are counted again, once for each distinct
    pair of neighbours, and have to lean as clearly by that count. At most
    ``most`` words are kept, the clearest first.
    """

    def counted(batches: Iterator[pa.RecordBatch], chosen: ToxicityModel | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("label").to_numpy(zero_copy_only=False) > 0
            for first, data, offsets in slices(batch.column("text")):
                data = without_signs(data)
                starts, ends, rows = words(data, offsets, WORD)
                word = word_hashes(LOWER[data], starts, ends)
                use = rows.astype(np.uint64)
                if chosen is not None:
                    around = np.concatenate([[np.uint64(0)], word, [np.uint64(0)]])
                    use = mixed(around[:-2] * np.uint64(3) + around[2:])
                    kept = chosen.look_up(word) != DRIFT
                    word, use, rows = word[kept], use[kept], rows[kept]
                order = np.lexsort((use, word))
                word, use, rows = word[order], use[order], rows[order]
                new = np.ones(len(word), bool)
                new[1:] = (word[1:] != word[:-1]) | (use[1:] != use[:-1])
                word, use, marks = word[new], use[new], toxic[first + rows[new]]
                if chosen is None:
                    word, of = np.unique(word, return_inverse=True)
                    columns = [word.view(np.int64), np.bincount(of, marks, len(word)), np.bincount(of, ~marks, len(word))]
                else:
                    columns = [word.view(np.int64), use.view(np.int64), marks.astype(float)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "toxic" if chosen is None else "use", "clean" if chosen is None else "toxic"])

    counts = documents.mapInArrow(counted, "word long, toxic double, clean double").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0.0)), F.coalesce(F.sum("clean"), F.lit(0.0))).first()
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    leaning = _leaning(counts, toxic, clean, prior, clear, most)
    uses = (
        documents.mapInArrow(lambda batches: counted(batches, leaning), "word long, use long, toxic double")
        .groupBy("word", "use")
        .agg(F.max("toxic").alias("toxic"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    return _leaning(uses, toxic, clean, prior, clear, most)


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 20_000) -> ToxicityModel:
    """Learn word scores and their calibration from at most ``rows`` labelled documents.

    Without both toxic and clean labelled texts no word is toxic and every
    text scores 0.
    """
    sample = labelled_sample(documents, labels, label, rows).select("text", F.col("label").cast("double").alias("label"))
    model = word_odds(sample)
    if not len(model.hashes):
        model.shift = -30.0
        return model

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, length = best_scores(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(best), pa.array(length.astype(float))], ["label", "best", "length"])

    found = sample.mapInArrow(scored, "label double, best double, length double").toPandas()
    toxic, best, length = (found[c].to_numpy() for c in ("label", "best", "length"))
    # The law's decay comes from how fast the best scores of clean texts thin
    # out, its rate from how many clean texts reach a positive score at all.
    clean = toxic == 0
    reached = best[clean & (best > 0)]
    model.decay = float((len(reached) + 1) / (reached.sum() + 1))
    model.rate = float((len(reached) + 0.5) / max(length[clean].sum(), 1))
    x = model.surprise(best, length)
    a, b = 1.0, -float(np.median(x[toxic > 0])) / 2
    for _ in range(50):  # Newton's steps for the logistic curve, with a light pull on its slope
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p) + 1e-9
        slope = np.array([((toxic - p) * x).sum() - 0.1 * a, (toxic - p).sum()])
        curve = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum()]])
        step = np.clip(np.linalg.solve(curve + 1e-6 * np.eye(2), slope), -1, 1)
        a, b = a + step[0], b + step[1]
    model.slope, model.shift = float(max(a, 0)), float(b)
    return model


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Probability that a text is toxic, 0 to 1; low for empty and null texts."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.probability(*best_scores(column, model)))

    return score(text)


def toxic_passages(documents: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """Every passage that would by itself make its text toxic: (doc_id, passage, score).

    ``passage`` is the text from the segment's first to its last word and
    ``score`` the probability it gives the text, at least ``least``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, scores, low = [], [], [], 0
            for count, found in passages(batch.column("text"), model):
                for row, start, end, best in found:
                    p = float(model.probability(np.array([best]), count[row : row + 1])[0])
                    if p >= least:
                        ids.append(low + row)
                        texts.append(batch.column("text")[low + row].as_py().encode()[start:end].decode())
                        scores.append(p)
                low += len(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(texts, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "passage", "score"],
            )

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {key}, passage string, score double")
