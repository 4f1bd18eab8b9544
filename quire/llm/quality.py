"""Text quality from an additive model with pairwise interactions.

Each whole text is measured once (``measures``). The model is a sum of lookup
tables, one per measure over its bins and one per chosen pair of measures
over a coarser grid. The tables are learned by cyclic boosting: turn by turn,
a shallow tree over one table's cells corrects the current errors a little.
Scoring a batch of texts is a search for bins and a few vector additions, and
every table can be read to see why a text scored as it did.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.sampling import labelled_sample
from quire.llm.text_bytes import LOWER, WHITE, row_counts, slices, word_hashes, words

MEASURES = (
    "log_bytes", "letters", "capitals", "digits", "stops", "shouts", "symbols", "bars", "lines",
    "word_length", "repeated_neighbours", "distinct_words",
)
BINS = 32
GRID = 8


def measures(column: pa.Array) -> np.ndarray:
    """One row per text and one column per name in MEASURES.

    Shares are of the text's bytes, of its letters (``capitals``) or of its
    words (the last two). An empty or null text has zeros only.
    """
    kind = np.full(256, 5, np.uint8)  # any other sign
    for k, signs in enumerate((b"", b"0123456789", b".,;:'\"-()", b"!?", b"|"), start=0):
        kind[list(signs)] = (0, 2, 3, 4, 6)[k]
    kind[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 0
    kind[ord("A") : ord("Z") + 1] = 1
    kind[WHITE] = 7
    kind[0x0A] = 8
    out = [np.zeros((0, len(MEASURES)))]
    for _, data, offsets in slices(column):
        n, sizes = len(offsets) - 1, np.diff(offsets)
        rows = np.repeat(np.arange(n, dtype=np.int64) * 9, sizes)
        small, capital, digit, stop, shout, sign, bar, _, line = (
            np.bincount(rows + kind[data], minlength=9 * n).reshape(n, 9).T.astype(float)
        )
        starts, ends, of = words(data, offsets, ~WHITE)
        cuts = row_counts(of, n)
        count = np.maximum(np.diff(cuts), 1)
        hashes = word_hashes(LOWER[data], starts, ends)
        again = np.zeros(len(hashes))
        again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
        keys = np.unique((of.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        distinct = np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=n)
        total, letters = np.maximum(sizes, 1), np.maximum(small + capital, 1)
        out.append(np.column_stack([
            np.log1p(sizes), (small + capital) / total, capital / letters, digit / total, stop / total, shout / total,
            sign / total, bar / total, line / total, np.bincount(of, ends - starts, n) / count,
            np.bincount(of, again, n) / count, distinct / count,
        ]))
    return np.concatenate(out)


@dataclass
class AdditiveModel:
    """``edges``: bin limits of each measure; ``single`` and ``paired``: the learned tables."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    single: dict[int, np.ndarray] = field(default_factory=dict)
    paired: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of measures."""
        total = np.full(len(x), self.base)
        if self.edges and len(x):
            at = self.bins(x)
            for k, cells in self.single.items():
                total += cells[at[:, k]]
            for (j, k), cells in self.paired.items():
                total += cells[at[:, j] * GRID // BINS, at[:, k] * GRID // BINS]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _step(slope: np.ndarray, weight: np.ndarray, calm: float) -> tuple[float, np.ndarray]:
    """The best shallow tree over one table: its gain and its value in each cell.

    A line of cells is cut in two places into three leaves, a grid once along
    each side into four. Cumulated sums give the gain of every such tree at once.
    """
    if slope.ndim == 1:
        g, h = (np.concatenate([[0.0], np.cumsum(v)]) for v in (slope, weight))
        a, b = np.triu_indices(len(slope) + 1)
        leaves = [(g[a], h[a]), (g[b] - g[a], h[b] - h[a]), (g[-1] - g[b], h[-1] - h[b])]
    else:
        g, h = (np.pad(v.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for v in (slope, weight))
        a, b = (v.ravel() for v in np.indices(g.shape))
        leaves = [
            (s[0][a, b], s[1][a, b])
            for s in ((g, h), (g[:, -1:] - g, h[:, -1:] - h), (g[-1:] - g, h[-1:] - h), (g[-1, -1] - g[-1:] - g[:, -1:] + g, h[-1, -1] - h[-1:] - h[:, -1:] + h))
        ]
    gain = sum(u * u / (v + calm) for u, v in leaves)
    best = int(gain.argmax())
    values = [u[best] / (v[best] + calm) for u, v in leaves]
    out, i, j = np.empty_like(slope), a[best], b[best]
    if slope.ndim == 1:
        out[:i], out[i:j], out[j:] = values
    else:
        out[:i, :j], out[:i, j:], out[i:, :j], out[i:, j:] = values
    return float(gain[best] - slope.sum() ** 2 / (weight.sum() + calm)), out


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 80, pairs: int = 6, rate: float = 0.2, calm: float = 5.0) -> AdditiveModel:
    """Fit the tables to rows of measures and labels 0 and 1."""
    if not len(y):
        return AdditiveModel()
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    model.edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in x.T]
    at = model.bins(x)
    total = np.full(len(y), model.base)

    def slopes(cell: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return tuple(np.bincount(cell, v, size).reshape(shape) for v in (y - p, p * (1 - p)))

    def turns(tables: dict, cells: dict, shape: tuple[int, ...]) -> None:
        for _ in range(rounds):
            for key, cell in cells.items():
                change = rate * _step(*slopes(cell, shape), calm)[1]
                tables.setdefault(key, np.zeros(shape))
                tables[key] += change
                total[:] += change.ravel()[cell]

    turns(model.single, {k: at[:, k] for k in range(x.shape[1])}, (BINS,))
    coarse = at * GRID // BINS
    grids = {(j, k): coarse[:, j] * GRID + coarse[:, k] for j, k in combinations(range(x.shape[1]), 2)}
    gains = {key: _step(*slopes(cell, (GRID, GRID)), calm)[0] for key, cell in grids.items()}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    turns(model.paired, {key: grids[key] for key in chosen}, (GRID, GRID))
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000) -> AdditiveModel:
    """Learn quality from at most ``rows`` labelled documents.

    Only their measures, a dozen numbers each, go to the driver. Without
    labelled rows every text scores 0.5.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = measures(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, x.T)], ["label", *MEASURES])

    sample = labelled_sample(documents, labels, label, rows).select("text", F.col("label").cast("double").alias("label"))
    found = sample.mapInArrow(measured, ", ".join(f"{c} double" for c in ("label", *MEASURES))).toPandas()
    found = found.sort_values(list(found.columns), ignore_index=True)
    return fit_additive(found[list(MEASURES)].to_numpy(), found["label"].to_numpy())


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Score of a text column, 0 to 1; an empty or null text is scored by its zero measures."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(measures(column)))

    return score(text)
