"""Linear discriminant analysis on topic features.

Fitting is three Spark aggregates over the training rows: class counts,
class means and per-class population covariances, combined into priors and
the pooled within-class covariance. Only the features x features matrices
reach the driver, where NumPy takes the pseudo-inverse. The classes stay in a
table, however many there are: prediction scores blocks of rows against blocks of
classes and keeps the best of the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows and classes that meet in one group at most, about.
ROW_BLOCK = 8192
CLASS_BLOCK = 8192
# Rows that are scored at once: their scores stay in the processor's cache.
ROWS_AT_ONCE = 16
# Eigenvalues below this fraction of the largest count as zero.
PINV_TOLERANCE = 1e-10

# What a block of classes adds to a row.
_BEST = StructType().add("_label", "string").add("_score", "double").add("_total", "double")

PARAM_SCHEMA = "kind string, label string, i int, j int, value double"


def fit(train: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """Priors, class means and pooled covariance in long form.

    Rows: ('prior', label, null, null, share), ('mean', label, i, null, mean),
    ('cov', null, i, j, value) with i, j counted from 1.
    """
    p = len(features)
    pairs = [(a, b) for a in range(p) for b in range(p)]
    per_class = train.groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f).alias(f"m{a}") for a, f in enumerate(features)],
        *[F.covar_pop(features[a], features[b]).alias(f"c{a}_{b}") for a, b in pairs],
    )
    rows, classes = per_class.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # With one row in every class nothing is left to estimate a covariance from.
    freedom = F.lit(rows - classes or None).cast("double")
    priors = per_class.select(
        F.lit("prior").alias("kind"),
        "label",
        F.lit(None).cast("int").alias("i"),
        F.lit(None).cast("int").alias("j"),
        (F.col("n") / F.lit(float(rows))).alias("value"),
    )
    means = per_class.select(
        F.lit("mean").alias("kind"),
        "label",
        F.inline(F.array(*[F.struct(F.lit(a + 1).alias("i"), F.col(f"m{a}").alias("value")) for a in range(p)])),
    ).select("kind", "label", "i", F.lit(None).cast("int").alias("j"), "value")
    pooled = per_class.agg(
        *[
            (F.sum(F.col("n") * F.col(f"c{a}_{b}")) / freedom).alias(f"c{a}_{b}")
            for a, b in pairs
        ]
    )
    cov = pooled.select(
        F.lit("cov").alias("kind"),
        F.lit(None).cast("string").alias("label"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a + 1).alias("i"), F.lit(b + 1).alias("j"), F.col(f"c{a}_{b}").alias("value"))
                    for a, b in pairs
                ]
            )
        ),
    )
    return priors.unionByName(means).unionByName(cov)


def _covariance(params: DataFrame, n_features: int) -> np.ndarray:
    """The pooled covariance, features x features numbers."""
    cov = np.zeros((n_features, n_features))
    for r in params.filter(F.col("kind") == "cov").collect():
        cov[r["i"] - 1, r["j"] - 1] = r["value"]
    return cov


def _classes(params: DataFrame, n_features: int) -> DataFrame:
    """One row per class: label, prior and its mean of each feature (m0, m1, ...)."""
    value = lambda found: F.max(F.when(found, F.col("value")))
    return params.filter(F.col("kind") != "cov").groupBy("label").agg(
        value(F.col("kind") == "prior").alias("prior"),
        *[value((F.col("kind") == "mean") & (F.col("i") == a + 1)).alias(f"m{a}") for a in range(n_features)],
    )


def pseudo_inverse(s: np.ndarray, tol: float = PINV_TOLERANCE) -> np.ndarray:
    """Pseudo-inverse of a symmetric matrix, dropping eigenvalues below tol x the largest."""
    vals, vecs = np.linalg.eigh((s + s.T) / 2)
    top = vals.max() if vals.size else 0.0
    keep = vals > tol * top
    inv = np.zeros_like(vals)
    inv[keep] = 1.0 / vals[keep]
    return (vecs * inv) @ vecs.T


def predict(test: DataFrame, params: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``predicted`` (highest score, ties to the smaller label) and its ``posterior``.

    Class c scores x . S+ mu_c - mu_c . S+ mu_c / 2 + ln pi_c; posteriors are
    the softmax of the scores.
    """
    p = range(len(features))
    s_inv = pseudo_inverse(_covariance(params, len(features)))
    weight = {a: sum((F.col(f"m{b}") * float(s_inv[b, a]) for b in p), F.lit(0.0)) for a in p}
    shift = F.log("prior") - sum((weight[a] * F.col(f"m{a}") for a in p), F.lit(0.0)) / 2
    classes = _classes(params, len(features)).select("label", shift.alias("b"), *[weight[a].alias(f"a{a}") for a in p])
    blocks = max(1, -(-params.filter(F.col("kind") == "prior").count() // CLASS_BLOCK))
    parts = max(1, -(-test.count() // ROW_BLOCK))

    def dealt(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>")).alias(name)

    # Every part of the rows meets every block of the classes, so no task holds all of either.
    rows = test.withColumn("_row", F.monotonically_increasing_id())
    rows = rows.select("*", F.pmod(F.xxhash64("_row"), F.lit(parts)).alias("_part"), dealt("_block", blocks))
    classes = classes.select("*", F.pmod(F.xxhash64("label"), F.lit(blocks)).alias("_block"), dealt("_part", parts))
    best = StructType([*rows.drop("_part", "_block").schema, *_BEST])
    met = rows.groupBy("_part", "_block").cogroup(classes.groupBy("_part", "_block")).applyInArrow(_best_classes(features), best)

    first = F.min_by(F.struct("_label", "_score"), F.struct(-F.col("_score"), "_label"))
    merged = met.groupBy("_row", *test.columns).agg(
        first.alias("_best"), F.collect_list(F.struct("_score", "_total")).alias("_s")
    )
    total = F.aggregate("_s", F.lit(0.0), lambda acc, c: acc + c["_total"] * F.exp(c["_score"] - F.col("_best._score")))
    return merged.select(*test.columns, F.col("_best._label").alias("predicted"), (1 / total).alias("posterior"))


def _best_classes(features: Sequence[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score rows against a block of classes: adds each row's best class, its score and the sum of all relative to it."""

    def best(rows: pa.Table, classes: pa.Table) -> pa.Table:
        rows = rows.drop_columns(["_part", "_block"])
        if not len(classes):
            rows = rows.slice(0, 0)
        # In the order of the labels, the first of equal scores is the smaller label's.
        classes = classes.sort_by("label")
        shift, weights = classes["b"].to_numpy(), [classes[f"a{a}"].to_numpy() for a in range(len(features))]
        x = [rows[f].to_numpy() for f in features]
        at, top, total = np.zeros(len(rows), np.int64), np.zeros(len(rows)), np.zeros(len(rows))
        for start in range(0, len(rows), ROWS_AT_ONCE):
            now = slice(start, start + ROWS_AT_ONCE)
            scores = np.broadcast_to(shift, (len(at[now]), len(shift)))
            for values, weight in zip(x, weights):
                scores = scores + values[now, None] * weight
            at[now] = scores.argmax(axis=1)
            top[now] = scores.max(axis=1)
            total[now] = np.exp(scores - top[now, None]).sum(axis=1)
        found = [classes["label"].take(pa.array(at)), pa.array(top), pa.array(total)]
        for field, column in zip(_BEST, found):
            rows = rows.append_column(field.name, column)
        return rows

    return best


def axes(params: DataFrame, n_features: int) -> DataFrame:
    """Discriminant directions: eigenvectors of the between-class covariance after whitening.

    Returns (axis, share, feature, coefficient) where ``share`` is the axis's
    part of the between-class variance.
    """
    spark = params.sparkSession
    cov, classes = _covariance(params, n_features), _classes(params, n_features)
    count, *centre = classes.agg(F.count(F.lit(1)), *[F.sum(F.col("prior") * F.col(f"m{a}")) for a in range(n_features)]).first()
    dev = [F.col(f"m{a}") - F.lit(c) for a, c in enumerate(centre)]
    sums = classes.agg(*[F.sum(F.col("prior") * x * y) for x in dev for y in dev]).first()
    between = np.array(sums, float).reshape(n_features, n_features)
    vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
    keep = vals > PINV_TOLERANCE * (vals.max() if vals.size else 0.0)
    whiten = (vecs[:, keep] / np.sqrt(vals[keep])) @ vecs[:, keep].T
    evals, evecs = np.linalg.eigh(whiten @ between @ whiten)
    order = np.argsort(evals)[::-1]
    evals = np.clip(evals[order], 0.0, None)
    directions = whiten @ evecs[:, order]
    total = evals.sum()
    rank = min(count - 1, int(keep.sum()))
    rows = []
    for ax in range(rank):
        share = float(evals[ax] / total) if total > 0 else math.nan
        vec = directions[:, ax]
        sign = 1.0 if vec[np.argmax(np.abs(vec))] >= 0 else -1.0
        for f in range(n_features):
            rows.append((ax + 1, share, f + 1, float(sign * vec[f])))
    return spark.createDataFrame(rows, "axis int, share double, feature int, coefficient double")
