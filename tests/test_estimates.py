"""Jobs whose results are estimates, fitted or reports, against exact values and plain recomputations."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from quire.operators import discriminant, topics as tp
from quire.plans import topics


def test_confusion_matrix_and_accuracy_count_the_predictions(spark, sf_small):
    pairs = [(r.predicted, r.actual) for r in topics.discriminant_predict(spark, sf_small).collect()]
    labels = {label for pair in pairs for label in pair}
    found = topics.confusion_matrix(spark, sf_small).collect()
    assert {(r.predicted, r.actual): r.n for r in found} == {(a, b): pairs.count((a, b)) for a in labels for b in labels} and len(found) == len(labels) ** 2
    r = topics.prediction_accuracy(spark, sf_small).first()
    assert (r.tested, r.correct) == (len(pairs), sum(a == b for a, b in pairs)) and r.accuracy == pytest.approx(r.correct / r.tested)


def test_axes_separate_the_classes_in_order(spark):
    r = np.random.default_rng(4)
    centres = {"a": (0, 0, 0), "b": (9, 0, 0), "c": (0, 3, 0)}
    rows = [(label, *(float(v) for v in r.normal(c, 1))) for label, c in centres.items() for _ in range(200)]
    params = discriminant.fit(spark.createDataFrame(rows, "label string, x double, y double, z double"), ["x", "y", "z"])
    table = {(a.axis, a.feature): (a.share, a.coefficient) for a in discriminant.axes(params, 3).collect()}
    assert {axis for axis, _ in table} == {1, 2}
    assert table[1, 1][0] > 0.8 and table[1, 1][0] + table[2, 1][0] == pytest.approx(1)
    x = np.array([row[1:] for row in rows])
    within = sum(np.cov(x[k : k + 200].T) for k in (0, 200, 400)) / 3
    directions = np.array([[table[axis, f][1] for f in (1, 2, 3)] for axis in (1, 2)])
    # Whitened directions: unit variance within classes, none shared.
    assert directions @ within @ directions.T == pytest.approx(np.eye(2), abs=1e-6)
    assert abs(directions[0, 0]) > 5 * abs(directions[0, 2]) and abs(directions[1, 1]) > 5 * abs(directions[1, 2])


def test_discriminant_of_lone_rows_has_no_covariance(spark):
    params = discriminant.fit(spark.createDataFrame([("a", 0.0), ("b", 1.0)], "label string, x double"), ["x"])
    assert {(r.kind, r.label, r.value) for r in params.collect()} == {("prior", "a", 0.5), ("prior", "b", 0.5), ("mean", "a", 0.0), ("mean", "b", 1.0), ("cov", None, None)}


def test_topic_report_holds_the_topic_tables(spark, sf_small):
    records = {r.topic: json.loads(r.json) for r in topics.topic_report_json(spark, sf_small, top=5).collect()}
    assert {k: r["prevalence"] for k, r in records.items()} == pytest.approx({r.topic: r.prevalence for r in topics.topic_prevalence(spark, sf_small).collect()})
    relevant = topics.term_relevance(spark, sf_small).filter("rank <= 5").collect()
    assert {(k, t["term"]) for k, r in records.items() for t in r["terms"]} == {(r.topic, r.term) for r in relevant}
    far = {(r.topic_a, r.topic_b): r.jsd for r in topics.topic_distances(spark, sf_small).collect()}
    assert {(k, d["topic"]): d["jsd"] for k, r in records.items() for d in r["distances"] if k < d["topic"]} == pytest.approx(far)


def test_misclassified_documents_are_the_same_without_a_broadcast(spark):
    assigned = spark.createDataFrame([(w, c, (w * c) % 3) for w in range(8) for c in range(12)] + [(99, 1, 7)], "work_id long, chapter long, topic int")
    consensus = tp.consensus(assigned.filter("work_id < 99"), ["work_id"]).unionByName(spark.createDataFrame([(99, 0, 1)], "work_id long, topic int, n long"))
    small, large = (sorted(map(str, tp.misclassified(assigned, consensus, n).select("work_id", "chapter", "topic", "other_work_id").collect())) for n in (1000, 0))
    assert small == large and "Row(work_id=99, chapter=1, topic=7, other_work_id=None)" in small


def test_discriminant_scores_blocks_of_rows_against_blocks_of_classes(spark, monkeypatch):
    rows = [(f"c{i % 50:02}", i % 50 + i // 50 / 100, float(i * 7 % 11)) for i in range(200)]
    table = spark.createDataFrame(rows, "label string, x double, y double")
    params = discriminant.fit(table, ["x", "y"])
    whole = sorted(map(tuple, discriminant.predict(table, params, ["x", "y"]).collect()))
    monkeypatch.setattr(discriminant, "ROW_BLOCK", 30)
    monkeypatch.setattr(discriminant, "CLASS_BLOCK", 7)
    cut = sorted(map(tuple, discriminant.predict(table, params, ["x", "y"]).collect()))
    assert [r[:4] for r in cut] == [r[:4] for r in whole]
    assert [r[4] for r in cut] == pytest.approx([r[4] for r in whole])
    assert all(r[0] == r[3] for r in whole)


def test_pairs_of_labels_are_made_in_all_tasks_and_not_moved(spark, sf_small):
    matrix = topics.confusion_matrix(spark, sf_small)
    assert matrix.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = matrix._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastNestedLoopJoin" in plan
