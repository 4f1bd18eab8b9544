"""Line order, chapters and paragraphs on small hand-built tables."""

from __future__ import annotations

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from quire.functions.text import CHAPTER_LOOSE, CHAPTER_STRICT
from quire.operators import concordance
from quire.operators.lines import add_chapters, annotate_lines, latest_copies, number_lines, paragraph_lines, total_before
from quire.plans import documents

# (work, line_id, text, strict chapter, loose chapter)
LINES = [
    (1, 1, "A Tale", 0, 0),
    (1, 2, "", 0, 0),
    (1, 3, "CHAPTER I", 1, 1),
    (1, 4, "Miss Ada was happy, happy and good.", 1, 1),
    (1, 5, "Ada's cat was _angry_ in 1815.", 1, 1),
    (1, 6, "Chapter 2", 2, 2),
    (1, 7, "The angry cat was not happy.", 2, 2),
    (2, 1, "Chapter One", 0, 1),
    (2, 2, "The sea, the dark sea.", 0, 1),
    (2, 3, None, 0, 1),
    (2, 4, "chapter is a word", 1, 2),
]


def _lines(spark):
    rows = [(w * 1000 + i, w, t) for w, i, t, _, _ in LINES]
    return spark.createDataFrame(rows, "line_id bigint, work_id bigint, text string")


def test_chapters_strict_and_loose(spark):
    for pattern, col in [(CHAPTER_STRICT, 3), (CHAPTER_LOOSE, 4)]:
        got = {
            (r.work_id, r.line_id % 1000): r.chapter
            for r in annotate_lines(_lines(spark), pattern).collect()
        }
        want = {(w, i): row[col] for row in LINES for w, i in [(row[0], row[1])]}
        assert got == want


def test_numbering_matches_a_window_across_blocks(spark):
    """With one-bit blocks every line sits in its own small block, so offsets carry the order."""
    import random

    rnd = random.Random(7)
    rows = []
    for work in (1, 2, 3):
        ids = rnd.sample(range(10_000), 300)
        for i in ids:
            text = "Chapter 1" if rnd.random() < 0.05 else ("" if rnd.random() < 0.2 else "word")
            rows.append((i * 10 + work, work, text))
    df = spark.createDataFrame(rows, "line_id bigint, work_id bigint, text string").repartition(7)
    got = annotate_lines(df, CHAPTER_STRICT, block_bits=3).select("line_id", "linenumber", "chapter")
    w = Window.partitionBy("work_id").orderBy("line_id")
    want = df.select(
        "line_id",
        F.row_number().over(w).alias("linenumber"),
        F.sum(F.col("text").rlike("(?i)^chapter [\\divxlc]").cast("long")).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        ).alias("chapter"),
    )
    assert sorted(got.collect()) == sorted(want.collect())
    numbered = number_lines(df, block_bits=2).select("line_id", "linenumber")
    assert sorted(numbered.collect()) == sorted(want.select("line_id", "linenumber").collect())


def test_paragraphs_span_blocks(spark):
    texts = ["a", "b", "", "c", " \t", None, "d", "e", "f", "", "g"]
    rows = [(i, 1, t) for i, t in enumerate(texts, start=1)]
    df = number_lines(spark.createDataFrame(rows, "line_id bigint, work_id bigint, text string"), block_bits=1)
    got = sorted((r.line_id, r.paragraph) for r in paragraph_lines(df, block_bits=1).collect())
    assert got == [(1, 1), (2, 1), (4, 2), (7, 3), (8, 3), (9, 3), (11, 4)]


def test_latest_copy_wins_whatever_the_order(spark):
    rows = [
        (1, 1, "old", "2024-01-01 00:00:00"),
        (1, 1, "new\r", "2024-02-01 00:00:00"),
        (1, 1, "new\r", "2024-02-01 00:00:00"),
        (2, 1, None, "2024-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, work_id bigint, text string, loaded_at string").withColumn(
        "loaded_at", F.to_timestamp("loaded_at")
    )
    got = {r.line_id: r.text for r in latest_copies(df.repartition(3)).collect()}
    assert got == {1: "new\r", 2: None}


def test_ingest_splits_clean_and_quarantined_lines_in_one_table(spark, sf_small):
    from quire.config import job_dir
    from quire.operators.lines import split_catalogued
    from quire.plans.corpus import load_book_lines
    from quire.sources.tables import Tables

    from conftest import rows_of_spark

    clean = load_book_lines(spark, sf_small)
    t = Tables(spark, sf_small)
    kept, held = split_catalogued(latest_copies(t.book_lines()), t.works_raw())
    cols = ["line_id", "work_id", "text", "loaded_at"]
    assert rows_of_spark(clean) == rows_of_spark(kept.select(*cols))
    stored = spark.read.parquet(f"{job_dir(spark, sf_small)}/ingested_lines")
    quarantined = stored.filter(F.col("status") == "quarantine").select(*cols)
    assert rows_of_spark(quarantined) == rows_of_spark(held.select(*cols))


def test_lines_delivered_once_are_not_grouped(spark, monkeypatch):
    rows = [(i, 1, f"line {i}", day) for i in range(40) for day in ([1, 2] if i % 10 == 0 else [1])] + [(None, 1, "a", 1), (None, 1, "b", 2)]
    df = spark.createDataFrame(rows, "line_id bigint, work_id bigint, text string, day int").selectExpr(
        "line_id", "work_id", "text", "timestamp_seconds(day) AS loaded_at"
    )
    got = latest_copies(df)
    # One branch of the plan has no aggregate: its rows stay where they are.
    assert "Union" in got._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr("quire.operators.lines.RESENT_SENT", 0)
    assert sorted(got.collect(), key=str) == sorted(latest_copies(df).collect(), key=str)
    assert got.count() == 41


def test_chapters_without_line_numbers_are_the_same(spark):
    rows = [(i * 3, i % 2, "Chapter 1" if i % 7 == 0 else None if i % 5 == 0 else "text") for i in range(200)]
    df = spark.createDataFrame(rows, "line_id bigint, work_id bigint, text string")
    columns = ["line_id", "work_id", "text", "chapter"]
    for bits in (2, 5, 12):
        got = add_chapters(df, CHAPTER_STRICT, bits).select(*columns)
        assert sorted(got.collect(), key=str) == sorted(annotate_lines(df, CHAPTER_STRICT).select(*columns).collect(), key=str)


def test_contexts_place_words_without_moving_texts(spark, monkeypatch):
    moved = []

    def placed(lines, *rest):
        moved.append(lines.columns)
        return total_before(lines, *rest)

    monkeypatch.setattr(concordance, "total_before", placed)
    texts = ["well, Miss", None, "", "Ada did not", "miss him"]
    rows = [(1, i, i + 1, 0, text) for i, text in enumerate(texts)] + [(2, 9, 1, 0, "miss")]
    lines = spark.createDataFrame(rows, "work_id long, line_id long, linenumber long, chapter long, text string")
    found = concordance.keyword_contexts(lines, ["Miss"], width=2).collect()
    assert sorted((r.work_id, r.linenumber, r.pos, r.before, r.after) for r in found) == [
        (1, 1, 2, "well", "ada did"), (1, 5, 1, "did not", "him"), (2, 1, 1, "", ""),
    ]
    assert moved == [["work_id", "line_id", "size"]]


def test_folds_are_drawn_without_counting_words(spark, sf_small):
    plan = documents.assign_folds(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(work_id#[^)]*word#", plan)
