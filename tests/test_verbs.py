"""Table verbs and scalar text functions against plain-Python versions of the same rules."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quire.functions.text import detect_pattern, paste, replace_first
from quire.operators import verbs
from quire.operators.tokens import tokenize_lines, tokenize_paragraphs

ROWS = [
    ("b", 3.0, 1),
    ("a", 1.0, 2),
    ("b", 5.0, 2),
    (None, 2.0, 3),
    ("c", None, 3),
    ("a", 1.0, 1),
    ("c", 0.5, None),
]
SCHEMA = "label string, x double, g int"


def _df(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def test_conditional_value_keeps_null_tests(spark):
    df = _df(spark).select("x", verbs.conditional_value(F.col("x") > 1, F.lit("hi"), F.lit("lo")).alias("v"))
    got = sorted((r.x, r.v) for r in df.collect() if r.x is not None)
    assert got == sorted((x, "hi" if x > 1 else "lo") for _, x, _ in ROWS if x is not None)
    assert [r.v for r in df.collect() if r.x is None] == [None]


def test_bucket_index_is_floor_division(spark):
    df = spark.createDataFrame([(v,) for v in [-201, -1, 0, 99, 100, 250]], "v long")
    got = [r.b for r in df.select(verbs.bucket_index("v", 100).alias("b")).orderBy("b").collect()]
    assert got == sorted(v // 100 for v in [-201, -1, 0, 99, 100, 250])


def test_encode_factor_numbers_sorted_levels(spark):
    got = {(r.label, r.label_level) for r in verbs.encode_factor(_df(spark), "label").collect()}
    levels = {v: i + 1 for i, v in enumerate(sorted({r[0] for r in ROWS if r[0] is not None}))}
    assert got == {(r[0], levels.get(r[0])) for r in ROWS}


def test_reorder_levels_by_group_mean(spark):
    df = _df(spark).filter(F.col("x").isNotNull())
    got = {(r.label, r.level) for r in verbs.reorder_levels(df, "label", "x").collect()}
    sums, counts = defaultdict(float), Counter()
    for label, x, _ in ROWS:
        if x is not None and label is not None:
            sums[label] += x
            counts[label] += 1
    order = sorted(sums, key=lambda k: (sums[k] / counts[k], k))
    want = {(label, order.index(label) + 1 if label is not None else None) for label, x, _ in ROWS if x is not None}
    assert got == want


def test_pivot_wider_fills_missing_cells(spark):
    long = spark.createDataFrame([(1, "t1", 0.5), (1, "t2", 0.5), (2, "t2", 1.0)], "id int, k string, v double")
    wide = verbs.pivot_wider(long, ["id"], "k", "v", fill=0.0)
    assert wide.columns == ["id", "t1", "t2"]
    assert sorted(tuple(r) for r in wide.collect()) == [(1, 0.5, 0.5), (2, 0.0, 1.0)]


def test_unite_and_separate_round_trip(spark):
    # Made-up titles; one holds the separator itself and one chapter is missing.
    rows = [("Emma", 3), ("Pride_and Prejudice", 12), ("Persuasion", None)]
    df = spark.createDataFrame(rows, "title string, chapter int")
    united = verbs.unite_columns(df, "document", ["title", "chapter"])
    assert sorted(r.document for r in united.collect()) == sorted(f"{t}_{'NA' if c is None else c}" for t, c in rows)
    back = verbs.separate_column(united, "document", ["title", "chapter"], types={"chapter": "int"})
    assert sorted(((r.title, r.chapter) for r in back.collect()), key=repr) == sorted(rows, key=repr)
    lone = spark.createDataFrame([("nochapter",)], "document string")
    assert [tuple(r) for r in verbs.separate_column(lone, "document", ["title", "chapter"]).collect()] == [
        ("nochapter", None)
    ]


def test_arrange_puts_nulls_last(spark):
    got = [(r.label, r.x) for r in verbs.arrange(_df(spark), "label", "x", descending=["x"]).collect()]

    def key(r):
        label, x = r
        return (label is None, label or "", x is None, -(x or 0.0))

    assert got == sorted(((r[0], r[1]) for r in ROWS), key=key)


def test_head_tail_and_slice(spark):
    df = spark.createDataFrame([(i, f"l{i}") for i in range(1, 41)], "n int, text string").repartition(4)
    assert [r.n for r in verbs.head_rows(df, [F.col("n")], 6).collect()] == list(range(1, 7))
    assert [r.n for r in verbs.tail_rows(df, ["n"], 6).collect()] == list(range(35, 41))
    assert [r.n for r in verbs.slice_rows(df, [F.col("n")], 5, 9).collect()] == list(range(5, 10))


def test_value_frequencies_leave_out_nulls(spark):
    got = {(r.label, r.n) for r in verbs.value_frequencies(_df(spark), "label").collect()}
    assert got == set(Counter(r[0] for r in ROWS if r[0] is not None).items())


def test_group_size_counts_null_keys_as_a_group(spark):
    got = sorted(((r.label, r.x, r.n) for r in verbs.group_size(_df(spark), ["label"]).collect()), key=repr)
    sizes = Counter(r[0] for r in ROWS)
    assert got == sorted(((r[0], r[1], sizes[r[0]]) for r in ROWS), key=repr)


def test_first_occurrence_is_the_minimum_row(spark):
    got = {tuple(r) for r in verbs.first_occurrence(_df(spark), ["label"], ["g"]).collect()}
    groups = defaultdict(list)
    for r in ROWS:
        groups[r[0]].append(r)

    def key(r):
        return (r[2] is not None, r[2] if r[2] is not None else 0, r[1] is not None, r[1] if r[1] is not None else 0.0)

    want = {min(rs, key=key) for rs in groups.values()}
    assert got == want


def test_scalar_text_functions(spark):
    df = spark.createDataFrame([("Chapter 1",), ("chapter x",), (None,), ("aXbXc",)], "t string")
    out = df.select(
        "t",
        detect_pattern("t", "^chapter", ignore_case=True).alias("d"),
        replace_first("t", "X", "-").alias("r"),
        paste("topic", F.lit(3), sep="_").alias("p"),
    ).collect()
    by = {r.t: r for r in out}
    assert by["Chapter 1"].d is True and by["chapter x"].d is True and by[None].d is None
    assert by["aXbXc"].r == "a-bXc" and by["Chapter 1"].r == "Chapter 1" and by[None].r is None
    assert {r.p for r in out} == {"topic_3"}


def test_line_and_paragraph_tokenizers(spark):
    text = "First line\r\nsecond line\n\n   \nThird para\nstill third\n"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "id int, text string")
    lines = [(r.id, r.line, r.text) for r in tokenize_lines(df).orderBy("id", "line").collect()]
    raw = text.replace("\r\n", "\n").split("\n")
    assert lines == [(1, i + 1, s) for i, s in enumerate(raw) if s.strip()]
    paras = [r.text for r in tokenize_paragraphs(df).orderBy("id", "paragraph").collect()]
    assert paras == ["First line\r\nsecond line", "Third para\nstill third"]


def test_box_stats_of_small_groups(spark):
    from quire.operators.topics import box_stats

    rows = [("a", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]] + [("b", 0.5), ("b", None), ("c", 2.0), ("c", 2.0), ("c", 4.0), ("c", 8.0)]
    got = {r.g: r for r in box_stats(spark.createDataFrame(rows, "g string, gamma double"), ["g"]).collect()}
    assert (got["a"].q1, got["a"].median, got["a"].q3) == (3.0, 5.0, 7.0)
    assert (got["a"].lower, got["a"].upper, got["a"].outliers) == (1.0, 8.0, 1)
    assert (got["b"].n, got["b"].q1, got["b"].median, got["b"].q3) == (1, 0.5, 0.5, 0.5)
    assert (got["c"].q1, got["c"].median, got["c"].q3) == (2.0, 3.0, 5.0)
