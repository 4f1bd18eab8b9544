"""Table verbs of tidy text analysis, as DataFrame plans.

These are the general steps the analyses are written in: choosing values,
factor levels, ordering categories, reshaping, splitting and joining key
columns, slicing ordered tables, group sizes and first occurrences. Plain
projections, filters and renames are DataFrame methods (``withColumns``,
``select``, ``filter``, ``isin``) and need nothing here.

Each verb keeps its work on the executors: group statistics are partial
aggregates joined back (never a window over a whole group), ordered slices
are bounded top-n plans, and level numbering uses range-partitioned ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.ordinals import consecutive_ids


def conditional_value(test: Column, yes: Column, no: Column) -> Column:
    """``yes`` where the test holds, ``no`` where it fails, null where it is null."""
    return F.when(test, yes).when(~test, no)


def bucket_index(value: Column | str, size: int) -> Column:
    """Floor division of a number by ``size`` (rounds toward minus infinity)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.floor(v / F.lit(size)).cast("long")


def encode_factor(df: DataFrame, column: str, code_col: str | None = None) -> DataFrame:
    """Add the category code of ``column``: its distinct non-null values
    numbered from 1 in binary string (or numeric) order. Null stays null.
    """
    code_col = code_col or f"{column}_level"
    levels = consecutive_ids(
        df.select(column).filter(F.col(column).isNotNull()).distinct(), [F.col(column)], id_col=code_col
    ).withColumn(code_col, F.col(code_col).cast("int"))
    return df.join(levels, column, "left")


def reorder_levels(df: DataFrame, label: str, measure: Column | str, level_col: str = "level") -> DataFrame:
    """Order the categories of ``label`` by the mean of ``measure``.

    Every row gets ``level``: 1 for the category with the smallest mean,
    ties broken by the label itself. The means are a partial aggregate per
    category, joined back on the label.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    means = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.avg(m).alias("_mean"))
    levels = consecutive_ids(means, [F.col("_mean"), F.col(label)], id_col=level_col)
    return df.join(levels.select(label, F.col(level_col).cast("int")), label, "left")


def pivot_wider(
    df: DataFrame,
    ids: Sequence[str],
    key: str,
    value: str,
    keys: Sequence | None = None,
    fill=None,
) -> DataFrame:
    """Long to wide: one row per ``ids``, one column per key value.

    ``keys`` lists the key values (the new columns) in order; when omitted
    they are the distinct keys, sorted, found with one aggregate. Each
    (ids, key) pair must occur at most once. ``fill`` replaces the cells of
    missing pairs.
    """
    if keys is None:
        found = df.agg(F.array_sort(F.collect_set(key)).alias("k")).first()["k"]
        keys = list(found)
    wide = df.groupBy(*ids).pivot(key, list(keys)).agg(F.first(value))
    new_cols = [str(k) for k in keys]
    if fill is not None:
        wide = wide.fillna(fill, subset=new_cols)
    return wide


def unite_columns(df: DataFrame, name: str, columns: Sequence[str], sep: str = "_", keep: bool = False) -> DataFrame:
    """Paste columns into one string column at the place of the first.

    Null values are written as ``NA``, as pasting them would. The inputs are
    dropped unless ``keep``.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in columns]
    united = F.concat_ws(sep, *parts).alias(name)
    out = []
    for c in df.columns:
        if c == columns[0]:
            out.append(united)
            if keep:
                out.append(F.col(c))
        elif keep or c not in columns:
            out.append(F.col(c))
    return df.select(*out)


def separate_column(
    df: DataFrame,
    column: str,
    into: Sequence[str],
    sep: str = "_",
    types: dict[str, str] | None = None,
    keep: bool = False,
) -> DataFrame:
    """Split a string column at its last ``len(into) - 1`` separators.

    The leading piece keeps any earlier separators, so a title holding the
    separator survives whole. A value with too few separators puts its whole
    text in the first column and null in the rest. ``types`` casts pieces
    with ``try_cast``, so a piece that does not parse becomes null.
    """
    if len(into) < 2:
        raise ValueError("into needs at least two names")
    # Greedy groups: the first takes all it can, so the splits fall on the
    # last separators. A backslash before a non-alphanumeric character makes
    # it literal in Java regular expressions.
    quoted = "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)
    pattern = "(?s)^(.*)" + (quoted + "(.*)") * (len(into) - 1) + "$"
    c = F.col(column)
    ok = c.rlike(pattern)
    exprs = [F.when(ok, F.regexp_extract(c, pattern, 1)).otherwise(c)]
    exprs += [F.when(ok, F.regexp_extract(c, pattern, i)) for i in range(2, len(into) + 1)]
    types = types or {}
    pieces = [(e.try_cast(types[n]) if n in types else e).alias(n) for e, n in zip(exprs, into)]
    rest = [F.col(x) for x in df.columns if keep or x != column]
    return df.select(*rest, *pieces)


def arrange(df: DataFrame, *keys: str, descending: Sequence[str] = ()) -> DataFrame:
    """Sort on several keys, nulls last in either direction."""
    return df.orderBy(*[F.desc_nulls_last(k) if k in descending else F.asc_nulls_last(k) for k in keys])


def head_rows(df: DataFrame, order: Sequence[Column], n: int = 6) -> DataFrame:
    """The first n rows in the given order (a bounded top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def tail_rows(df: DataFrame, order: Sequence[str], n: int = 6) -> DataFrame:
    """The last n rows by ascending ``order`` columns, returned in that order.

    The top n of the reversed order is taken (a bounded top-n) and sorted
    back.
    """
    last = df.orderBy(*[F.desc_nulls_first(x) for x in order]).limit(n)
    return last.orderBy(*[F.asc_nulls_last(x) for x in order])


def slice_rows(df: DataFrame, order: Sequence[Column], a: int, b: int) -> DataFrame:
    """Rows a to b inclusive, counted from 1, in the given order."""
    if not 1 <= a <= b:
        raise ValueError("need 1 <= a <= b")
    return df.orderBy(*order).offset(a - 1).limit(b - a + 1)


def value_frequencies(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """One-way frequency table of a column, leaving out nulls."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def group_size(df: DataFrame, by: Sequence[str], name: str = "n") -> DataFrame:
    """Each row with the number of rows of its group.

    The sizes are a partial aggregate joined back on the keys, so a group
    holding a third of all rows is counted across all tasks instead of being
    gathered into one window task. Null keys form a group of their own.
    """
    if not by:
        raise ValueError("group_size needs at least one key")
    keys = [f"_k{i}" for i in range(len(by))]
    sizes = df.groupBy(*[F.col(c).alias(k) for c, k in zip(by, keys)]).agg(F.count(F.lit(1)).alias(name))
    # Null is a group of its own, so the keys are matched null-safely.
    cond = [df[c].eqNullSafe(sizes[k]) for c, k in zip(by, keys)]
    return df.join(sizes, cond, "left").drop(*keys)


def first_occurrence(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each group by ``order`` (ascending), ties broken by
    the remaining columns, so the pick never depends on the input layout.

    ``min`` of a struct is a partial aggregate: each task keeps one row per
    group before the shuffle.
    """
    rest = [c for c in df.columns if c not in by and c not in order]
    picked = df.groupBy(*by).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return picked.select(*by, *[F.col(f"_first.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)
