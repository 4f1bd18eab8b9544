"""Exact top-k search by inner product over a vector-approximation file.

The file holds one byte for each component of a vector: the cell of its column
that the value lies in. One product of queries and cells bounds every score from
below and above. The exact vectors are then read by id, only for the pairs that
can be among a query's best: first those of the highest bounds, then those whose
bound still reaches the k-th best score found.

Of equal vectors, only the few of the smallest ids can be in an answer, so large
groups of copies are cut down before anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.storage import stored

CELLS = 256
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
# Queries whose bounds with a block are held at once.
ROWS_AT_ONCE = 128
# Most blocks that one task takes in a large search, so that queries are not copied too often.
BLOCKS_A_TASK = 128


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The lists of a column as rows of ``width`` numbers, cut or filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, fits = np.repeat(np.arange(len(column)), sizes), place < width
    out = np.zeros((len(column), width), np.int64)
    out[row[fits], place[fits]] = column.flatten().to_numpy()[fits]
    return out


def bounded(queries: np.ndarray, own: np.ndarray, cells: np.ndarray, ids: np.ndarray, low: np.ndarray, step: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Vectors of a block that can be among the ``k`` best of a query: query row, vector row, least and most score.

    A value in cell c of its column lies from ``low + c * step`` to one below
    the next cell. A query never meets its own id.
    """
    queries = queries.astype(np.float64)
    score = (queries @ low)[:, None] + (queries * step) @ cells.T.astype(np.float64)
    below, above = np.minimum(queries, 0) @ (step - 1), np.maximum(queries, 0) @ (step - 1)
    score[own[:, None] == ids[None, :]] = -np.inf
    enough = np.partition(score, -k, axis=1)[:, -k] + below if len(ids) >= k else np.full(len(queries), -np.inf)
    row, at = np.nonzero((score + above[:, None] >= enough[:, None]) & (score > -np.inf))
    return row, at, score[row, at] + below[row], score[row, at] + above[row]


def likely_pairs(held: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Pairs (query, vector, least, most) of row keys that can be among a query's ``k`` best, by their bounds alone.

    Both tables have key, vec_id and embedding, and ``key`` tells rows apart.
    """
    spark = held.sparkSession
    limits = held.select(F.posexplode("embedding")).groupBy("pos").agg(F.min("col"), F.max("col"), F.count(F.lit(1))).orderBy("pos").collect()
    if not limits:
        return spark.createDataFrame([], "query long, vector long, least long, most long")
    width = len(limits)
    # Zero stands for a missing component, so it has a cell in every column.
    low, high = (np.array([f(0, row[c]) for row in limits], np.float64) for f, c in ((min, 1), (max, 2)))
    step = (high - low) // CELLS + 1
    blocks = -(-limits[0][3] // BLOCK_VECTORS)
    tasks = max(min(blocks, 4 * spark.sparkContext.defaultParallelism), blocks // BLOCKS_A_TASK)

    def approximated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                cells = ((matrix(part.column("embedding"), width) - low) // step).astype(np.uint8)
                yield as_block(part, cells)

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_QUERIES):
                part = batch.slice(start, BLOCK_QUERIES)
                yield as_block(part, matrix(part.column("embedding"), width).astype(np.int32))

    def as_block(part: pa.RecordBatch, rows: np.ndarray) -> pa.RecordBatch:
        keys, ids = (part.column(c).to_numpy().tobytes() for c in ("key", "vec_id"))
        return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (keys, ids, rows.tobytes())], ["keys", "ids", "rows"])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                q_keys, q_ids, v_keys, v_ids = (np.frombuffer(batch.column(c)[n].as_py(), np.int64) for c in ("q_keys", "q_ids", "keys", "ids"))
                queries = np.frombuffer(batch.column("q_rows")[n].as_py(), np.int32).reshape(-1, width)
                cells = np.frombuffer(batch.column("rows")[n].as_py(), np.uint8).reshape(-1, width)
                for start in range(0, len(queries), ROWS_AT_ONCE):
                    some = slice(start, start + ROWS_AT_ONCE)
                    row, at, least, most = bounded(queries[some], q_ids[some], cells, v_ids, low, step, k)
                    columns = (q_keys[some][row], v_keys[at], least.astype(np.int64), most.astype(np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "vector", "least", "most"])

    block = "keys binary, ids binary, rows binary"
    file = held.repartition(max(1, min(blocks, tasks))).mapInArrow(approximated, block).withColumn("task", F.pmod(F.xxhash64("keys"), F.lit(tasks)))
    # Every block of the stated queries goes to every task, which holds its own part of the file.
    copies = asked.coalesce(1 + blocks // BLOCKS_A_TASK).mapInArrow(in_blocks, block).toDF("q_keys", "q_ids", "q_rows")
    copies = copies.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)).cast("array<long>")))
    met = file.repartition(tasks, "task").join(copies.repartition(tasks, "task"), "task").drop("task")
    found = stored(met.mapInArrow(scanned, "query long, vector long, least long, most long"))
    sure = found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("least")))).filter(F.col("n") == k)
    sure = sure.select("query", F.col("least").alias("enough"))
    return found.join(sure, "query", "left").filter(F.col("enough").isNull() | (F.col("most") >= F.col("enough"))).drop("enough")


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best scores of each query: (query_id, rank, vec_id, score).

    Both tables have ``vec_id`` and ``embedding``, an array of 32-bit whole
    numbers (products below 2 ** 53). All are compared with all, but for the
    same id; ties go to the smaller id. Where lengths differ, missing components
    count as 0. Rows without an id or a vector take no part, a row that comes
    twice counts once, and an id with several vectors is found by each of them.
    """

    def sound(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<int>").alias("embedding"))
        return rows.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0))

    def keyed(rows: DataFrame) -> DataFrame:
        return stored(rows.withColumn("key", F.monotonically_increasing_id()))

    # A query's own id is one of the copies, so one more than k can be needed.
    copy = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    held = keyed(sound(vectors).withColumn("copy", copy).filter(F.col("copy") <= k + 1).dropDuplicates(["vec_id", "embedding"]).drop("copy"))
    asked = keyed(sound(queries).dropDuplicates(["vec_id", "embedding"]))

    def read(pairs: DataFrame) -> DataFrame:
        """The exact scores of pairs."""
        product = F.zip_with("embedding", "asked", lambda x, y: F.coalesce(x.cast("long") * y, F.lit(0).cast("long")))
        return (
            pairs.select("query", "vector")
            .join(held.select(F.col("key").alias("vector"), "vec_id", "embedding"), "vector")
            .join(asked.select(F.col("key").alias("query"), F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked")), "query")
            .select("query", "query_id", "vec_id", F.aggregate(product, F.lit(0).cast("long"), lambda x, y: x + y).alias("score"))
        )

    by_bound = Window.partitionBy("query").orderBy(F.desc("most"), "vector")
    likely = stored(likely_pairs(held, asked, k).withColumn("turn", F.row_number().over(by_bound)))
    first = stored(read(likely.filter(F.col("turn") <= 2 * k)))
    reached = first.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))).filter(F.col("n") == k)
    rest = likely.filter(F.col("turn") > 2 * k).join(reached.select("query", F.col("score").alias("kth")), "query").filter(F.col("most") >= F.col("kth"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = first.unionByName(read(rest)).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
