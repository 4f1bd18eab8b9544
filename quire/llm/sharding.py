"""Stable shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, with no
table of hash ranges. If shards are appended, each row either stays or goes to
a new shard, and no more rows move than even sizes ask for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that are numbered in one task.
RUN_ROWS = 100_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to shards - 1) of each 64-bit key.

    Each key jumps ahead through the numbers of shards at which it would have
    moved; its last move before ``shards`` is its place.
    """
    key = keys.astype(np.int64).view(np.uint64).copy()
    place, ahead = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
    moving = np.arange(len(key))
    while len(moving):
        place[moving] = ahead[moving]
        key[moving] = key[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((key[moving] >> np.uint64(33)).astype(np.float64) + 1)
        ahead[moving] = ((place[moving] + 1) * step).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return place


def shard_of(shards: int, *keys: Column | str) -> Column:
    """Shard of a row by its key columns. Equal keys share a shard; a null is a key like any other."""

    @F.arrow_udf("int")
    def placed(key: pa.Array) -> pa.Array:
        return pa.array(jump_hash(key.to_numpy(zero_copy_only=False), shards).astype(np.int32))

    return placed(F.xxhash64(*keys))


def slots(rows: DataFrame, shard: str, key: str) -> DataFrame:
    """Add ``slot``, numbering the rows of each shard from 0 without gaps.

    A shard's rows are dealt by hash into runs that are numbered one by one;
    the runs' sizes, a small table, give where each begins. So no task holds a
    whole shard. ``rows`` is read twice and should be a plain scan or stored.
    """
    runs = max(1, -(-rows.count() // RUN_ROWS))
    dealt = rows.withColumn("_run", F.pmod(F.xxhash64(F.col(key), F.lit(runs)), F.lit(runs)))
    before = Window.partitionBy(shard).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(shard, "_run").agg(F.count(F.lit(1)).alias("_size"))
        .select(shard, "_run", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(shard, "_run").orderBy(key)) - 1
    return dealt.withColumn("_place", place).join(starts, [shard, "_run"]).withColumn("slot", F.col("_start") + F.col("_place")).drop("_run", "_start", "_place")


def write_shards(rows: DataFrame, path: str, shards: int, *keys: str) -> None:
    """Write rows to one folder per shard, ``shard=0`` and so on, under a new path."""
    rows.withColumn("shard", shard_of(shards, *keys)).write.partitionBy("shard").parquet(path)
