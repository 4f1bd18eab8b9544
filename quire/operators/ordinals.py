"""Consecutive row ids over a total order, without an unpartitioned window over the data.

``row_number()`` over a window with no partition moves every row to one
task. Instead the rows are range-partitioned on the full sort key, so each
partition holds one contiguous slice of the order and no key value can pile
up in one task (the order is unique). Each partition is sorted on its own,
and a row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the high bits, position
in the low 33 bits). The partition sizes form a table with one row per
partition, whose prefix sums give each partition's offset:

    id = start + (rows in earlier partitions) + (position in the partition)

The numbered rows are checkpointed to the shared checkpoint folder before
they are counted and joined, so both reads see the same partition contents
even if a shuffle is recomputed after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.config import ensure_checkpoint_dir

# monotonically_increasing_id keeps the row's position in its partition in
# the low 33 bits and the partition index above them.
POSITION_BITS = 33


def consecutive_ids(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str = "id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows start, start+1, ... in the given order.

    ``order`` is a list of sort expressions (``F.col(c).desc()`` and so on)
    and must be unique over the rows, or the ids of tied rows are arbitrary.
    ``partitions`` defaults to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True).withColumns(
        {
            "_part": F.shiftright("_mid", POSITION_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)),
        }
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: at most ``n`` rows, so the window and the
    # broadcast are bounded by the partition count, not by the data.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_off") + F.col("_local") + F.lit(start)).cast("long"))
        .drop("_mid", "_part", "_local", "_off")
    )
