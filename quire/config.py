"""Where jobs keep the tables, models and checkpoints they write.

Jobs write to shared storage only: ``spark.quire.output.dir`` when set, else
a ``quire`` folder under the session's ``spark.checkpoint.dir``, else under
the SQL warehouse folder. A cluster sets these to a distributed file system;
nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.quire.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(WAREHOUSE_DIR_KEY)
        root = base.rstrip("/") + "/quire"
    return root.rstrip("/")


def job_dir(spark: SparkSession, tables_dir: str) -> str:
    """Output folder for jobs over one input folder.

    Each input folder gets its own subfolder, so runs over different inputs
    never overwrite each other's tables.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make RDD-level checkpoints (used by iterative MLlib fits) go to the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or (shared_root(spark) + "/checkpoints")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write a table that later steps read several times, and read it back.

    It lies in the session's checkpoint folder, so it outlives any executor.
    Unlike a checkpointed plan, which keeps the size guessed from its joins,
    the written table has a known size: loops can go on without the guesses
    multiplying, and small tables are broadcast.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
