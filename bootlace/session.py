"""Session helpers: a shared work folder for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Folder for intermediate tables, streaming state and job outputs.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``
    (or the context's checkpoint folder).  When neither is set, a local session
    gets a fresh local folder, registered as the checkpoint folder; on a cluster
    that is an error, as executors could not read each other's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    base = tempfile.mkdtemp(prefix="bootlace-")
    sc.setCheckpointDir(base)
    return base


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing location under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the work root and read it back: later steps start
    from files that outlive any executor."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep a narrow input in memory (spilling to disk) while several passes
    read it, and release it afterwards.  A lost block is recomputed from the
    plan, whose draws are deterministic."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
