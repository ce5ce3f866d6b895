"""Running per-replicate fits: concurrently, and resumably.

Grouped aggregation fits all replicates in one job and is the default.  When
each replicate needs its own estimator run (any MLlib estimator, say), the
fits are submitted from a bounded pool of driver threads; Spark schedules
their jobs side by side on the shared executors.  Results are ordered by
replicate, so the outcome does not depend on which fit finishes first.

A replicate table written with one folder per replicate can be resumed:
finished replicates are found at the output location and only the missing
or partly written ones are computed and written again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_concurrently(
    spark: SparkSession, fit_one: Callable[[int], list[tuple]], reps: Sequence[int], parallelism: int
) -> list[tuple]:
    """Call ``fit_one(rep)`` for every replicate with at most ``parallelism``
    at a time; concatenate their rows in replicate order.  Threads inherit
    the session's job tags and local properties."""
    if parallelism < 1:
        raise ValueError(f"parallelism must be at least 1, got {parallelism}")
    reps = list(reps)
    if parallelism == 1:
        results = [fit_one(r) for r in reps]
    else:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            results = list(pool.map(inheritable_thread_target(spark)(fit_one), reps))
    rows: list[tuple] = []
    for r in results:
        rows.extend(r)
    return rows


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def completed_replicates(spark: SparkSession, output: str, rep_col: str, key_cols: Sequence[str], rows_per_rep: int) -> set[int]:
    """Replicates whose folder at ``output`` holds all their rows, each once."""
    if not _exists(spark, output):
        return set()
    try:
        written = spark.read.parquet(output)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder without any file yet
            raise
        return set()
    if rep_col not in written.columns:
        return set()
    keys = F.struct(*[F.col(c) for c in key_cols])
    done = (
        written.groupBy(rep_col)
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(keys).alias("d"))
        .where((F.col("n") == rows_per_rep) & (F.col("d") == rows_per_rep))
        .collect()
    )
    return {int(r[rep_col]) for r in done}


def write_replicates(table: DataFrame, output: str, rep_col: str) -> None:
    """Write replicate folders, replacing only the replicates in ``table``."""
    (
        table.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(rep_col)
        .parquet(output)
    )
