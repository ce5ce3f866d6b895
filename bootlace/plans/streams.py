"""The streaming claim jobs run over a claims table read as a file stream.

Each call makes a fresh sink and checkpoint under the session's work folder,
processes everything available (``availableNow``) and returns the sink's
current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bootlace.session import new_path
from bootlace.sources.tables import table_path
from bootlace.streaming import claims as sc

def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_path(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def _stream(spark: SparkSession, data_dir: str, source: str | None) -> DataFrame:
    """The claims table in ``data_dir``, one file or a folder of them, as a
    stream, or every Parquet file of the ``source`` folder in arrival order."""
    if source:
        return sc.claim_stream(spark, source, files_per_batch=1)
    path = table_path(data_dir, "policy_claims")
    # a file stream takes a single file only as the match of a pattern
    return sc.claim_stream(spark, f"{path[:-1]}[{path[-1]}]")


def stream_distinct_claims(spark: SparkSession, data_dir: str, *, source: str | None = None) -> DataFrame:
    sink, ckpt = _paths(spark, "stream_dedup")
    sc.land_distinct_claims(_stream(spark, data_dir, source), sink, ckpt)
    return spark.read.parquet(sink)


def stream_cluster_sizes(spark: SparkSession, data_dir: str, *, source: str | None = None) -> DataFrame:
    sink, ckpt = _paths(spark, "stream_cluster_sizes")
    sc.running_cluster_sizes(_stream(spark, data_dir, source), sink, ckpt)
    return sc.latest_rows(spark, sink, ["policyid"], "policyid long, n_rows long")


def stream_daily_stats(spark: SparkSession, data_dir: str, *, source: str | None = None) -> DataFrame:
    sink, ckpt = _paths(spark, "stream_daily_stats")
    sc.daily_policy_stats(_stream(spark, data_dir, source), sink, ckpt)
    return sc.latest_rows(
        spark, sink, ["policyid", "day"], "policyid long, day date, n_rows long, sum_values double, mean_values double"
    )


def stream_bootstrap_means(
    spark: SparkSession, data_dir: str, *, replicates: int = 200, seed: int = 42, source: str | None = None
) -> DataFrame:
    sink, ckpt = _paths(spark, "stream_bootstrap")
    stream = _stream(spark, data_dir, source)
    sc.online_bootstrap_means(stream, sink, ckpt, replicates=replicates, seed=seed)
    return sc.bootstrap_means_table(spark, sink, replicates)
