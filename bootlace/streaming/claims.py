"""Structured Streaming jobs over arriving claims.

Each job reads claims as a file stream, keeps its progress in a checkpoint
folder (so a stop and restart neither loses nor repeats rows), and writes a
table sink.  Aggregating jobs run in update mode and land every micro-batch's
changed groups in their own folder of the sink, keyed by batch id; writing a
batch twice (after a restart) replaces the same folder, and the current table
is the latest row per key.  That makes the sink idempotent without a
transactional table format.

Repeated claims share a ``row_id``.  Where every copy must be caught however
late it arrives, the dedup keeps all seen keys in the state store (RocksDB is
recommended at scale); where lateness is bounded, a watermark bounds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootlace.operators import resample as rs
from bootlace.sources.tables import POLICY_CLAIMS

BATCH = "batch_id"


def claim_stream(
    spark: SparkSession, folder: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Claims arriving as Parquet files in ``folder``, oldest first,
    ``files_per_batch`` at a time."""
    reader = spark.readStream.schema(POLICY_CLAIMS).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def _run(query_writer, available_now: bool = True):
    q = query_writer.trigger(availableNow=True).start() if available_now else query_writer.start()
    q.awaitTermination()
    return q


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(int(batch_id))).write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}")

    return write


def latest_rows(spark: SparkSession, sink: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current table of an update-mode sink: the newest row per key.  A
    sink that no batch has written yet is an empty table."""
    try:
        df = spark.read.parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in df.columns if c not in keys and c != BATCH]
    newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH))
    return df.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def land_distinct_claims(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each claim once to a Parquet sink, however late its copy comes.

    The file sink commits each batch exactly once through its own log.
    """
    deduped = stream.dropDuplicates(["row_id"])
    writer = deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    _run(writer.outputMode("append"))


def running_cluster_sizes(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Distinct claims per policy so far, updated every batch."""
    counts = (
        stream.select("row_id", "policyid")
        .dropDuplicates(["row_id"])
        .where(F.col("policyid").isNotNull())
        .groupBy("policyid")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(sink))
    _run(writer)


def daily_policy_stats(stream: DataFrame, sink: str, checkpoint: str, *, lateness: str = "31 days 1 second") -> None:
    """Claims per (policy, UTC day) with sum and mean of value.

    The watermark trails the largest recording time seen by ``lateness``:
    rows within it are counted (a row as old as the watermark itself is not,
    hence the extra second), older day groups are closed and leave the state
    store.  Copies share row_id and recording time, so the dedup
    state is bounded by the same watermark.
    """
    rows = (
        stream.select("row_id", "policyid", "values", "recorded_at")
        .withWatermark("recorded_at", lateness)
        .dropDuplicates(["row_id", "recorded_at"])
        .where(F.col("policyid").isNotNull() & F.col("values").isNotNull() & ~F.isnan("values"))
    )
    stats = rows.groupBy("policyid", F.window("recorded_at", "1 day").alias("day_window")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.sum("values").alias("sum_values")
    )
    out = stats.select(
        "policyid",
        # windows of a day begin at midnight UTC, whatever the session's time zone
        F.date_from_unix_date((F.unix_seconds("day_window.start") / 86400).cast("int")).alias("day"),
        "n_rows",
        "sum_values",
        (F.col("sum_values") / F.col("n_rows")).alias("mean_values"),
    )
    writer = out.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(sink))
    _run(writer)


def online_bootstrap_means(
    stream: DataFrame, sink: str, checkpoint: str, *, replicates: int = 200, seed: int = 42
) -> None:
    """Running Poisson-bootstrap sums per replicate; each usable claim's
    weight depends only on the seed, the replicate and its row_id (the draws
    of the batch bootstrap, two replicates per hash), so the final state is
    the batch bootstrap whatever the batch boundaries."""
    rows = (
        stream.select("row_id", "values")
        .dropDuplicates(["row_id"])
        .where(F.col("values").isNotNull() & ~F.isnan("values"))
    )
    sums = rs.replicate_sums(rows, "row_id", replicates, seed, {"sum_wx": F.col("values")}).withColumnRenamed(
        "n", "n_rows"
    )
    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(sink))
    _run(writer)


def bootstrap_means_table(spark: SparkSession, sink: str, replicates: int) -> DataFrame:
    cur = latest_rows(spark, sink, ["rep"], "rep int, n_rows long, sum_wx double")
    reps = spark.range(replicates).select(F.col("id").cast("int").alias("rep"))
    out = reps.join(cur, "rep", "left")
    return out.select(
        "rep",
        F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"),
        F.try_divide(F.col("sum_wx"), F.col("n_rows").cast("double")).alias("statistic"),
    ).orderBy("rep")
