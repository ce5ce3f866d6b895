"""Declared schemas and readers for the resampling tables.

Reading with a declared schema skips the inference pass and pins types, so a
job fails fast on a malformed file instead of fitting on a wrong type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POLICY_CLAIMS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("policyid", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("values", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

SKEWDATA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("values", T.DoubleType()),
    ]
)

SIMDATA = T.StructType(
    [T.StructField("sim_id", T.LongType()), T.StructField("y_tweedie1", T.DoubleType())]
    + [T.StructField(c, T.IntegerType()) for c in ("ind1", "ind2")]
    + [T.StructField(c, T.DoubleType()) for c in ("x1", "x2", "x3", "x4", "x5", "x6", "x7", "x8", "log_ga1", "log_ga2")]
)

BIKE_DAYS = T.StructType(
    [
        T.StructField("instant", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("dteday", T.DateType()),
    ]
    + [
        T.StructField(c, T.IntegerType())
        for c in ("season", "yr", "mnth", "holiday", "weekday", "workingday", "weathersit")
    ]
    + [T.StructField(c, T.DoubleType()) for c in ("temp", "atemp", "hum", "windspeed")]
    + [T.StructField(c, T.IntegerType()) for c in ("casual", "registered", "cnt")]
)

DIGITS = T.StructType(
    [
        T.StructField("digit_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "policy_claims": POLICY_CLAIMS,
    "skewdata": SKEWDATA,
    "simdata": SIMDATA,
    "bike_days": BIKE_DAYS,
    "digits": DIGITS,
}

# Row key of each table; rows that share it are copies of one record.
ROW_KEYS: dict[str, str] = {
    "policy_claims": "row_id",
    "skewdata": "row_id",
    "simdata": "sim_id",
    "bike_days": "instant",
    "digits": "digit_id",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, sized by the operator for the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Hash-partition on ``key`` into the session's shuffle partition count.

    Used before a step that multiplies rows (one copy per replicate): the
    explicit count stops adaptive execution from merging a small input into
    one partition, which would leave the B-fold work to a single task.
    """
    keys = [key] if isinstance(key, str) else key
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key value.

    Rows sharing a key are exact copies, so keeping any one is right.  The
    rows are hash-partitioned on the key first; the dedup reuses that
    partitioning, and later replicate work runs over all shuffle partitions.
    """
    return spread(df, key).dropDuplicates([key])


def is_number(c: str) -> F.Column:
    """Non-NULL and not NaN."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col)


def all_present(cols: list[str], numeric: list[str] | None = None) -> F.Column:
    """All columns non-NULL, and the numeric ones also not NaN."""
    numeric = numeric or []
    cond = F.lit(True)
    for c in cols:
        cond = cond & (is_number(c) if c in numeric else F.col(c).isNotNull())
    return cond
