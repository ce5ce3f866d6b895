"""Headed CSV exports read back with correct types and untouched text.

Quoted text is taken exactly as written: leading and trailing spaces, case
and Unicode form are kept, a doubled quote is one quote, an empty quoted
field is the empty string and an empty unquoted field is NULL.  Line ends
may be CRLF and the last line may lack one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# No field holds this character, so only empty *unquoted* fields become NULL.
_NO_NULL_TOKEN = "\u0000"


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TOKEN)
        .option("emptyValue", "")
        .option("nanValue", "NaN")
        .option("mode", "FAILFAST")
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read with a declared schema."""
    return _reader(spark).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, expected: T.StructType | None = None) -> DataFrame:
    """Read inferring types from the data, then widen to ``expected`` where
    given (inferred INT to BIGINT, say, or the types of an empty file)."""
    df = _reader(spark).option("inferSchema", True).csv(path)
    if expected is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in expected.fields])
