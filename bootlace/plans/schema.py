"""Column listing of the input tables, as the jobs print it before fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bootlace.sources.tables import SCHEMAS, table_path


def table_columns(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """(table_name, position, column_name, data_type) of each table as stored.

    The schema comes from the Parquet footers; no data is read.
    """
    rows = []
    for name in tables or list(SCHEMAS):
        schema = spark.read.parquet(table_path(data_dir, name)).schema
        for i, field in enumerate(schema.fields, start=1):
            rows.append((name.lower(), i, field.name, field.dataType.simpleString().lower()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
