"""Physical layouts of landed files, for spotting drift between months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.conform import mapped_raw_columns
from ..scope import Scope
from .bronze import bronze_files, file_schema


def schema_drift_report(spark: SparkSession, bronze_root: str, scope: Scope) -> DataFrame:
    """One row per landed file and physical column: the column as stored,
    its type as Spark reads it, and the silver column it feeds (NULL when the
    mapping drops it). Built from file footers only."""
    rows = []
    for fleet, _, _, name, path in bronze_files(scope, bronze_root):
        schema = file_schema(spark, path)
        mapped = mapped_raw_columns(schema, fleet)
        for field in schema.fields:
            rows.append((name, field.name, field.dataType.simpleString(), mapped.get(field.name)))
    return spark.createDataFrame(
        rows, "file_name string, column_name string, data_type string, silver_column string"
    )
