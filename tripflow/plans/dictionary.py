"""A data dictionary of the layer tables: what each column is and holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import spec
from ..sources.catalog import LayerTables, describe_tables


def column_profile(table: DataFrame) -> DataFrame:
    """(column_name, rows, nulls, distinct_values) of every column.

    One scan turns each row into its values by column, which are counted before
    they are shuffled; a value then arrives once from each task. 0.0 and -0.0
    are one value, and text is compared exactly.
    """

    def text(field: T.StructField):
        value = F.col(field.name)
        return (value + 0.0 if isinstance(field.dataType, T.DoubleType) else value).cast("string")

    values = F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in table.schema])
    counted = table.select(F.inline(values)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )


def layer_data_dictionary(spark: SparkSession, layers: LayerTables) -> DataFrame:
    """Every column of silver and gold: its place, type and description, as the
    catalogue holds them, and how well it is filled."""
    described = describe_tables(spark, [layers.silver, layers.gold])
    frames = []
    for label, name, columns in (("silver", layers.silver, spec.SILVER_COLUMNS), ("gold", layers.gold, spec.GOLD_COLUMNS)):
        position = F.array_position(F.array(*map(F.lit, columns)), F.col("column_name")).cast("int")
        catalogue = described.where(F.col("table_name") == name).select(
            F.lit(label).alias("table_name"), "column_name", position.alias("position"), "data_type", F.col("column_comment").alias("description")
        )
        frames.append(catalogue.join(column_profile(spark.table(name)), "column_name", "left").fillna(0, ["rows", "nulls", "distinct_values"]))
    columns = ("table_name", "column_name", "position", "data_type", "description", "rows", "nulls", "distinct_values")
    return frames[0].unionByName(frames[1]).select(*columns)
