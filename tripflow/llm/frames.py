"""Shared helpers: reading the tables, storing results, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import new_run_folder

# A word is a run of anything but the space and \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df`` written to the cluster's shared folder and read
    back: they are computed once and survive lost executors."""
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_running_total(rows: DataFrame, value: Column, order: str, name: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows by ``order``.

    ``order`` is a column of 64-bit hashes. Its top twelve bits deal the rows
    into slices of about equal size, so no task sorts a whole group: a window
    sums inside each slice, and the totals of the earlier slices, at most
    4,096 a group, are added. Rows with equal hashes follow one another in
    any order.
    """
    sliced = rows.withColumn("_slice", F.shiftright(order, 52)).withColumn("_value", value)
    earlier = Window.partitionBy(*within).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(*within, "_slice")
        .agg(F.sum("_value").alias("_total"))
        .select(*within, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy(*within, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(offsets, [*within, "_slice"])
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_slice", "_value", "_inside", "_offset")
    )


def literal_rows(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small table of the given values, made of literals."""
    values = [F.struct(*(F.lit(v).alias(n) for v, n in zip(row, names))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*values)))


def small_side(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``table``, marked for broadcast if it has at most ``most_rows`` rows.

    For stored tables of a few numbers a row; a larger one is joined by
    shuffling both sides, with the same result.
    """
    return F.broadcast(table) if table.count() <= most_rows else table
