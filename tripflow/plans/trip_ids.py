"""Lasting numbers for trips, which the publisher's files lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import spec
from ..scope import DEFAULT_SCOPE
from ..session import new_run_folder
from ..sources.catalog import create_layer_tables, create_table, distinct_partitions, partition_filter
from ..sources.landing import land_trip_files
from .deploy import Deployment, new_deployment
from .load import load_silver
from .refunds import TRIP
from .scenarios import land_restated_month

COLUMNS = (*(c for c in TRIP if c not in spec.PARTITION_COLUMNS), "trip_id", *spec.PARTITION_COLUMNS)
GROUP = tuple(c for c in COLUMNS if c != "trip_id")
TYPES = {c: "bigint" if c == "trip_id" else spec.column_type(c).simpleString() for c in COLUMNS}
# Spark's increasing ids hold the task above these bits and the row below.
ROW_BITS = 33


def ids_table(deployment: Deployment) -> str:
    return f"{deployment.layers.silver}_trip_ids"


def trips_and_ids(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Each trip in silver with how many rows it has there, and its number if it
    has one. Both tables are grouped at once, so their rows move a single time."""
    silver, ids = spark.table(deployment.layers.silver), spark.table(ids_table(deployment))
    months = distinct_partitions(silver, spec.PARTITION_COLUMNS)
    known = ids.where(partition_filter(months, spec.PARTITION_COLUMNS)).select(*GROUP, "trip_id", F.lit(0).alias("held"))
    rows = silver.select(*GROUP, F.lit(None).cast("bigint").alias("trip_id"), F.lit(1).alias("held")).unionByName(known)
    return rows.groupBy(*GROUP).agg(F.sum("held").alias("silver_rows"), F.max("trip_id").alias("trip_id")).where("silver_rows > 0")


def number_new_trips(spark: SparkSession, deployment: Deployment) -> int:
    """Give each trip in silver that has no number the next free one; returns
    how many were given.

    Numbers are only ever added, so a trip keeps its own when it leaves silver
    and comes back. Each task numbers its own trips, from where the tasks
    before it end. The new trips are written before they are numbered, so a
    lost executor cannot deal them anew; a run that dies while it adds numbers
    leaves some trips for the next run, which starts above the highest number.
    """
    table = ids_table(deployment)
    create_table(spark, table, COLUMNS, spec.PARTITION_COLUMNS, f"{deployment.layers.warehouse}/silver/trip_ids", types=TYPES)
    unnumbered = trips_and_ids(spark, deployment).where("trip_id is null").select(*GROUP)
    new = unnumbered.withColumn("place", F.monotonically_increasing_id())
    staged = new_run_folder(spark, "new-trips")
    new.write.parquet(staged)
    placed = (
        spark.read.schema(new.schema).parquet(staged)
        .withColumn("task", F.shiftright("place", ROW_BITS))
        .withColumn("row", F.col("place").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    )
    highest = spark.table(table).agg(F.max("trip_id")).first()[0] or 0
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("task").agg((F.max("row") + 1).alias("rows"))
    starts = tasks.select("task", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) + highest + 1).alias("start"))
    numbered = placed.join(F.broadcast(starts), "task").withColumn("trip_id", F.col("start") + F.col("row"))  # one start a task
    numbered.select(*COLUMNS).hint("rebalance", *map(F.col, spec.PARTITION_COLUMNS)).write.insertInto(table)
    return placed.count()


def numbered_trips(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """The trips in silver with their numbers and how many rows each has."""
    return trips_and_ids(spark, deployment).where("trip_id is not null").select(*TRIP, "trip_id", "silver_rows")


def assign_trip_ids(spark: SparkSession, source_root: str) -> DataFrame:
    """The numbered trips after a first load (run 1) and after a load of the
    corrected yellow 2023-03 file (run 2)."""
    d = new_deployment(spark, source_root, "trip-ids")
    create_layer_tables(spark, d.layers)
    land_trip_files(spark, DEFAULT_SCOPE, d.source, d.bronze_root)
    results = []
    for run in (1, 2):
        if run == 2:
            land_restated_month(spark, d)
        load_silver(spark, d.layers, DEFAULT_SCOPE, d.bronze_root)
        number_new_trips(spark, d)
        trips = numbered_trips(spark, d).select(F.lit(run).alias("run"), "*")
        path = f"{d.root}/numbered-trips/{run}"  # the next run changes silver
        trips.write.parquet(path)
        results.append(spark.read.schema(trips.schema).parquet(path))
    return results[0].unionByName(results[1])
