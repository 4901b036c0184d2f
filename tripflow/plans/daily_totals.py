"""A table of daily totals that follows gold, day by changed day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..functions.columns import duration_seconds, sum_half_up
from ..operators.upsert import ACTION, CHANGING_ACTIONS, MergeRules
from ..scope import DEFAULT_SCOPE, Scope
from ..sources.catalog import create_table, distinct_partitions, partition_filter
from ..sources.files import HadoopFiles
from .deploy import Deployment, new_deployment, run_load_all
from .load import MergeOutcome, load_gold, load_silver, merge_into_table
from .scenarios import land_restated_month

DAY = ("taxi_type", "pickup_date")
TYPES = {
    "taxi_type": "string", "pickup_date": "date", "trips": "bigint", "passengers": "double", "revenue": "double",
    "trip_seconds": "bigint", "refreshed_in_run": "int", "pickup_year": "int", "pickup_month": "int",
}
FIGURES = ("trips", "passengers", "revenue", "trip_seconds", "refreshed_in_run")
RULES = MergeRules(DAY, FIGURES, FIGURES, tuple(TYPES), spec.PARTITION_COLUMNS)


def totals_table(deployment: Deployment) -> str:
    return f"{deployment.layers.gold}_daily_totals"


def touched_days_path(deployment: Deployment) -> str:
    return f"{deployment.layers.warehouse}/touched_days"


def log_touched_days(deployment: Deployment, run: int) -> Callable[[MergeOutcome], None]:
    """A step for a gold merge: note the days of the rows it is about to change.

    The note is made before gold is written, so a run that dies afterwards
    leaves no day that the next refresh would miss.
    """

    def log(outcome: MergeOutcome) -> None:
        changed = outcome.rows().where(F.col(ACTION).isin(list(CHANGING_ACTIONS)))
        days = changed.select("taxi_type", F.to_date("pickup_datetime").alias("pickup_date")).distinct()
        days.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(touched_days_path(deployment))

    return log


def refresh_totals(spark: SparkSession, deployment: Deployment) -> None:
    """Compute the totals of days touched since they were last refreshed.

    Gold is read in the months of those days only, and other days keep their
    rows. A day whose trips have all left gold stays with no trips.
    """
    table, gold = totals_table(deployment), spark.table(deployment.layers.gold)
    create_table(spark, table, list(TYPES), spec.PARTITION_COLUMNS, f"{deployment.layers.warehouse}/gold/daily_totals", types=TYPES)
    if not HadoopFiles(spark).exists(touched_days_path(deployment)):
        return
    touched = spark.read.parquet(touched_days_path(deployment)).groupBy(*DAY).agg(F.max("run").alias("run"))
    done = spark.table(table).select(*DAY, "refreshed_in_run")
    stale = touched.join(done, list(DAY), "left").where("refreshed_in_run is null or refreshed_in_run < run")
    stale = stale.select(*DAY, "run", F.year("pickup_date").alias("pickup_year"), F.month("pickup_date").alias("pickup_month"))
    months = distinct_partitions(stale, spec.PARTITION_COLUMNS)
    trips = gold.where(partition_filter(months, spec.PARTITION_COLUMNS)).withColumn("pickup_date", F.to_date("pickup_datetime"))
    computed = (
        trips.join(F.broadcast(stale.select(*DAY)), list(DAY), "left_semi")  # at most one row a day and fleet
        .groupBy(*DAY)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("passenger_count"), F.lit(0.0)).alias("passengers"),
            sum_half_up(F.col("total_amount"), 2).alias("revenue"),
            F.sum(duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))).alias("trip_seconds"),
        )
    )
    batch = stale.join(computed, list(DAY), "left").fillna(0, ["trips", "passengers", "revenue", "trip_seconds"])
    merge_into_table(spark, deployment.layers, table, batch.withColumnRenamed("run", "refreshed_in_run"), RULES)


def daily_totals(spark: SparkSession, deployment: Deployment) -> DataFrame:
    return spark.table(totals_table(deployment)).where("trips > 0").select(*DAY, *FIGURES)


def refresh_daily_totals(spark: SparkSession, source_root: str) -> DataFrame:
    """The totals after a first load, a load of the restated month and a load
    of the next month, each followed by a refresh."""
    d = new_deployment(spark, source_root, "daily-totals")
    run_load_all(spark, d, before_gold_write=log_touched_days(d, 1))
    refresh_totals(spark, d)
    land_restated_month(spark, d)
    load_silver(spark, d.layers, DEFAULT_SCOPE, d.bronze_root)
    load_gold(spark, d.layers, DEFAULT_SCOPE, before_write=log_touched_days(d, 2))
    refresh_totals(spark, d)
    run_load_all(spark, d, Scope(2023, (6,), ("yellow",)), before_gold_write=log_touched_days(d, 3))
    refresh_totals(spark, d)
    return daily_totals(spark, d)
