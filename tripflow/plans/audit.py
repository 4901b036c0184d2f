"""A lasting account of what each silver load did, partition by partition."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators.upsert import INSERTED, UNCHANGED, UPDATED
from ..scope import DEFAULT_SCOPE, Scope
from ..sources.bronze import scan_bronze
from ..sources.catalog import create_layer_tables
from ..sources.files import HadoopFiles
from ..sources.landing import land_trip_files
from .deploy import Deployment, new_deployment
from .load import load_silver
from .scenarios import land_restated_month

LEDGER = (
    "run int, pickup_year int, pickup_month int, taxi_type string, rows_read long, deduplicated long, "
    "inserted long, updated long, unchanged long, kept long"
)


def ledger_path(deployment: Deployment) -> str:
    return f"{deployment.layers.warehouse}/silver_load_audit"


def read_ledger(spark: SparkSession, deployment: Deployment) -> DataFrame:
    path = ledger_path(deployment)
    return spark.read.schema(LEDGER).parquet(path) if HadoopFiles(spark).exists(path) else spark.createDataFrame([], LEDGER)


def rows_by_partition(rows: DataFrame) -> Counter:
    """Row counts by partition; as many entries as there are partitions."""
    parts = spec.PARTITION_COLUMNS
    return Counter({tuple(r[p] for p in parts): r["count"] for r in rows.groupBy(*parts).count().collect()})


def audited_load(spark: SparkSession, deployment: Deployment, scope: Scope) -> int:
    """Load the landed files of ``scope`` into silver and add the run to the
    ledger: one entry for each partition that silver holds afterwards.

    The merge has counted its rows by action; what is left of the rows read were
    repeats, and what is left of the partition was kept. Both totals come from
    scans that read at most the pickup time. Returns the number of the run.
    """
    run = (read_ledger(spark, deployment).agg(F.max("run")).first()[0] or 0) + 1
    read = rows_by_partition(scan_bronze(spark, deployment.bronze_root, scope))
    outcome = load_silver(spark, deployment.layers, scope, deployment.bronze_root)
    entries = []
    for partition, held in rows_by_partition(spark.table(deployment.layers.silver)).items():
        actions = [outcome.counts.get(partition, {}).get(action, 0) for action in (INSERTED, UPDATED, UNCHANGED)]
        entries.append((run, *partition, read[partition], read[partition] - sum(actions), *actions, held - sum(actions)))
    spark.createDataFrame(entries, LEDGER).coalesce(1).write.mode("append").parquet(ledger_path(deployment))
    return run


def silver_load_audit(spark: SparkSession, source_root: str) -> DataFrame:
    """The ledger after a first load, a load of the restated month and a load
    of the next month."""
    d = new_deployment(spark, source_root, "audit")
    create_layer_tables(spark, d.layers)
    land_trip_files(spark, DEFAULT_SCOPE, d.source, d.bronze_root)
    audited_load(spark, d, DEFAULT_SCOPE)
    land_restated_month(spark, d)
    audited_load(spark, d, DEFAULT_SCOPE)
    june = Scope(2023, (6,), ("yellow",))
    land_trip_files(spark, june, d.source, d.bronze_root)
    audited_load(spark, d, june)
    return read_ledger(spark, d)
