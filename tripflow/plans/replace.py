"""Bringing the tables in line with the files that bronze holds now.

An ordinary load only adds and updates, so trips that a corrected file no
longer has stay in the tables beside their corrections. Here they leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators.upsert import GOLD_RULES, SILVER_RULES
from ..scope import DEFAULT_SCOPE, Scope
from ..sources.bronze import scan_bronze
from ..sources.catalog import LayerTables, distinct_partitions, partition_filter
from .deploy import new_deployment, run_load_all
from .load import MergeOutcome, dedup_trip_batch, gold_batch, merge_into_table
from .scenarios import RESTATED_SCOPE, land_restated_month


def replace_files(
    spark: SparkSession, layers: LayerTables, scope: Scope, bronze_root: str, replaced: Scope
) -> tuple[MergeOutcome, MergeOutcome]:
    """Make silver and gold what the files of ``scope`` give on empty tables,
    after the files of ``replaced`` have changed; returns both merges.

    ``scope`` must cover every file that the tables were loaded from. Only the
    partitions that hold or receive rows of a replaced file are derived again,
    from all files, since another file may hold the same trip; of these, only
    changed ones are rewritten. Gold is compared in all months of ``scope``, so
    that a run after one that stopped between the tables brings it in line, too.
    """
    names = [name for _, _, _, name in replaced.files()]
    file_name = F.element_at(F.split("source_file", "/"), -1)
    parts = spec.PARTITION_COLUMNS
    held = distinct_partitions(spark.table(layers.silver).where(file_name.isin(names)), parts)
    received = distinct_partitions(scan_bronze(spark, bronze_root, replaced), parts)
    affected = list({*held, *received})
    current = scan_bronze(spark, bronze_root, scope).where(partition_filter(affected, parts))
    silver = merge_into_table(
        spark, layers, layers.silver, dedup_trip_batch(current), SILVER_RULES, partitions=affected, delete_missing=True
    )
    # All rows count as loaded at once, so the load time does not choose between them.
    order = [c for c in spec.GOLD_SURVIVOR_ORDER if c != "last_ingestion"]
    batch = gold_batch(spark.table(layers.silver), scope, order)
    in_scope = [(scope.year, month, fleet) for month in scope.months for fleet in spec.FLEET_TIMESTAMPS]
    gold = merge_into_table(spark, layers, layers.gold, batch, GOLD_RULES, partitions=in_scope, delete_missing=True)
    return silver, gold


def replace_restated_month(spark: SparkSession, source_root: str) -> DataFrame:
    """Gold after the corrected publication of yellow 2023-03 has replaced the
    first one throughout, withdrawn and repriced trips included."""
    d = new_deployment(spark, source_root, "replace")
    run_load_all(spark, d)
    land_restated_month(spark, d)
    replace_files(spark, d.layers, DEFAULT_SCOPE, d.bronze_root, RESTATED_SCOPE)
    return d.gold(spark)
