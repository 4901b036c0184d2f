"""Deployments of the layer tables.

A deployment is a bronze folder plus a silver and a gold table with their own
databases, all below one folder. ``open_deployment`` opens lasting ones by
name: what one application loaded, the next one extends and queries. A session
that names a folder of such tables in ``spark.tripflow.tables`` answers the
questions from them. Without it, a source is loaded once for each Spark
application, with the default scope, into tables below the shared root.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import spec
from ..scope import DEFAULT_SCOPE, Scope
from ..session import configure, new_run_folder
from ..sources.catalog import LayerTables, create_layer_tables
from ..sources.journal import finish_pending_write
from ..sources.landing import PublisherTables
from .load import LoadAllOutcome, load_all


# Session setting: the folder of lasting tables to answer questions from.
TABLES_SETTING = "spark.tripflow.tables"


@dataclass
class Deployment:
    root: str
    layers: LayerTables
    bronze_root: str
    source: PublisherTables

    def silver(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.layers.silver).select(*spec.SILVER_COLUMNS)

    def gold(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.layers.gold).select(*spec.GOLD_COLUMNS)


def new_deployment(spark: SparkSession, source_root: str, purpose: str = "trips") -> Deployment:
    configure(spark)
    root = new_run_folder(spark, purpose)
    tag = root.rsplit("-", 1)[-1]
    layers = LayerTables(
        silver=f"silver_{tag}.taxi_silver",
        gold=f"gold_{tag}.taxi_gold",
        warehouse=f"{root}/warehouse",
    )
    return Deployment(root, layers, f"{root}/bronze", PublisherTables(source_root))


def open_deployment(
    spark: SparkSession, root: str, source_root: str, silver: str = "trips_silver.taxi", gold: str = "trips_gold.taxi"
) -> Deployment:
    """The tables of these names whose data lies below ``root``.

    They are created if they do not exist. A catalogue that has forgotten them,
    as one in memory does when its application ends, gets them back with all
    their partitions. A write that a dead run left unfinished is completed.
    """
    configure(spark)
    layers = LayerTables(silver, gold, f"{root}/warehouse")
    create_layer_tables(spark, layers)
    for table in (silver, gold):
        finish_pending_write(spark, layers, table, spec.PARTITION_COLUMNS)
    return Deployment(root, layers, f"{root}/bronze", PublisherTables(source_root))


def run_load_all(spark: SparkSession, deployment: Deployment, scope: Scope = DEFAULT_SCOPE, **kwargs) -> LoadAllOutcome:
    return load_all(spark, deployment.layers, scope, deployment.source, deployment.bronze_root, **kwargs)


_LOADED: dict = {}


def loaded_deployment(spark: SparkSession, source_root: str, scope: Scope = DEFAULT_SCOPE) -> Deployment:
    """The deployment that the session names, or one of ``source_root`` after
    one load of ``scope``, reused within the Spark application while its
    tables exist."""
    configure(spark)
    lasting = spark.conf.get(TABLES_SETTING, None)
    if lasting:
        return open_deployment(spark, lasting.rstrip("/"), source_root)
    key = (spark.sparkContext.applicationId, os.path.abspath(source_root), scope)
    found = _LOADED.get(key)
    if found is not None and all(spark.catalog.tableExists(t) for t in (found.layers.silver, found.layers.gold)):
        return found
    deployment = new_deployment(spark, source_root)
    run_load_all(spark, deployment, scope)
    _LOADED[key] = deployment
    return deployment
