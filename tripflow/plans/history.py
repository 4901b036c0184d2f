"""Every published version of every trip, with the time for which it held.

Silver holds what the latest files say. The history table beside it keeps what
each publication said, so that a report made before a correction can be made
again. A publication ends the versions it withdraws or changes and begins new
ones; all others stay as they are, and so do the files of their partitions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..functions.columns import all_of
from ..operators.conform import conform_schema
from ..operators.upsert import MergeRules
from ..scope import DEFAULT_SCOPE, Scope
from ..sources.catalog import create_namespaces, create_table, distinct_partitions, partition_filter
from ..sources.journal import finish_pending_write
from ..sources.landing import PublisherTables, holdings
from .deploy import Deployment, new_deployment
from .load import gold_batch, merge_into_table
from .publications import REVISION_TABLES

KEY, PARTS = spec.SILVER_KEY, spec.PARTITION_COLUMNS
# What a version says of its trip, in the order that chooses between repeats of a key.
VALUES = tuple("file_name" if c == "source_file" else c for c in spec.SILVER_COMPARED)
TRIP = tuple("file_name" if c == "source_file" else c for c in spec.CONFORMED_COLUMNS)
COLUMNS = (*TRIP, "valid_from", "valid_to")
TYPES = {c: "timestamp" if c.startswith("valid_") else "string" if c == "file_name" else spec.column_type(c).simpleString() for c in COLUMNS}
# A merge adds versions, or ends one; it changes nothing else.
HISTORY_RULES = MergeRules((*KEY, "valid_from"), ("valid_to",), ("valid_to",), COLUMNS, PARTS)


def history_table(deployment: Deployment) -> str:
    return f"{deployment.layers.silver}_history"


def open_history(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """The history table, created if it does not exist. A write that a dead run
    left unfinished is completed."""
    create_namespaces(spark, deployment.layers.namespaces)
    name = history_table(deployment)
    create_table(spark, name, COLUMNS, PARTS, f"{deployment.layers.warehouse}/silver/history", types=TYPES)
    finish_pending_write(spark, deployment.layers, name, PARTS)
    return spark.table(name).select(*COLUMNS)


def changed_versions(held: DataFrame, arrived: DataFrame, replaced: list[str], moment: dt.datetime) -> DataFrame:
    """The versions that end and begin at ``moment``.

    ``held`` has the versions that held until then. Of the arrived rows and those
    of files that stay, the greatest of each key holds from now on; a version whose
    file is in ``replaced`` counts no more. One grouping by key decides both sides,
    with repeats reduced before the shuffle.
    """
    stays = ~F.col("file_name").isin(replaced)
    rows = held.select(*TRIP, "valid_from", F.lit(True).alias("is_held"), stays.alias("counts")).unionByName(
        arrived.select(*TRIP, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(False).alias("is_held"), F.lit(True).alias("counts"))
    )
    version = F.struct(*VALUES)
    keys = rows.groupBy(*KEY).agg(
        F.max(F.when(F.col("is_held"), version)).alias("old"),
        F.max("valid_from").alias("since"),
        F.max(F.when(F.col("counts"), version)).alias("new"),
    )
    now, never = F.lit(moment).cast("timestamp"), F.lit(None).cast("timestamp")

    def lasting(side: str, start, end):
        fields = (F.col(side)[c].alias(c) for c in VALUES)
        return F.when(F.col(side).isNotNull(), F.struct(*fields, start.alias("valid_from"), end.alias("valid_to")))

    changes = F.array_compact(F.array(lasting("old", F.col("since"), now), lasting("new", now, never)))
    return keys.where(~F.col("old").eqNullSafe(F.col("new"))).select(*KEY, F.inline(changes)).select(*COLUMNS)


def record_publication(
    spark: SparkSession, deployment: Deployment, moment: dt.datetime, arrived: DataFrame, replaced: list[str] = (), others: DataFrame | None = None
) -> None:
    """Add to the history what was published at ``moment``.

    ``arrived`` has the rows of the new files, ``replaced`` names the files whose
    earlier data they replace, and ``others`` has the rows of all other current
    files: where a replaced file supplied a key's version, another file may hold
    the same trip. Moments must come in order; repeating the last one changes nothing.
    """
    replaced = list(replaced)
    current = open_history(spark, deployment).where("valid_to IS NULL")
    withdrawn = current.where(F.col("file_name").isin(replaced))
    touched = distinct_partitions(arrived.select(*PARTS).union(withdrawn.select(*PARTS)), PARTS)
    if replaced and others is not None:
        possible = others.where(partition_filter(touched, PARTS))
        same_trip = all_of(possible[k].eqNullSafe(withdrawn[k]) for k in KEY)
        arrived = arrived.select(*TRIP).unionByName(possible.join(withdrawn, same_trip, "left_semi").select(*TRIP))
    changes = changed_versions(current.where(partition_filter(touched, PARTS)), arrived, replaced, moment)
    merge_into_table(spark, deployment.layers, history_table(deployment), changes, HISTORY_RULES)


def current_files(publications: list, moment: dt.datetime) -> dict:
    """The highest revision of each file published by ``moment``."""
    ordered = sorted((p for p in publications if p.published_at <= moment), key=lambda p: (p.revision, p.file_id))
    return {p.file_name: p for p in ordered}


def record_catalogue(spark: SparkSession, deployment: Deployment, catalogue: DataFrame) -> None:
    """Bring the history up to date with the publisher's catalogue, moment by moment.

    Only moments after the last change on record are worked through, so a
    publication that the catalogue dates back before it is not taken. Publications
    without data are passed over. The catalogue has one row a file, so it is read
    on the driver.
    """
    recorded = open_history(spark, deployment).agg(F.max(F.greatest("valid_from", "valid_to")).cast("timestamp_ntz")).first()[0]
    sources = {revision: PublisherTables(deployment.source.root, dict(tables)) for revision, tables in REVISION_TABLES.items()}
    listed = catalogue.where(F.col("fleet").isin(list(spec.FLEET_TIMESTAMPS)) & F.col("revision").isin(list(sources))).collect()
    tables = {
        (revision, name): table
        for revision, source in sources.items()
        for name, (table, _) in holdings(spark, source, [p.asDict() for p in listed if p.revision == revision]).items()
    }
    publications = [p for p in listed if (p.revision, p.file_name) in tables]

    def rows(files) -> DataFrame | None:
        frames = []
        for p in files:
            raw = deployment.source.read(spark, tables[p.revision, p.file_name]).where(F.col("file_name") == p.file_name)
            frames.append(conform_schema(raw, p.fleet).withColumn("file_name", F.lit(p.file_name)))
        return reduce(DataFrame.unionByName, frames) if frames else None

    before: dict = {}
    for moment in sorted({p.published_at for p in publications}):
        now = current_files(publications, moment)
        new = [p for name, p in now.items() if before.get(name) != p]
        if new and (recorded is None or moment > recorded):
            replaced = [p.file_name for p in new if p.file_name in before]
            record_publication(spark, deployment, moment, rows(new), replaced, rows(p for p in now.values() if p not in new))
        before = now


def silver_as_of(spark: SparkSession, deployment: Deployment, moment: dt.datetime) -> DataFrame:
    """The trips that silver held at ``moment``, each with its file's name."""
    at = F.lit(moment).cast("timestamp")
    holding = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return open_history(spark, deployment).where(holding).select(*TRIP)


def gold_as_of(spark: SparkSession, deployment: Deployment, moment: dt.datetime, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Gold as a load at ``moment`` would have made it, for any of the questions."""
    order = [c for c in spec.GOLD_SURVIVOR_ORDER if c != "last_ingestion"]
    return gold_batch(silver_as_of(spark, deployment, moment), scope, order)


def trip_version_history(spark: SparkSession, source_root: str) -> DataFrame:
    """Every version of every trip after all publications of the catalogue."""
    d = new_deployment(spark, source_root, "history")
    record_catalogue(spark, d, d.source.read(spark, "trip_files"))
    return open_history(spark, d)
