"""Loads driven by the publisher's catalogue: each run takes what is new."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..operators.upsert import ACTION, INSERTED, SILVER_RULES, UPDATED, WRITING_ACTIONS
from ..sources.bronze import scan_files
from ..sources.catalog import create_layer_tables
from ..sources.files import HadoopFiles
from ..sources.landing import FIRST_PUBLICATION, RESTATED_PUBLICATION, PublisherTables, bronze_file, failed_files, holdings, land_files
from .deploy import Deployment, new_deployment
from .load import LandingError, MergeOutcome, dedup_trip_batch, merge_into_table

HANDLED = "file_id long, file_name string, revision int, run int, status string, rows_read long, inserted long, updated long"
# Tables that hold the data of each revision; others have none.
REVISION_TABLES = {1: FIRST_PUBLICATION, 2: RESTATED_PUBLICATION}


def handled_path(deployment: Deployment) -> str:
    return f"{deployment.layers.warehouse}/publications"


def read_handled(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """One row for each publication that a run has handled."""
    path = handled_path(deployment)
    return spark.read.schema(HANDLED).parquet(path) if HadoopFiles(spark).exists(path) else spark.createDataFrame([], HANDLED)


def load_published(spark: SparkSession, deployment: Deployment, catalogue: DataFrame, before: dt.datetime) -> None:
    """Load the files published before a moment that no earlier run handled.

    Of each file's publications the highest revision counts, then the highest
    file_id; it replaces the bronze copy. All files of a run reach silver in one
    merge, and no others are read. What became of each publication is kept for
    the next run: loaded, superseded by another one, missing (no data) or
    unsupported (a fleet without trip tables). The catalogue has one row a file,
    so it is worked through on the driver, as a landing manifest is. If a run
    dies before its last step, the next one takes the same publications again;
    rows that reached silver then count as neither inserted nor updated.
    """
    earlier = read_handled(spark, deployment).collect()
    seen = {row.file_id for row in earlier}
    run = max((row.run for row in earlier), default=0) + 1
    due = [row for row in catalogue.where(F.col("published_at") < F.lit(str(before)).cast("timestamp_ntz")).collect() if row.file_id not in seen]

    sources = {revision: PublisherTables(deployment.source.root, dict(tables)) for revision, tables in REVISION_TABLES.items()}
    supported = [row for row in due if row.fleet in spec.FLEET_TIMESTAMPS]
    with_data = {
        (revision, name)
        for revision, source in sources.items()
        for name in holdings(spark, source, [{"fleet": r.fleet, "file_name": r.file_name} for r in supported if r.revision == revision])
    }
    available = [row for row in supported if (row.revision, row.file_name) in with_data]
    newest: dict[str, tuple[int, int]] = {}
    for row in [*(e for e in earlier if e.status == "loaded"), *available]:
        newest[row.file_name] = max(newest.get(row.file_name, (0, 0)), (row.revision, row.file_id))
    chosen = [row for row in available if newest[row.file_name] == (row.revision, row.file_id)]

    paths = {r.file_name: bronze_file(deployment.bronze_root, r.fleet, r.data_year, r.data_month, r.file_name) for r in chosen}
    for revision, source in sources.items():
        manifest = [
            {"fleet": r.fleet, "data_year": r.data_year, "data_month": r.data_month, "file_name": r.file_name, "target_path": paths[r.file_name]}
            for r in chosen if r.revision == revision
        ]
        report = land_files(spark, manifest, source, deployment.bronze_root) if manifest else None
        if report is not None and (failed := failed_files(report)):
            raise LandingError(failed, report)

    file_name = F.element_at(F.split("source_file", "/"), -1).alias("file_name")
    read, written = Counter(), Counter()
    if chosen:
        conformed = scan_files(spark, [(row.fleet, paths[row.file_name]) for row in chosen])
        read.update({row.file_name: row["count"] for row in conformed.groupBy(file_name).count().collect()})

        def count_by_file(outcome: MergeOutcome) -> None:
            changes = outcome.rows().where(F.col(ACTION).isin(list(WRITING_ACTIONS)))
            written.update({(r.file_name, r[ACTION]): r["count"] for r in changes.groupBy(file_name, ACTION).count().collect()})

        merge_into_table(
            spark, deployment.layers, deployment.layers.silver, dedup_trip_batch(conformed), SILVER_RULES, before_write=count_by_file
        )

    def outcome_of(row) -> tuple:
        if row in chosen:
            return "loaded", read[row.file_name], written[row.file_name, INSERTED], written[row.file_name, UPDATED]
        return "superseded" if row in available else "missing" if row in supported else "unsupported", 0, 0, 0

    rows = [(row.file_id, row.file_name, row.revision, run, *outcome_of(row)) for row in due]
    spark.createDataFrame(rows, HANDLED).coalesce(1).write.mode("append").parquet(handled_path(deployment))


def load_new_publications(spark: SparkSession, source_root: str) -> DataFrame:
    """What became of each publication after runs at the start of August and of
    September 2023."""
    d = new_deployment(spark, source_root, "publications")
    create_layer_tables(spark, d.layers)
    catalogue = d.source.read(spark, "trip_files")
    for before in (dt.datetime(2023, 8, 1), dt.datetime(2023, 9, 1)):
        load_published(spark, d, catalogue, before)
    return read_handled(spark, d)
