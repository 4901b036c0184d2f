"""Silver loads that check each landed file first and hold back faulty ones.

A faulty delivery would stop the load of all files or, worse, fill a month with
another month's trips. Held files are named with their reason and change nothing
in silver; the next load looks at them again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from .. import spec
from ..functions.columns import cast_value, resolve_name
from ..operators.upsert import SILVER_RULES
from ..scope import Scope
from ..sources.bronze import bronze_files, file_schema, scan_files
from ..sources.catalog import LayerTables
from .load import dedup_trip_batch, merge_into_table

UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"
WRONG_PERIOD = "wrong_period"


@dataclass(frozen=True)
class FileVerdict:
    """``reason`` is the first fault found in a file, or None for a sound one."""

    fleet: str
    file_name: str
    path: str
    reason: str | None


def file_fault(spark: SparkSession, fleet: str, year: int, month: int, path: str) -> str | None:
    """The first of these faults that a landed file has:

    * ``unreadable``: it is missing, was not copied to its end, or some part of it
      cannot be opened;
    * ``missing_column``: it has no pickup or no dropoff time;
    * ``wrong_period``: not more than half of its rows have a pickup in its month,
      as in an empty file.

    Every part is opened, but of the rows only the pickup time is read.
    """
    try:
        schema = file_schema(spark, path)
        times = [resolve_name(schema, (name,)) for name in spec.FLEET_TIMESTAMPS[fleet]]
        pickup = cast_value(F.col(f"`{times[0]}`") if times[0] else F.lit(None), T.TimestampType())
        in_month = (F.year(pickup) == year) & (F.month(pickup) == month)
        found = spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("rows"), F.count_if(in_month).alias("fitting")).first()
    except (FileNotFoundError, PySparkException, Py4JJavaError):
        return UNREADABLE
    if None in times:
        return MISSING_COLUMN
    return None if 2 * found["fitting"] > found["rows"] else WRONG_PERIOD


def vet_files(spark: SparkSession, scope: Scope, bronze_root: str) -> list[FileVerdict]:
    """A verdict on every landed file of ``scope``."""
    return [
        FileVerdict(fleet, name, path, file_fault(spark, fleet, year, month, path))
        for fleet, year, month, name, path in bronze_files(scope, bronze_root)
    ]


def load_sound_files(
    spark: SparkSession, layers: LayerTables, scope: Scope, bronze_root: str, run_ts: dt.datetime | None = None
) -> list[FileVerdict]:
    """Load the sound files of ``scope`` into silver, in one merge as an ordinary
    load does, and return the verdicts on all."""
    verdicts = vet_files(spark, scope, bronze_root)
    sound = [(v.fleet, v.path) for v in verdicts if v.reason is None]
    if sound:
        merge_into_table(spark, layers, layers.silver, dedup_trip_batch(scan_files(spark, sound)), SILVER_RULES, run_ts=run_ts, in_order=True)
    return verdicts


def load_report(spark: SparkSession, layers: LayerTables, verdicts: list[FileVerdict], run: int) -> DataFrame:
    """What became of each file in a load, and the silver rows that come from it now.

    The rows are counted at once, since later loads change the table."""
    name = F.element_at(F.split("source_file", "/"), -1).alias("file_name")
    held_rows = {r.file_name: r["count"] for r in spark.table(layers.silver).groupBy(name).count().collect()}
    rows = [
        (run, v.file_name, "held" if v.reason else "loaded", v.reason, 0 if v.reason else held_rows.get(v.file_name, 0))
        for v in verdicts
    ]
    return spark.createDataFrame(rows, "run int, file_name string, status string, reason string, silver_rows long")
