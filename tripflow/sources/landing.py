"""Landing: copy each publisher file of a scope, unchanged, into bronze.

The publisher's monthly files arrive as Parquet tables, one per file layout,
in which every row carries the ``file_name`` of the file it was published in.
Landing writes the rows of one file name, with their own column names and
physical types, to ``<bronze>/<fleet>/year=YYYY/month=MM/<file name>``.

A landed file is a Parquet dataset of that name: each task that reads a piece of
the source writes that piece, without a shuffle, so a month of any size is copied
by the whole cluster. Only the source files that hold the month are read.

Two small files beside the dataset tell readers where it stands. ``<name>.landed``
appears once the dataset is whole, and streams wait for it. ``_unfinished-<name>``
has content while the dataset is written; a scan of a month whose copy died
halfway stops and names it, and landing it again mends it.

A missing or failing file becomes an error row in the report; the other files
still land. The report is written once per run, so later actions on it never copy
again.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..scope import Scope
from ..session import new_run_folder
from .files import HadoopFiles

# Tables in which the publisher delivers each fleet's files.
FIRST_PUBLICATION = {
    "yellow": ("yellow_trips_v1", "yellow_trips_v2"),
    "green": ("green_trips",),
}
# The corrected second publication of a yellow month.
RESTATED_PUBLICATION = {"yellow": ("yellow_trips_restated",)}

LANDING_REPORT_SCHEMA = T.StructType([
    T.StructField("fleet", T.StringType()),
    T.StructField("data_year", T.IntegerType()),
    T.StructField("data_month", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("target_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])

LANDED_SUFFIX = ".landed"


@dataclass(frozen=True)
class PublisherTables:
    """Where the publisher's files can be read from.

    ``root`` holds one Parquet table per name in ``tables``; ``tables`` maps a
    fleet to the tables that may hold its files.
    """

    root: str
    tables: dict = field(default_factory=lambda: dict(FIRST_PUBLICATION))

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


def bronze_folder(bronze_root: str, fleet: str, year: int, month: int) -> str:
    return f"{bronze_root.rstrip('/')}/{fleet}/year={year:04d}/month={month:02d}"


def bronze_file(bronze_root: str, fleet: str, year: int, month: int, name: str) -> str:
    return f"{bronze_folder(bronze_root, fleet, year, month)}/{name}"


def unfinished_marker(path: str) -> str:
    folder, name = path.rsplit("/", 1)
    return f"{folder}/_unfinished-{name}"


def is_landed(files: HadoopFiles, path: str) -> bool:
    """Whether the bronze file at ``path`` is there and whole."""
    return files.is_file(f"{path}{LANDED_SUFFIX}") and files.exists(path) and not files.read_text(unfinished_marker(path))


def landing_manifest(scope: Scope, bronze_root: str):
    """One entry per fleet and month: file name and bronze target."""
    scope.check_fleets()
    return [
        {
            "fleet": fleet,
            "data_year": year,
            "data_month": month,
            "file_name": name,
            "target_path": bronze_file(bronze_root, fleet, year, month, name),
        }
        for fleet, year, month, name in scope.files()
    ]


def holdings(spark: SparkSession, source: PublisherTables, manifest) -> dict[str, tuple[str, list[str]]]:
    """The source table of each wanted file and the data files that hold its
    rows, from one scan of the file names."""
    wanted_by_table: dict[str, list[str]] = {}
    for entry in manifest:
        for table in source.tables.get(entry["fleet"], ()):
            wanted_by_table.setdefault(table, []).append(entry["file_name"])
    if not wanted_by_table:
        return {}
    frames = [
        source.read(spark, table)
        .where(F.col("file_name").isin(names))
        .select(F.lit(table).alias("table"), "file_name", F.col("_metadata.file_path").alias("path"))
        for table, names in wanted_by_table.items()
    ]
    found: dict[str, tuple[str, list[str]]] = {}
    for row in reduce(DataFrame.unionByName, frames).distinct().orderBy("table", "path").collect():
        table, paths = found.setdefault(row["file_name"], (row["table"], []))
        if table == row["table"]:
            paths.append(unquote(row["path"]))
    return found


def copy_file(spark: SparkSession, source: PublisherTables, table: str, paths: list[str], name: str, target: str) -> None:
    """Write the rows of one publisher file to ``target``, in place of an earlier copy."""
    files = HadoopFiles(spark)
    files.write_text(unfinished_marker(target), name)
    rows = spark.read.schema(source.read(spark, table).schema).parquet(*paths).where(F.col("file_name") == name)
    rows.write.mode("overwrite").parquet(target)
    files.write_text(unfinished_marker(target), "")
    files.write_text(f"{target}{LANDED_SUFFIX}", table)


def land_trip_files(
    spark: SparkSession,
    scope: Scope,
    source: PublisherTables,
    bronze_root: str,
    report_path: str | None = None,
) -> DataFrame:
    """Land every file of ``scope`` and return the per-file report.

    Unknown fleets are rejected before anything is copied. A rerun replaces
    the bronze copy of each file.
    """
    return land_files(spark, landing_manifest(scope, bronze_root), source, bronze_root, report_path)


def land_files(
    spark: SparkSession,
    manifest: list[dict],
    source: PublisherTables,
    bronze_root: str,
    report_path: str | None = None,
) -> DataFrame:
    """Land the files of ``manifest``, whose entries are like those of
    ``landing_manifest``, and return the per-file report."""
    held_by = holdings(spark, source, manifest)
    rows = []
    for entry in manifest:
        name, target, error = entry["file_name"], entry["target_path"], None
        if name not in held_by:
            tables = ", ".join(source.tables.get(entry["fleet"], ())) or "(none)"
            error = f"source file {name} not found in the publisher tables {tables}"
        else:
            try:
                copy_file(spark, source, *held_by[name], name, target)
            except Exception as exc:  # one failing file must not stop the others
                error = f"copying {name} failed: {exc}".splitlines()[0]
        status = "error" if error else "ok"
        rows.append((entry["fleet"], entry["data_year"], entry["data_month"], name, target, status, error))
    report_path = report_path or f"{new_run_folder(spark, 'landing')}/report"
    spark.createDataFrame(rows, LANDING_REPORT_SCHEMA).coalesce(1).write.parquet(report_path)
    return spark.read.schema(LANDING_REPORT_SCHEMA).parquet(report_path)


def failed_files(report: DataFrame) -> list[str]:
    """File names of a landing report whose status is not 'ok'."""
    return sorted(r["file_name"] for r in report.where(F.col("status") != "ok").select("file_name").collect())


def verify_landing(spark: SparkSession, scope: Scope, catalogue: DataFrame, bronze_root: str) -> DataFrame:
    """Expected files of ``scope`` against the publisher catalogue and bronze.

    One row per expected file: whether the catalogue lists it, its latest
    listed revision, and whether bronze holds it at its layout path.
    """
    files = HadoopFiles(spark)
    expected = spark.createDataFrame(
        [
            (e["fleet"], e["data_month"], e["file_name"], is_landed(files, e["target_path"]))
            for e in landing_manifest(scope, bronze_root)
        ],
        "fleet string, data_month int, file_name string, landed boolean",
    )
    listed = (
        catalogue.where(F.col("fleet").isin(list(scope.fleets)))
        .groupBy("file_name")
        .agg(F.max("revision").cast("int").alias("latest_revision"))
    )
    return expected.join(listed, "file_name", "left").select(
        "fleet", "data_month", "file_name",
        F.col("latest_revision").isNotNull().alias("listed"),
        "latest_revision", "landed",
    )
