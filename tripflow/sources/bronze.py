"""Reading landed bronze files whose layouts drift between months.

One Parquet scan cannot read files in which the same column is INT64 in one
month and DOUBLE in another, so each file's schema is read from its footer,
files with equal schemas (and fleet) are scanned together, each group is
conformed to the typed trip layout, and the groups are unioned by name. The
plan therefore grows with the number of distinct layouts, not files.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.conform import conform_schema, union_batches
from ..scope import Scope
from .files import HadoopFiles
from .landing import bronze_file, unfinished_marker


def bronze_files(scope: Scope, bronze_root: str):
    """(fleet, year, month, file name, path) of every bronze file in scope."""
    scope.check_fleets()
    return [
        (fleet, year, month, name, bronze_file(bronze_root, fleet, year, month, name))
        for fleet, year, month, name in scope.files()
    ]


def file_schema(spark: SparkSession, path: str) -> T.StructType:
    if HadoopFiles(spark).read_text(unfinished_marker(path)):
        raise FileNotFoundError(f"bronze file {path} was not copied to its end; land it again")
    try:
        return spark.read.parquet(path).schema
    except Exception as exc:
        raise FileNotFoundError(f"cannot read bronze file {path}: {str(exc).splitlines()[0]}") from exc


def layout_groups(spark: SparkSession, files) -> "OrderedDict[tuple[str, str], tuple[T.StructType, list[str]]]":
    """Group (fleet, path) pairs by fleet and physical schema."""
    groups: OrderedDict = OrderedDict()
    for fleet, path in files:
        schema = file_schema(spark, path)
        key = (fleet, schema.json())
        if key not in groups:
            groups[key] = (schema, [])
        groups[key][1].append(path)
    return groups


def scan_files(spark: SparkSession, files, keep_extra_columns: bool = False) -> DataFrame:
    """Conformed rows of the given (fleet, path) pairs, one scan per layout."""
    frames = []
    for (fleet, _), (schema, paths) in layout_groups(spark, files).items():
        raw = spark.read.schema(schema).parquet(*paths)
        frames.append(conform_schema(raw, fleet, keep_extra_columns=keep_extra_columns))
    return union_batches(frames, allow_missing=keep_extra_columns)


def scan_bronze(spark: SparkSession, bronze_root: str, scope: Scope, keep_extra_columns: bool = False) -> DataFrame:
    """Every raw row of every bronze file in ``scope``, conformed, repeats kept."""
    files = [(fleet, path) for fleet, _, _, _, path in bronze_files(scope, bronze_root)]
    return scan_files(spark, files, keep_extra_columns=keep_extra_columns)
