"""Layer tables in the session catalog: create, describe, read and rewrite.

Tables are Parquet tables partitioned by pickup year, month and fleet, with
an explicit location. Writing goes through ``insertInto`` with dynamic
partition overwrite, which replaces exactly the partitions present in the
written rows and leaves every other partition's files untouched.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import spec
from ..functions.columns import all_of, any_of
from .files import HadoopFiles


@dataclass(frozen=True)
class LayerTables:
    """Names and locations of the silver and gold tables of one deployment."""

    silver: str
    gold: str
    warehouse: str

    @property
    def silver_location(self) -> str:
        return f"{self.warehouse}/silver/{self.silver.split('.')[-1]}"

    @property
    def gold_location(self) -> str:
        return f"{self.warehouse}/gold/{self.gold.split('.')[-1]}"

    @property
    def stage_root(self) -> str:
        return f"{self.warehouse}/_stage"

    @property
    def namespaces(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(t.split(".")[0] for t in (self.silver, self.gold) if "." in t))


def create_namespaces(spark: SparkSession, names) -> None:
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(
    spark: SparkSession,
    name: str,
    columns,
    partition_by,
    location: str,
    comments: dict | None = None,
    table_comment: str | None = None,
    types: dict[str, str] | None = None,
) -> None:
    """Create a partitioned Parquet table if it does not exist. ``types`` has
    the column types of tables other than silver and gold.

    If the location already holds data from an earlier session, its
    partitions are registered so the table does not look empty.
    """
    comments = comments or {}
    cols = ", ".join(
        f"{c} {types[c] if types else spec.column_type(c).simpleString()}" + (f" COMMENT {_quote(comments[c])}" if c in comments else "")
        for c in columns
    )
    ddl = (
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {_quote(location)}"
    )
    if table_comment:
        ddl += f" COMMENT {_quote(table_comment)}"
    spark.sql(ddl)
    if HadoopFiles(spark).exists(location):
        spark.catalog.recoverPartitions(name)


def create_layer_tables(spark: SparkSession, layers: LayerTables) -> None:
    """Create the silver and gold databases and tables, documented."""
    create_namespaces(spark, layers.namespaces)
    create_table(
        spark, layers.silver, spec.SILVER_COLUMNS, spec.PARTITION_COLUMNS, layers.silver_location,
        {c: spec.column_comment(c) for c in spec.SILVER_COLUMNS}, spec.SILVER_COMMENT,
    )
    create_table(
        spark, layers.gold, spec.GOLD_COLUMNS, spec.PARTITION_COLUMNS, layers.gold_location,
        {c: spec.column_comment(c) for c in spec.GOLD_COLUMNS}, spec.GOLD_COMMENT,
    )


def forget_tables(spark: SparkSession, layers: LayerTables) -> None:
    """Take the tables out of the catalogue; their data stays where it is."""
    for name in (layers.silver, layers.gold):
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def describe_tables(spark: SparkSession, names) -> DataFrame:
    """Catalog entries of tables: one row per column with type and comments."""
    rows = []
    for name in names:
        table = spark.catalog.getTable(name)
        for column in spark.catalog.listColumns(name):
            rows.append((
                name, table.description, column.name, column.dataType,
                column.description, bool(column.isPartition),
            ))
    schema = (
        "table_name string, table_comment string, column_name string, data_type string, "
        "column_comment string, is_partition boolean"
    )
    return spark.createDataFrame(rows, schema)


def require_table(spark: SparkSession, name: str, if_missing: str = "error") -> bool:
    """True if the table exists. Otherwise raise, or return False with
    ``if_missing='skip'``."""
    if spark.catalog.tableExists(name):
        return True
    if if_missing == "skip":
        return False
    raise LookupError(f"table {name} does not exist; create the layer tables first")


def partition_filter(values, columns) -> Column:
    """Rows in exactly the given partitions (NULL partition values included).

    A choice of column values for each partition, which the scan turns into
    partition pruning.
    """
    if not values:
        return F.lit(False)
    return any_of(
        all_of(F.col(c).isNull() if v is None else F.col(c) == F.lit(v) for c, v in zip(columns, value, strict=True))
        for value in sorted(values, key=str)
    )


def in_partitions(rows: DataFrame, values: list[tuple], columns) -> DataFrame:
    """The ``rows`` that belong to the given partitions.

    For rows that are not partitioned: a filter that names each of many
    partitions would be evaluated for every row.
    """
    if not values:
        return rows.where(F.lit(False))
    schema = T.StructType([rows.schema[c] for c in columns])
    wanted = F.broadcast(rows.sparkSession.createDataFrame(values, schema))
    return rows.join(wanted, all_of(rows[c].eqNullSafe(wanted[c]) for c in columns), "left_semi")


def distinct_partitions(df: DataFrame, columns) -> list[tuple]:
    """Distinct partition values of ``df``; bounded by the number of partitions."""
    return [tuple(r) for r in df.select(*columns).distinct().collect()]


def empty_partition(spark: SparkSession, table: str, partition: tuple, partition_columns) -> None:
    """Leave one partition of ``table`` without rows."""
    fields = [f for f in spark.table(table).schema if f.name not in partition_columns]
    if None in partition:  # SQL cannot name a NULL partition; overwrite its folder
        files = spark.table(table).where(partition_filter([partition], partition_columns)).inputFiles()
        for folder in {unquote(file.rsplit("/", 1)[0]) for file in files}:
            spark.createDataFrame([], T.StructType(fields)).write.mode("overwrite").parquet(folder)
        spark.catalog.refreshTable(table)
        return
    chosen = ", ".join(f"{c} = {_quote(v) if isinstance(v, str) else v}" for c, v in zip(partition_columns, partition, strict=True))
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({chosen}) SELECT {nothing} FROM range(0)")


def append_rows(rows: DataFrame, table: str, partition_columns, in_order: bool = False) -> None:
    """Add ``rows`` to ``table``. Rows ``in_order`` come in ranges of the
    partition columns; others are gathered by partition first, so that no task
    writes a file for each of many partitions."""
    rows = rows.select(*rows.sparkSession.table(table).columns)
    if not in_order:
        rows = rows.hint("rebalance", *[F.col(c) for c in partition_columns])
    rows.write.insertInto(table)


def write_partitions(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    partitions: list[tuple],
    partition_columns,
    commit_groups: int = 1,
    on_commit=None,
    emptied: list[tuple] = (),
) -> int:
    """Replace the listed partitions of ``table`` with the matching ``rows``.

    ``rows`` must hold every row those partitions should contain afterwards.
    Partitions not listed keep their files. The partitions are committed in
    ``commit_groups`` separate writes; ``on_commit(index, partitions)`` is
    called after each. Those in ``emptied`` are left without rows. Returns the
    number of partitions written.
    """
    for partition in emptied:
        empty_partition(spark, table, partition, partition_columns)
    if not partitions:
        return len(emptied)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table_columns = spark.table(table).columns
    groups = [partitions[i::commit_groups] for i in range(max(1, commit_groups))]
    for index, group in enumerate(g for g in groups if g):
        (
            in_partitions(rows, group, partition_columns).select(*table_columns)
            .hint("rebalance", *[F.col(c) for c in partition_columns])
            .write.insertInto(table, overwrite=True)
        )
        if on_commit is not None:
            on_commit(index, group)
    return len(partitions) + len(emptied)


def partition_files(spark: SparkSession, table: str, partition_columns) -> DataFrame:
    """One row per data file of a table: partition values, path, modification
    time and row count, read from file metadata only."""
    return (
        spark.table(table)
        .select(
            *partition_columns,
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("modified"),
        )
        .groupBy(*partition_columns, "file_path", "modified")
        .count()
        .withColumnRenamed("count", "rows")
    )
