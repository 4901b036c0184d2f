"""A record of the table write in progress, so that the next run can finish it.

Replacing a partition is not one step: its old files go before the new ones
arrive, and a run that dies in between leaves neither. So the rows that the
changed partitions will hold are stored first, then a record naming the
partitions is written, and only then is the table touched. The record is
emptied after the last partition. A run that finds a record writes the stored
rows again, which gives the same table however far the dead run had come. Of rows that
were to join a partition's files, it adds those whose keys are not there. A run
that died before the record was whole had not touched the table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.upsert import ACTION, INSERTED, insert_unmatched
from .catalog import LayerTables, append_rows, in_partitions, partition_filter, write_partitions
from .files import HadoopFiles


def pending_folder(layers: LayerTables, table: str) -> str:
    return f"{layers.warehouse}/_pending/{table.replace('.', '_')}"


def record_write(
    spark: SparkSession, folder: str, partitions: list[tuple], emptied: list[tuple], extended: list[tuple] = (), keys=()
) -> None:
    """State that the stored rows of ``partitions`` are whole and due; those in
    ``emptied`` will have no rows, and those in ``extended`` gain the inserted rows,
    whose ``keys`` they did not hold."""
    record = {"partitions": partitions, "emptied": emptied, "extended": extended, "keys": keys}
    HadoopFiles(spark).write_text(f"{folder}/record.json", json.dumps(record))


def clear_record(spark: SparkSession, folder: str) -> None:
    HadoopFiles(spark).write_text(f"{folder}/record.json", "")


def stored_rows(spark: SparkSession, folder: str, rows: DataFrame, beside: bool = False) -> DataFrame:
    """Store the rows to write, in place of an earlier write's or ``beside`` those
    stored for this one, and read all back."""
    rows.write.mode("append" if beside else "overwrite").parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def finish_pending_write(spark: SparkSession, layers: LayerTables, table: str, partition_columns) -> list[tuple]:
    """Complete the write that a dead run left unfinished, if there is one.

    Returns the partitions written. Nothing of the dead run stays but hidden
    folders that Spark's own writer may have left in the table's folder, which
    readers skip.
    """
    folder = pending_folder(layers, table)
    text = HadoopFiles(spark).read_text(f"{folder}/record.json")
    try:
        record = json.loads(text) if text else None
    except ValueError:  # the run died while writing it, before it touched the table
        record = None
    if not record:
        return []
    partitions, emptied = ([tuple(p) for p in record[name]] for name in ("partitions", "emptied"))
    rows = spark.read.parquet(f"{folder}/rows")
    write_partitions(spark, rows, table, partitions, partition_columns, emptied=emptied)
    extended = [tuple(p) for p in record.get("extended", ())]
    if extended:  # the dead run may have added some of the rows
        inserted = in_partitions(rows.where(F.col(ACTION) == INSERTED), extended, partition_columns)
        held = spark.table(table).where(partition_filter(extended, partition_columns))
        append_rows(insert_unmatched(held, inserted, record["keys"]), table, partition_columns)
    clear_record(spark, folder)
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{folder}/rows")
    return partitions + emptied + extended
