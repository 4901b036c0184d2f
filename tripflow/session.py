"""Session settings and the shared work folder.

Two session settings are part of the loader's semantics:

* the session time zone is pinned to UTC, so the zone-less wall-clock trip
  times keep their hour, date and partition when cast to ``timestamp``;
* dynamic partition overwrite, so writing a table replaces only the
  partitions present in the written rows (``insertInto`` ignores the writer
  option and reads only the session setting).

Intermediate tables (staged merges, landing reports, stream outputs) go to a
folder below the cluster's ``spark.checkpoint.dir``, which every executor can
reach. A local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
# Keeps the keys that streams have seen on disk instead of in executor memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# A task that writes a table keeps this many partitions' files open, instead of
# sorting its rows by partition; only with more partitions does it sort the rest.
OPEN_FILES = 16


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the loaders and questions rely on."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")  # a quarter smaller than the default, and no slower
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate data.

    Reads ``spark.checkpoint.dir`` from the session (or the directory set with
    ``SparkContext.setCheckpointDir``). Only a local session that has neither
    gets a new temporary folder; a cluster session without one is an error,
    since a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/tripflow/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used with the os module."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")
