"""Operational scenarios of the monthly load, each run on its own deployment.

They exercise what a data team relies on: a rerun on unchanged files writes
nothing, an interrupted load resumes to the same tables, a corrected
publication updates only what changed, and a new month extends the tables
without touching earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import spec
from ..functions.columns import all_of
from ..operators.dedup import keep_one_per_key
from ..operators.conform import conform_schema
from ..operators.upsert import ACTION, GOLD_RULES, KEPT, SILVER_RULES, MergeRules
from ..scope import DEFAULT_SCOPE, Scope
from ..sources.catalog import create_layer_tables, empty_partition, partition_files
from ..sources.landing import RESTATED_PUBLICATION, PublisherTables, land_trip_files
from .deploy import Deployment, new_deployment, run_load_all
from .load import (
    LandingError, MergeOutcome, gold_batch, load_gold, load_silver, merge_into_table, silver_batch,
)

RESTATED_SCOPE = Scope(2023, (3,), ("yellow",))


class LoadInterrupted(RuntimeError):
    """Raised by the interruption drill to stop a load between commits."""


def labelled_table(spark: SparkSession, outcome: MergeOutcome, rules: MergeRules) -> DataFrame:
    """Every row of the merged table with its action: the labelled rows of the
    partitions the batch touched plus the untouched partitions as 'kept'."""
    parts = rules.partition_columns
    touched = spark.createDataFrame(
        outcome.batch_partitions, T.StructType([spark.table(outcome.table).schema[p] for p in parts])
    )
    table = spark.table(outcome.table)
    untouched = table.join(
        F.broadcast(touched), all_of(table[p].eqNullSafe(touched[p]) for p in parts), "left_anti"
    ).select(*rules.columns).withColumn(ACTION, F.lit(KEPT))
    return outcome.rows().select(*rules.columns, ACTION).unionByName(untouched)


def land_restated_month(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Replace the bronze file of yellow 2023-03 with its corrected publication."""
    source = PublisherTables(deployment.source.root, dict(RESTATED_PUBLICATION))
    return land_trip_files(spark, RESTATED_SCOPE, source, deployment.bronze_root)


def upsert_silver_restated(spark: SparkSession, source_root: str) -> DataFrame:
    """Silver after merging the restated yellow 2023-03 file, every row labelled."""
    d = new_deployment(spark, source_root, "upsert-silver")
    run_load_all(spark, d)
    land_restated_month(spark, d)
    batch = silver_batch(spark, d.bronze_root, RESTATED_SCOPE)
    outcome = merge_into_table(spark, d.layers, d.layers.silver, batch, SILVER_RULES, keep_labels=True)
    return labelled_table(spark, outcome, SILVER_RULES)


def reload_restated_month(spark: SparkSession, source_root: str, labelled_gold: bool = False) -> DataFrame:
    """Load the default scope, land the restated month, load the scope again.

    Returns gold afterwards; with ``labelled_gold`` every gold row carries the
    action of the second gold merge."""
    d = new_deployment(spark, source_root, "restated")
    run_load_all(spark, d)
    land_restated_month(spark, d)
    load_silver(spark, d.layers, DEFAULT_SCOPE, d.bronze_root)
    outcome = load_gold(spark, d.layers, DEFAULT_SCOPE, keep_labels=labelled_gold)
    if labelled_gold:
        return labelled_table(spark, outcome, GOLD_RULES)
    return d.gold(spark)


def upsert_gold_restated(spark: SparkSession, source_root: str) -> DataFrame:
    return reload_restated_month(spark, source_root, labelled_gold=True)


def rerun_unchanged_load(spark: SparkSession, source_root: str) -> DataFrame:
    """Run the whole load twice on unchanged files; per table and partition,
    rows after each run and whether the second run replaced any data file."""
    d = new_deployment(spark, source_root, "rerun")
    run_load_all(spark, d)
    parts = list(spec.PARTITION_COLUMNS)

    def snapshot(suffix: str) -> DataFrame:
        frames = []
        for label, table in (("silver", d.layers.silver), ("gold", d.layers.gold)):
            files = partition_files(spark, table, parts).withColumn("table_name", F.lit(label))
            frames.append(files)
        snap = frames[0].unionByName(frames[1])
        staged = f"{d.root}/snapshots/{suffix}"
        snap.write.parquet(staged)
        return spark.read.parquet(staged)

    first = snapshot("first")
    run_load_all(spark, d)
    second = snapshot("second")
    keys = ["table_name", *parts]

    def per_partition(snap: DataFrame, rows_name: str) -> DataFrame:
        return snap.groupBy(*keys).agg(
            F.sum("rows").alias(rows_name),
            F.sort_array(F.collect_list(F.struct("file_path", "modified"))).alias(f"{rows_name}_files"),
        )

    a = per_partition(first, "rows_after_first")
    b = per_partition(second, "rows_after_second")
    cond = all_of(a[k].eqNullSafe(b[k]) for k in keys)
    joined = b.join(a, cond, "left")
    return joined.select(
        *[b[k] for k in keys],
        F.coalesce(a["rows_after_first"], F.lit(0)).cast(T.LongType()).alias("rows_after_first"),
        b["rows_after_second"].cast(T.LongType()).alias("rows_after_second"),
        (~F.coalesce(a["rows_after_first_files"] == b["rows_after_second_files"], F.lit(False))).alias("rewritten"),
    )


def restart_interrupted_load(spark: SparkSession, source_root: str, commit_groups: int = 4) -> DataFrame:
    """Stop a load after its first committed group of silver partitions, then
    run it again; returns the final silver table."""
    d = new_deployment(spark, source_root, "restart")

    def stop_after_first(index, partitions):
        raise LoadInterrupted(f"stopped after committing {len(partitions)} partition(s)")

    try:
        run_load_all(spark, d, commit_groups=commit_groups, on_commit=stop_after_first)
    except LoadInterrupted:
        pass
    run_load_all(spark, d)
    return d.silver(spark)


def recover_interrupted_update(spark: SparkSession, source_root: str) -> DataFrame:
    """Silver after a reload of the restated month that died when its partition
    had lost the old rows and not received the new ones, and one more run.

    Rows that only the table held, as the restated file no longer has them,
    come back from the recorded write."""
    d = new_deployment(spark, source_root, "recover")
    run_load_all(spark, d)
    land_restated_month(spark, d)

    def die(index, partitions):
        empty_partition(spark, d.layers.silver, (2023, 3, "yellow"), spec.PARTITION_COLUMNS)
        raise LoadInterrupted("stopped while replacing yellow trips of March")

    try:
        load_silver(spark, d.layers, DEFAULT_SCOPE, d.bronze_root, commit_groups=4, on_commit=die)
    except LoadInterrupted:
        pass
    load_silver(spark, d.layers, DEFAULT_SCOPE, d.bronze_root)
    load_gold(spark, d.layers, DEFAULT_SCOPE)
    return d.silver(spark)


def load_next_month(spark: SparkSession, source_root: str) -> DataFrame:
    """Default load, then June for both fleets (stops: green June is missing),
    then June for yellow only; returns gold."""
    d = new_deployment(spark, source_root, "next-month")
    run_load_all(spark, d)
    try:
        run_load_all(spark, d, Scope(2023, (6,), ("yellow", "green")))
    except LandingError:
        pass
    run_load_all(spark, d, Scope(2023, (6,), ("yellow",)))
    return d.gold(spark)


def diff_publications(old: DataFrame, new: DataFrame) -> DataFrame:
    """Silver keys added, removed or changed between two conformed versions
    of a file, each deduplicated; changed_columns names the differing
    non-key columns in table order. source_file is ignored."""
    compared = [c for c in spec.SILVER_COMPARED if c != "source_file"]
    o = keep_one_per_key(old.drop("source_file"), spec.SILVER_KEY, compared)
    n = keep_one_per_key(new.drop("source_file"), spec.SILVER_KEY, compared)
    o = o.select(*[F.col(c).alias(f"o__{c}") for c in o.columns], F.lit(True).alias("o__present"))
    n = n.select(*[F.col(c).alias(f"n__{c}") for c in n.columns], F.lit(True).alias("n__present"))
    joined = o.join(n, all_of(F.col(f"o__{k}").eqNullSafe(F.col(f"n__{k}")) for k in spec.SILVER_KEY), "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"o__{c}").eqNullSafe(F.col(f"n__{c}")), F.lit(c)) for c in compared
    ]))
    in_old, in_new = F.col("o__present").isNotNull(), F.col("n__present").isNotNull()
    change = F.when(in_old & in_new, F.when(F.size(diffs) > 0, F.lit("changed"))).when(in_new, F.lit("added")).otherwise(F.lit("removed"))
    out = joined.select(
        *[F.when(in_old, F.col(f"o__{k}")).otherwise(F.col(f"n__{k}")).alias(k) for k in spec.SILVER_KEY],
        change.alias("change"),
        F.when(in_old & in_new, diffs).otherwise(F.array().cast(T.ArrayType(T.StringType()))).alias("changed_columns"),
    )
    return out.where(F.col("change").isNotNull())


def diff_restated_file(spark: SparkSession, source_root: str) -> DataFrame:
    source = PublisherTables(source_root)
    name = spec.file_name("yellow", 2023, 3)
    old = conform_schema(source.read(spark, "yellow_trips_v2").where(F.col("file_name") == name), "yellow")
    new = conform_schema(source.read(spark, "yellow_trips_restated").where(F.col("file_name") == name), "yellow")
    return diff_publications(old, new)


def accept_new_source_columns(spark: SparkSession, source_root: str) -> DataFrame:
    """Load silver keeping raw columns the mapping does not know: the table
    gains them as nullable columns and the batch carries them."""
    d = new_deployment(spark, source_root, "new-columns")
    create_layer_tables(spark, d.layers)
    land_trip_files(spark, DEFAULT_SCOPE, d.source, d.bronze_root)
    batch = silver_batch(spark, d.bronze_root, DEFAULT_SCOPE, keep_extra_columns=True)
    unmapped = [c for c in batch.columns if c not in spec.CONFORMED_COLUMNS]
    extras = sorted(unmapped, key=lambda c: (spec.EXTRA_COLUMNS.index(c) if c in spec.EXTRA_COLUMNS else len(spec.EXTRA_COLUMNS), c))
    existing = set(spark.table(d.layers.silver).columns)
    added = [c for c in extras if c not in existing]
    if added:
        types = {c: batch.schema[c].dataType.simpleString() for c in added}
        spark.sql(f"ALTER TABLE {d.layers.silver} ADD COLUMNS ({', '.join(f'{c} {types[c]}' for c in added)})")
    rules = MergeRules(
        keys=SILVER_RULES.keys,
        compared=SILVER_RULES.compared + tuple(extras),
        assigned=SILVER_RULES.assigned + tuple(extras),
        columns=SILVER_RULES.columns + tuple(extras),
        partition_columns=SILVER_RULES.partition_columns,
        inserted_at=SILVER_RULES.inserted_at,
        updated_at=SILVER_RULES.updated_at,
    )
    merge_into_table(spark, d.layers, d.layers.silver, batch, rules, in_order=True)
    return spark.table(d.layers.silver).select(*spec.SILVER_COLUMNS, *extras)
