"""The monthly load: land files, load silver, load gold.

Each load is one DataFrame plan up to a staged merge:

* into an empty table, the batch is written as it comes, without a join;
* otherwise it is written once to the stage folder (it is read several times),
  which also cuts its lineage;
* the target is read only in the partitions the batch touches (a partition
  filter, so the scan prunes);
* one scan of each side finds the days that hold the same rows on both, or none in
  the batch; the others are joined once, and only partitions with an updated or
  deleted row are rewritten. Those with inserted rows alone get these as new files,
  so a few stray trips do not rewrite a month, and a load that changes nothing
  writes nothing;
* the stored rows and a record of the write let the next run finish it if this
  one dies.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import spec
from ..functions.columns import times_first
from ..operators.dedup import keep_one_per_key
from ..operators.quality import valid_trips
from ..operators.upsert import (
    ACTION, CHANGING_ACTIONS, DELETED, GOLD_RULES, INSERTED, KEPT, PREVIOUS_PREFIX, SILVER_RULES, UNCHANGED, UPDATED, MergeRules, label_merge,
)
from ..scope import Scope
from ..sources.bronze import scan_bronze
from ..sources.catalog import (
    LayerTables, append_rows, create_layer_tables, in_partitions, partition_filter, require_table, write_partitions,
)
from ..sources.files import HadoopFiles
from ..sources.journal import clear_record, finish_pending_write, pending_folder, record_write, stored_rows
from ..sources.landing import PublisherTables, failed_files, land_trip_files

# Helper column of a merge: the day that a row's key falls on.
DAY = "_day"


class LandingError(RuntimeError):
    """Raised when files of the scope failed to land; names every one."""

    def __init__(self, files, report: DataFrame):
        super().__init__(f"{len(files)} file(s) failed to land: {', '.join(files)}")
        self.files = list(files)
        self.report = report


@dataclass
class MergeOutcome:
    """Result of one merge into a layer table.

    ``counts`` has the number of rows by action for each partition the merge
    looked at. ``labelled`` holds the rows of the rewritten partitions while the
    merge calls ``before_write``; with ``keep_labels`` it holds those of all
    partitions looked at, until the table's next merge.
    """

    table: str
    labelled: DataFrame
    batch_partitions: list
    written_partitions: list
    counts: dict[tuple, dict[str, int]]

    def rows(self) -> DataFrame:
        """Labelled rows without helper columns."""
        return self.labelled.drop(*[c for c in self.labelled.columns if c.startswith(PREVIOUS_PREFIX)])


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back (lineage ends here)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_partitions(partitions) -> list[tuple]:
    return sorted(partitions, key=lambda v: tuple((x is None, x) for x in v))


def with_day(rows: DataFrame, rules: MergeRules) -> DataFrame:
    """``rows`` with the day of the first time in their key, as a number.

    A partition holds many days and a merge seldom changes them all. Without a
    time in the key, all rows of a partition count as one day.
    """
    key = times_first(rows.schema, rules.keys)[0]
    is_time = isinstance(rows.schema[key].dataType, (T.TimestampType, T.TimestampNTZType))
    return rows.withColumn(DAY, F.unix_date(F.to_date(key)) if is_time else F.lit(None).cast("int"))


def row_marks(rows: DataFrame, rules: MergeRules) -> dict[tuple, tuple[int, int]]:
    """The number of rows of each partition and day, and one mark of their content.

    The mark combines 64-bit hashes of the columns that a merge matches and
    compares. Days with one row a key and equal marks hold the same rows, but for
    a chance of one in 2**64. NULLs are hashed by their place, since Spark's hash
    passes over them.
    """
    columns = [F.col(c) for c in dict.fromkeys((*rules.keys, *rules.compared))]
    missing = reduce(Column.bitwiseOR, (F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, c in enumerate(columns)))
    marks = with_day(rows, rules).groupBy(*rules.partition_columns, DAY).agg(F.count("*"), F.bit_xor(F.xxhash64(*columns, missing)))
    return {tuple(row[:-2]): tuple(row[-2:]) for row in marks.collect()}


def unjoined_rows(target: DataFrame, rules: MergeRules, action: str) -> DataFrame:
    """Rows of the target as a merge labels them that does the same with them all."""
    previous = [F.col(p).alias(f"{PREVIOUS_PREFIX}{p}") for p in rules.partition_columns]
    return target.select(*rules.columns, F.lit(action).alias(ACTION), *previous)


def merge_into_table(
    spark: SparkSession,
    layers: LayerTables,
    table: str,
    batch: DataFrame,
    rules: MergeRules,
    run_ts: dt.datetime | None = None,
    null_safe_keys: bool = True,
    commit_groups: int = 1,
    on_commit=None,
    before_write=None,
    partitions: list[tuple] | None = None,
    delete_missing: bool = False,
    keep_labels: bool = False,
    in_order: bool = False,
) -> MergeOutcome:
    """Merge ``batch`` into ``table``, rewriting only partitions that change.

    A partition that only gains rows keeps its files and gets new ones, unless the
    caller wants to see its rows or each commit.

    A write that an earlier run left unfinished is completed first. The merge
    looks at the partitions of the batch, or at ``partitions`` if given; with
    ``delete_missing`` the batch is all that these should hold, and other rows
    leave them. ``before_write(outcome)`` sees the labelled rows before the
    write is recorded, so what it derives from them is never lost: if the run
    dies earlier, the next one labels the same rows again. ``in_order`` says that
    the batch comes in ranges of the partition columns, as ``dedup_trip_batch`` and
    ``gold_batch`` leave it.
    """
    parts = rules.partition_columns
    finish_pending_write(spark, layers, table, parts)
    folder = pending_folder(layers, table)
    own_folder = f"{layers.stage_root}/{table.replace('.', '_')}-{uuid.uuid4().hex[:12]}"

    def write(rows: DataFrame, counts: dict, written: list[tuple], emptied: list[tuple], extended: list[tuple] = ()) -> MergeOutcome:
        outcome = MergeOutcome(table, rows, partitions, sorted_partitions([*written, *extended]) + emptied, counts)
        if before_write is not None:
            before_write(outcome)
        record_write(spark, folder, written, emptied, extended, rules.keys)
        staying = rows.where(F.col(ACTION) != DELETED)
        write_partitions(spark, staying, table, written, parts, commit_groups, on_commit, emptied)
        if extended:
            append_rows(in_partitions(rows.where(F.col(ACTION) == INSERTED), extended, parts), table, parts)
        clear_record(spark, folder)
        if not keep_labels:
            HadoopFiles(spark).remove_own_folder(f"{folder}/rows")
        return outcome

    if spark.table(table).isEmpty():  # nothing to match, and nothing that a dead run could lose
        new = batch if partitions is None else in_partitions(batch, partitions, parts)
        nothing = spark.table(table).where(F.lit(False)).select(*rules.columns)
        rows = label_merge(nothing, new, rules, run_ts, null_safe_keys, delete_missing)
        at_once = before_write is None and on_commit is None and commit_groups == 1 and not keep_labels
        if at_once:
            append_rows(rows, table, parts, in_order)
        else:
            rows = stored_rows(spark, folder, rows)
        held = spark.table(table) if at_once else rows
        counts = {tuple(row[p] for p in parts): Counter({INSERTED: row["count"]}) for row in held.groupBy(*parts).count().collect()}
        partitions = list(counts) if partitions is None else partitions
        if at_once or not (counts or keep_labels):
            return MergeOutcome(table, rows, partitions, sorted_partitions(counts), counts)
        return write(rows, counts, sorted_partitions(counts), [])
    try:
        staged_batch = stage(batch, f"{own_folder}/batch")
        given = row_marks(staged_batch, rules)
        if partitions is None:
            partitions = list(dict.fromkeys(day[:-1] for day in given))
        target = spark.table(table).select(*rules.columns)
        held = row_marks(target.where(partition_filter(partitions, parts)), rules)
        looked_at = set(partitions)
        days = {day for day in {**given, **held} if day[:-1] in looked_at}
        settled = {day: UNCHANGED for day in days if null_safe_keys and given.get(day) == held.get(day)}
        given_days, held_days = {day[-1] for day in given}, {day[-1] for day in held}  # rows of other days match nothing
        if not delete_missing:
            settled.update({day: KEPT for day in days if day[-1] not in given_days})
        different_days = days - settled.keys()
        different = {day[:-1] for day in different_days}
        counts = defaultdict(Counter)
        for day, action in settled.items():
            counts[day[:-1]][action] += held[day][0]
        nothing = unjoined_rows(target.where(F.lit(False)), rules, UNCHANGED)
        if not different and not keep_labels:
            return MergeOutcome(table, nothing, partitions, [], counts)

        def of_days(rows: DataFrame, wanted: set[tuple]) -> DataFrame:
            return in_partitions(with_day(rows, rules), list(wanted), (*parts, DAY)).drop(DAY)

        def settled_rows(chosen: set[tuple]) -> DataFrame:
            rows = nothing
            for action in set(settled.values()):
                wanted = {day for day, found in settled.items() if found == action and day[:-1] in chosen}
                rows = rows.unionByName(unjoined_rows(of_days(target.where(partition_filter(chosen, parts)), wanted), rules, action))
            return rows

        def labelled(wanted: set[tuple], touched: DataFrame) -> DataFrame:
            new = staged_batch if set(given) <= wanted else of_days(staged_batch, wanted)
            return label_merge(touched, new, rules, run_ts, null_safe_keys, delete_missing)

        new_days = {day for day in different_days if day[-1] not in held_days}
        met_days = different_days - new_days
        met = {day[:-1] for day in met_days}
        touched = target.where(partition_filter(met, parts))
        if any(day[:-1] in met for day in settled):
            touched = of_days(touched, met_days)
        if not new_days:
            merged = labelled(met_days, touched)
        else:  # without target rows there is no join
            merged = labelled(new_days, target.where(F.lit(False)))
            merged = merged.unionByName(labelled(met_days, touched)) if met_days else merged
        rows = stored_rows(spark, folder, merged)
        previous = [f"{PREVIOUS_PREFIX}{p}" for p in parts]
        changed, extended = set(), set()
        for row in rows.groupBy(*parts, *previous, ACTION).count().collect():
            partition = tuple(row[p] for p in parts)
            counts[partition][row[ACTION]] += row["count"]
            if row[ACTION] == INSERTED:
                extended.add(partition)
            elif row[ACTION] in CHANGING_ACTIONS:
                changed.add(partition)
            if row[ACTION] == UPDATED:  # also the partition that the row leaves
                changed.add(tuple(row[p] for p in previous))
        if keep_labels or before_write is not None or on_commit is not None or not null_safe_keys:
            changed |= extended
        extended -= changed
        if any(day[:-1] in changed for day in settled):
            rows = stored_rows(spark, folder, settled_rows(changed), beside=True)
        remaining = {p for p, actions in counts.items() if set(actions) != {DELETED}}
        written, emptied = sorted_partitions(changed & remaining), sorted_partitions(changed - remaining)
        if keep_labels:
            rows = rows.unionByName(settled_rows(looked_at - changed))
        elif not changed and not extended:
            HadoopFiles(spark).remove_own_folder(f"{folder}/rows")
            return MergeOutcome(table, nothing, partitions, [], counts)
        return write(rows, counts, written, emptied, sorted_partitions(extended))
    finally:
        HadoopFiles(spark).remove_own_folder(own_folder)


def dedup_trip_batch(conformed: DataFrame, extra_columns=()) -> DataFrame:
    """One row per silver key; the survivor is greatest in the non-key
    columns compared in table order, NULL lowest."""
    return keep_one_per_key(conformed, spec.SILVER_KEY, spec.SILVER_COMPARED + tuple(extra_columns), spec.PARTITION_COLUMNS)


def silver_batch(spark: SparkSession, bronze_root: str, scope: Scope, keep_extra_columns: bool = False) -> DataFrame:
    conformed = scan_bronze(spark, bronze_root, scope, keep_extra_columns=keep_extra_columns)
    extras = [c for c in conformed.columns if c not in spec.CONFORMED_COLUMNS]
    return dedup_trip_batch(conformed, extras)


def gold_batch(silver: DataFrame, scope: Scope, survivor_order=spec.GOLD_SURVIVOR_ORDER) -> DataFrame:
    """Rows the gold load writes: valid in-period trips, one per gold key.

    The fleet list of the scope is not applied. Among silver rows sharing a
    gold key the newest load wins, then the greatest total, then the
    greatest passenger count.
    """
    valid = valid_trips(silver, scope.year, scope.months)
    return keep_one_per_key(valid, spec.GOLD_KEY, survivor_order, spec.PARTITION_COLUMNS).select(*spec.GOLD_COLUMNS)


def load_silver(
    spark: SparkSession,
    layers: LayerTables,
    scope: Scope,
    bronze_root: str,
    run_ts: dt.datetime | None = None,
    null_safe_keys: bool = True,
    if_missing: str = "error",
    commit_groups: int = 1,
    on_commit=None,
    before_write=None,
    keep_labels: bool = False,
) -> MergeOutcome | None:
    """Conform, deduplicate and upsert the scope's bronze files into silver."""
    if not require_table(spark, layers.silver, if_missing):
        return None
    batch = silver_batch(spark, bronze_root, scope)
    return merge_into_table(
        spark, layers, layers.silver, batch, SILVER_RULES,
        run_ts=run_ts, null_safe_keys=null_safe_keys, commit_groups=commit_groups, on_commit=on_commit,
        before_write=before_write, keep_labels=keep_labels, in_order=True,
    )


def load_gold(
    spark: SparkSession,
    layers: LayerTables,
    scope: Scope,
    null_safe_keys: bool = True,
    if_missing: str = "error",
    commit_groups: int = 1,
    on_commit=None,
    before_write=None,
    keep_labels: bool = False,
) -> MergeOutcome | None:
    """Filter, deduplicate and upsert the scope's silver periods into gold."""
    if not require_table(spark, layers.gold, if_missing):
        return None
    batch = gold_batch(spark.table(layers.silver), scope)
    return merge_into_table(
        spark, layers, layers.gold, batch, GOLD_RULES,
        null_safe_keys=null_safe_keys, commit_groups=commit_groups, on_commit=on_commit,
        before_write=before_write, keep_labels=keep_labels, in_order=True,
    )


@dataclass
class LoadAllOutcome:
    report: DataFrame
    silver: MergeOutcome
    gold: MergeOutcome


def load_all(
    spark: SparkSession,
    layers: LayerTables,
    scope: Scope,
    source: PublisherTables,
    bronze_root: str,
    run_ts: dt.datetime | None = None,
    null_safe_keys: bool = True,
    commit_groups: int = 1,
    on_commit=None,
    before_gold_write=None,
) -> LoadAllOutcome:
    """Create tables, land files, load silver, load gold, in that order.

    Existing tables are opened with all their partitions, and a write that an
    earlier run left unfinished is completed before anything else. Stops before silver, naming every failed file, if any file of the scope
    failed to land; silver and gold are then unchanged.
    """
    create_layer_tables(spark, layers)
    for table in (layers.silver, layers.gold):
        finish_pending_write(spark, layers, table, spec.PARTITION_COLUMNS)
    report = land_trip_files(spark, scope, source, bronze_root)
    failed = failed_files(report)
    if failed:
        raise LandingError(failed, report)
    silver = load_silver(
        spark, layers, scope, bronze_root, run_ts=run_ts, null_safe_keys=null_safe_keys,
        commit_groups=commit_groups, on_commit=on_commit,
    )
    gold = load_gold(
        spark, layers, scope, null_safe_keys=null_safe_keys, commit_groups=commit_groups, before_write=before_gold_write
    )
    return LoadAllOutcome(report, silver, gold)
