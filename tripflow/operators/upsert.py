"""Upsert by business key, expressed as a join.

Parquet tables have no MERGE, so a merge is computed as a full outer join
between the target rows of the partitions the batch touches and the batch,
with a presence flag on each side (a NULL key does not mean a missing row).
Every resulting row is labelled:

* ``inserted``  - batch row without a match;
* ``updated``   - matched, and some compared column differs (NULL equals NULL);
* ``unchanged`` - matched and equal;
* ``kept``      - target row without a match;
* ``deleted``   - the same, where the batch is all that the target should hold.

Writing the labelled rows back is done by ``catalog.write_partitions``, which
rewrites only partitions that hold an inserted, updated or deleted row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import spec
from ..functions.columns import all_of, times_first

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"
DELETED = "deleted"
WRITING_ACTIONS = (INSERTED, UPDATED)
CHANGING_ACTIONS = (*WRITING_ACTIONS, DELETED)
PREVIOUS_PREFIX = "_previous_"


@dataclass(frozen=True)
class MergeRules:
    """What a merge matches on, compares and copies.

    ``columns`` are the target's columns in table order. ``inserted_at`` and
    ``updated_at`` name audit columns: an insert sets only the first, an
    update only the second.
    """

    keys: tuple[str, ...]
    compared: tuple[str, ...]
    assigned: tuple[str, ...]
    columns: tuple[str, ...]
    partition_columns: tuple[str, ...] = ()
    inserted_at: str | None = None
    updated_at: str | None = None


SILVER_RULES = MergeRules(
    keys=spec.SILVER_KEY,
    compared=spec.SILVER_COMPARED,
    assigned=spec.SILVER_ASSIGNED,
    columns=spec.SILVER_COLUMNS,
    partition_columns=spec.PARTITION_COLUMNS,
    inserted_at="last_ingestion",
    updated_at="last_updated",
)

GOLD_RULES = MergeRules(
    keys=spec.GOLD_KEY,
    compared=spec.GOLD_COMPARED,
    assigned=spec.GOLD_ASSIGNED,
    columns=spec.GOLD_COLUMNS,
    partition_columns=spec.PARTITION_COLUMNS,
)


def run_time(run_ts: dt.datetime | None) -> Column:
    """The load time as a column: a fixed value, or the query start time."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast(T.TimestampType())


def match_keys(target: DataFrame, batch: DataFrame, keys, null_safe_keys: bool = True) -> DataFrame:
    """Full outer join on ``keys`` with side-prefixed columns and presence flags.

    With ``null_safe_keys`` a NULL key matches a NULL key, so reloading the
    same rows is idempotent; without it a NULL key never matches and the row
    is inserted again on every load.
    """
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in target.columns], F.lit(True).alias("t__present"))
    b = batch.select(*[F.col(c).alias(f"b__{c}") for c in batch.columns], F.lit(True).alias("b__present"))
    keys = times_first(target.schema, keys)
    if null_safe_keys:
        cond = all_of(F.col(f"t__{k}").eqNullSafe(F.col(f"b__{k}")) for k in keys)
    else:
        cond = all_of(F.col(f"t__{k}") == F.col(f"b__{k}") for k in keys)
    return t.join(b, cond, "full_outer")


def detect_changes(compared) -> Column:
    """True when any compared column differs between the sides, NULL equal to NULL."""
    return ~all_of(F.col(f"t__{c}").eqNullSafe(F.col(f"b__{c}")) for c in compared)


def label_merge(
    target: DataFrame,
    batch: DataFrame,
    rules: MergeRules,
    run_ts: dt.datetime | None = None,
    null_safe_keys: bool = True,
    delete_missing: bool = False,
) -> DataFrame:
    """Merge ``batch`` into ``target`` rows; every output row carries ``action``.

    The batch must hold one row per key. Output columns are ``rules.columns``,
    ``action`` and, per partition column, the target's previous value (so a
    caller can also rewrite a partition a row moved out of).
    """
    batch_columns = set(batch.columns)
    joined = match_keys(target, batch, rules.keys, null_safe_keys)
    in_target = F.col("t__present").isNotNull()
    in_batch = F.col("b__present").isNotNull()
    action = (
        F.when(in_target & in_batch, F.when(detect_changes(rules.compared), F.lit(UPDATED)).otherwise(F.lit(UNCHANGED)))
        .when(in_target, F.lit(DELETED if delete_missing else KEPT))
        .otherwise(F.lit(INSERTED))
    )
    labelled = joined.withColumn(ACTION, action)
    is_insert = F.col(ACTION) == INSERTED
    is_update = F.col(ACTION) == UPDATED
    now = run_time(run_ts)

    out = []
    for c in rules.columns:
        t, b = F.col(f"t__{c}"), (F.col(f"b__{c}") if c in batch_columns else None)
        if c == rules.inserted_at:
            value = F.when(is_insert, now).otherwise(t)
        elif c == rules.updated_at:
            value = F.when(is_update, now).when(is_insert, F.lit(None)).otherwise(t)
        elif b is None:
            value = F.when(is_insert, F.lit(None)).otherwise(t)
        elif c in rules.keys:
            value = F.when(in_target, t).otherwise(b)
        elif c in rules.assigned:
            value = F.when(is_insert | is_update, b).otherwise(t)
        else:
            value = F.when(is_insert, b).otherwise(t)
        out.append(value.cast(target.schema[c].dataType).alias(c))
    out.append(F.col(ACTION))
    out.extend(F.col(f"t__{p}").alias(f"{PREVIOUS_PREFIX}{p}") for p in rules.partition_columns)
    return labelled.select(*out)


def insert_unmatched(target: DataFrame, batch: DataFrame, keys, null_safe_keys: bool = True) -> DataFrame:
    """Batch rows with no match in the target (an anti join)."""
    if null_safe_keys:
        cond = all_of(batch[k].eqNullSafe(target[k]) for k in keys)
    else:
        cond = all_of(batch[k] == target[k] for k in keys)
    return batch.join(target, cond, "left_anti")
