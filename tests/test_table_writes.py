"""Merges into tables: what they rewrite, and what a dead run leaves behind."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow import spec
from tripflow.operators.upsert import MergeRules, label_merge
from tripflow.plans import load
from tripflow.plans.deploy import new_deployment, run_load_all
from tripflow.plans.load import load_gold, load_silver, merge_into_table
from tripflow.plans.scenarios import land_restated_month
from tripflow.scope import DEFAULT_SCOPE
from tripflow.sources.catalog import LayerTables, append_rows, create_namespaces, empty_partition, partition_files
from tripflow.sources.files import HadoopFiles

COLUMNS = "id int, value string, year int, fleet string"
RULES = MergeRules(("id",), ("value",), ("value",), ("id", "value", "year", "fleet"), ("year", "fleet"))
ROWS = [(1, "a", 2023, "green"), (2, "b", 2023, "yellow"), (3, "c", None, "green"), (4, "d", 2024, "green")]


@pytest.fixture
def layers(spark, tmp_path):
    name = f"merge_{tmp_path.name.replace('-', '_')}"
    create_namespaces(spark, [name])
    found = LayerTables(f"{name}.trips", f"{name}.gold", str(tmp_path))
    spark.sql(f"CREATE TABLE {found.silver} ({COLUMNS}) USING parquet PARTITIONED BY (year, fleet) LOCATION '{tmp_path}/trips'")
    write(spark, found, ROWS)
    return found


def write(spark, layers, rows, **options):
    return merge_into_table(spark, layers, layers.silver, spark.createDataFrame(rows, COLUMNS), RULES, **options)


def content(spark, layers):
    return sorted((tuple(r) for r in spark.table(layers.silver).select(*RULES.columns).collect()), key=str)


def test_rows_for_an_empty_table_are_stored_once(spark, tmp_path, layers, monkeypatch):
    """They match nothing, so they need neither a staged copy nor a join."""
    spark.sql(f"CREATE TABLE {layers.gold} ({COLUMNS}) USING parquet PARTITIONED BY (year, fleet) LOCATION '{tmp_path}/empty'")
    monkeypatch.setattr(load, "stage", None)
    outcome = merge_into_table(spark, layers, layers.gold, spark.createDataFrame(ROWS, COLUMNS), RULES)
    assert outcome.counts == {row[2:]: {"inserted": 1} for row in ROWS}
    assert sorted((tuple(r) for r in spark.table(layers.gold).select(*RULES.columns).collect()), key=str) == sorted(ROWS, key=str)


def test_only_changed_partitions_are_rewritten(spark, layers):
    before = {r.file_path for r in partition_files(spark, layers.silver, RULES.partition_columns).collect()}
    assert write(spark, layers, ROWS[:3]).written_partitions == []
    outcome = write(spark, layers, [ROWS[0], (2, "new", 2023, "yellow"), (5, "e", 2023, "yellow")])
    assert outcome.written_partitions == [(2023, "yellow")]
    assert outcome.counts[(2023, "yellow")] == {"updated": 1, "inserted": 1}
    assert outcome.counts[(2023, "green")] == {"unchanged": 1}
    after = {r.file_path for r in partition_files(spark, layers.silver, RULES.partition_columns).collect()}
    assert len(before - after) == 1
    assert not HadoopFiles(spark).exists(f"{layers.warehouse}/_pending/{layers.silver.replace('.', '_')}/rows")


def test_rows_missing_from_a_whole_batch_leave_their_partitions(spark, layers):
    looked_at = [(2023, "green"), (2023, "yellow"), (None, "green")]
    outcome = write(spark, layers, [ROWS[0]], partitions=looked_at, delete_missing=True)
    assert set(outcome.written_partitions) == {(2023, "yellow"), (None, "green")}
    assert content(spark, layers) == sorted([ROWS[0], ROWS[3]], key=str)
    assert write(spark, layers, [ROWS[0]], partitions=looked_at, delete_missing=True).written_partitions == []


@pytest.mark.parametrize("lost", [(2023, "green"), (2023, "yellow"), (None, "green")])
def test_the_next_run_finishes_a_dead_runs_write(spark, layers, lost):
    def die(index, partitions):
        empty_partition(spark, layers.silver, lost, RULES.partition_columns)
        raise RuntimeError("stopped for the test")

    changed = [(i, f"{v}2", year, fleet) for i, v, year, fleet in ROWS[1:3]] + [(6, "f", 2023, "green")]
    with pytest.raises(RuntimeError, match="stopped for the test"):
        write(spark, layers, changed, commit_groups=3, on_commit=die)
    assert content(spark, layers) != sorted([ROWS[0], *changed, ROWS[3]], key=str)
    outcome = write(spark, layers, changed)
    assert content(spark, layers) == sorted([ROWS[0], *changed, ROWS[3]], key=str)
    assert outcome.written_partitions == []


def test_a_run_that_dies_before_its_record_changes_nothing(spark, layers):
    def die(outcome):
        raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError, match="stopped for the test"):
        write(spark, layers, [(1, "new", 2023, "green")], before_write=die)
    assert write(spark, layers, ROWS).written_partitions == []
    assert content(spark, layers) == sorted(ROWS, key=str)


def test_recovered_tables_equal_those_of_an_uninterrupted_reload(spark, data_dir):
    from tripflow import jobs

    folder = f"{data_dir}/odd"
    found = jobs.recover_interrupted_update(spark, folder)
    whole = new_deployment(spark, folder, "uninterrupted")
    run_load_all(spark, whole)
    first = whole.silver(spark).select(*spec.SILVER_KEY).collect()
    land_restated_month(spark, whole)
    load_silver(spark, whole.layers, DEFAULT_SCOPE, whole.bronze_root)
    load_gold(spark, whole.layers, DEFAULT_SCOPE)

    def plain(silver):
        file = F.element_at(F.split("source_file", "/"), -1).alias("source_file")
        columns = [file if c == "source_file" else c for c in spec.CONFORMED_COLUMNS]
        return silver.select(*columns, F.col("last_updated").isNotNull().alias("changed"))

    expected = plain(whole.silver(spark))
    assert found.count() >= len(first)
    assert plain(found).exceptAll(expected).isEmpty() and expected.exceptAll(plain(found)).isEmpty()
    assert found.where("last_ingestion is null").isEmpty()


def test_partitions_with_the_same_rows_are_not_joined(spark, layers, monkeypatch):
    """They take no part in the merge, yet are counted and labelled."""
    joined = []

    def label(target, batch, *rest):
        joined.extend({row[2:] for side in (target, batch) for row in side.select(*RULES.columns).collect()})
        return label_merge(target, batch, *rest)

    monkeypatch.setattr(load, "label_merge", label)
    changed = [(1, None, 2023, "green"), *ROWS[1:]]
    outcome = write(spark, layers, changed, keep_labels=True)
    assert joined == [(2023, "green")]
    assert outcome.counts == {row[2:]: {"updated" if row[0] == 1 else "unchanged": 1} for row in ROWS}
    assert sorted((r.id, r.action) for r in outcome.rows().collect()) == [(1, "updated"), (2, "unchanged"), (3, "unchanged"), (4, "unchanged")]
    assert content(spark, layers) == sorted(changed, key=str)


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    rules = MergeRules(("id",), ("a", "b"), ("a", "b"), ("id", "a", "b", "year"), ("year",))
    marks = [load.row_marks(spark.createDataFrame([row], "id int, a int, b int, year int"), rules) for row in ((1, None, 5, 2023), (1, 5, None, 2023))]
    assert marks[0] != marks[1]


def test_a_first_load_shuffles_its_rows_once(spark):
    """One task then writes few partitions, and no second shuffle gathers them."""
    batch = load.dedup_trip_batch(spark.createDataFrame([], spec.CONFORMED_SCHEMA).unionByName(spark.range(9).select(
        *(F.lit(None).cast(spec.column_type(c)).alias(c) for c in spec.CONFORMED_COLUMNS)
    )))
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning(pickup_year" in plan
    assert batch.count() == 1


def test_days_with_the_same_rows_are_not_joined(spark, tmp_path, layers, monkeypatch):
    """A changed trip leaves the other days of its month out of the merge, and they are written back whole."""
    columns = "at timestamp, value string, year int"
    rules = MergeRules(("at",), ("value",), ("value",), ("at", "value", "year"), ("year",))
    spark.sql(f"CREATE TABLE {layers.gold} ({columns}) USING parquet PARTITIONED BY (year) LOCATION '{tmp_path}/days'")
    old = [(dt.datetime(2023, 3, day, hour), "a", 2023) for day in (1, 2, 3) for hour in (8, 9)] + [(None, "n", 2023)]
    new = [*old[:2], (old[2][0], "b", 2023), *old[4:]]
    joined = []

    def label(target, batch, *rest):
        joined.extend(row["at"].day for side in (target, batch) for row in side.collect())
        return label_merge(target, batch, *rest)

    merge_into_table(spark, layers, layers.gold, spark.createDataFrame(old, columns), rules)
    monkeypatch.setattr(load, "label_merge", label)
    outcome = merge_into_table(spark, layers, layers.gold, spark.createDataFrame(new, columns), rules)
    assert joined == [2, 2, 2]
    assert outcome.counts == {(2023,): {"updated": 1, "kept": 1, "unchanged": 5}}
    held = [tuple(r) for r in spark.table(layers.gold).select(*rules.columns).collect()]
    assert sorted(held, key=str) == sorted([*new, old[3]], key=str)


@pytest.mark.parametrize("added_before", [0, 1, 2])
def test_new_rows_join_a_partition_without_rewriting_it(spark, layers, monkeypatch, added_before):
    """Also where the run that adds them dies after some of their files are there."""
    def files():
        return {r.file_path for r in partition_files(spark, layers.silver, RULES.partition_columns).collect()}

    def die(rows, table, *rest):
        append_rows(rows.where(F.col("id") < 7 + added_before), table, *rest)
        raise RuntimeError("stopped for the test")

    before, new = files(), [(7, "g", 2023, "green"), (8, "h", None, "green")]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped for the test"):
        patch.setattr(load, "append_rows", die)
        write(spark, layers, new)
    assert write(spark, layers, new).written_partitions == []
    assert content(spark, layers) == sorted([*ROWS, *new], key=str)
    outcome = write(spark, layers, [(9, "i", 2023, "green")])
    assert (outcome.written_partitions, outcome.counts) == ([(2023, "green")], {(2023, "green"): {"kept": 2, "inserted": 1}})
    assert content(spark, layers) == sorted([*ROWS, *new, (9, "i", 2023, "green")], key=str)
    assert before < files()


def test_only_days_on_both_sides_are_joined(spark, tmp_path, layers, monkeypatch):
    """A next month with a stray trip of the last one."""
    columns = "at timestamp, value string, month int"
    rules = MergeRules(("at",), ("value",), ("value",), ("at", "value", "month"), ("month",))
    spark.sql(f"CREATE TABLE {layers.gold} ({columns}) USING parquet PARTITIONED BY (month) LOCATION '{tmp_path}/months'")
    old = [(dt.datetime(2023, 5, day), "a", 5) for day in (1, 2, 3)]
    new = [(dt.datetime(2023, 5, 2, 9), "b", 5), (dt.datetime(2023, 6, 1), "b", 6)]
    calls = []

    def label(target, batch, *rest):
        calls.append((sorted(r["at"].day for r in target.collect()), sorted(r["at"].month for r in batch.collect())))
        return label_merge(target, batch, *rest)

    merge_into_table(spark, layers, layers.gold, spark.createDataFrame(old, columns), rules)
    monkeypatch.setattr(load, "label_merge", label)
    outcome = merge_into_table(spark, layers, layers.gold, spark.createDataFrame(new, columns), rules)
    assert sorted(calls) == [([], [6]), ([2], [5])]
    assert outcome.counts == {(5,): {"kept": 3, "inserted": 1}, (6,): {"inserted": 1}}
    held = [tuple(r) for r in spark.table(layers.gold).select(*rules.columns).collect()]
    assert sorted(held) == sorted([*old, *new])
