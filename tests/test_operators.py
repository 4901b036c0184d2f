"""Operators on small frames built in the test, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.functions.columns import count_ratio_half_up, duration_minutes, mean_half_up, ratio_half_up
from tripflow.operators.dedup import keep_one_per_key
from tripflow.operators.quality import valid_trips
from tripflow.operators.upsert import MergeRules, insert_unmatched, label_merge

T0 = dt.datetime(2023, 3, 1, 8, 0, 0)


def test_keep_one_per_key_groups_nulls_and_is_order_free(spark):
    rows = [
        (1, "a", 5.0),
        (1, "a", 7.0),
        (1, "a", 7.0),
        (None, "a", 1.0),
        (None, "a", None),
        (2, None, 3.0),
        (2, None, 3.0),
    ]
    df = spark.createDataFrame(rows, "k1 int, k2 string, v double")
    got = keep_one_per_key(df, ["k1", "k2"], ["v"]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(1, "a", 7.0), (None, "a", 1.0), (2, None, 3.0)], key=repr)
    reversed_input = spark.createDataFrame(list(reversed(rows)), df.schema).repartition(3)
    again = keep_one_per_key(reversed_input, ["k1", "k2"], ["v"]).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, got), key=repr)


def _silver_like(spark, rows):
    schema = (
        "pickup_year int, pickup_month int, pickup_datetime timestamp, "
        "dropoff_datetime timestamp, total_amount double, vendor_id long"
    )
    return spark.createDataFrame(rows, schema)


def test_valid_trips_rules(spark):
    later = T0 + dt.timedelta(minutes=10)
    rows = [
        (2023, 3, T0, later, 10.0, 1),       # kept
        (2023, 3, T0, T0, 10.0, 1),          # zero-length kept
        (2023, 3, later, T0, 10.0, 1),       # dropoff before pickup
        (2023, 3, T0, later, None, 1),       # missing total
        (2023, 3, None, later, 10.0, 1),     # missing pickup
        (2023, 3, T0, later, -4.0, None),    # refund with unknown vendor kept
        (2022, 12, T0, later, 10.0, 1),      # out of period
        (None, None, T0, later, 10.0, 1),    # no period
    ]
    got = valid_trips(_silver_like(spark, rows), 2023, (1, 2, 3, 4, 5)).select("total_amount", "vendor_id").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(10.0, 1), (10.0, 1), (-4.0, None)], key=repr)


RULES = MergeRules(keys=("k",), compared=("v",), assigned=("v",), columns=("k", "v", "note"))


def test_label_merge_labels_every_row(spark):
    target = spark.createDataFrame([(1, 1.0, "t1"), (2, 2.0, "t2"), (None, 3.0, "tn"), (4, None, "t4")], "k int, v double, note string")
    batch = spark.createDataFrame([(1, 1.0, "b1"), (2, 9.0, "b2"), (None, 3.0, "bn"), (4, None, "b4"), (5, 5.0, "b5")], target.schema)
    got = {(r["k"], r["v"], r["note"], r["action"]) for r in label_merge(target, batch, RULES).collect()}
    assert got == {
        (1, 1.0, "t1", "unchanged"),
        (2, 9.0, "t2", "updated"),
        (None, 3.0, "tn", "unchanged"),
        (4, None, "t4", "unchanged"),
        (5, 5.0, "b5", "inserted"),
    }


def test_label_merge_keeps_unmatched_target_rows(spark):
    target = spark.createDataFrame([(1, 1.0, "t1"), (7, 7.0, "t7")], "k int, v double, note string")
    batch = spark.createDataFrame([(1, 2.0, "b1")], target.schema)
    got = {(r["k"], r["action"]) for r in label_merge(target, batch, RULES).collect()}
    assert got == {(1, "updated"), (7, "kept")}


def test_plain_equality_reinserts_null_keys(spark):
    target = spark.createDataFrame([(None, 1.0, "t")], "k int, v double, note string")
    batch = spark.createDataFrame([(None, 1.0, "b")], target.schema)
    assert insert_unmatched(target, batch, ["k"]).count() == 0
    assert insert_unmatched(target, batch, ["k"], null_safe_keys=False).count() == 1
    actions = [r["action"] for r in label_merge(target, batch, RULES, null_safe_keys=False).collect()]
    assert sorted(actions) == ["inserted", "kept"]


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(0.125,), (0.125,), (None,)], "x double")
    row = df.agg(
        mean_half_up(F.col("x"), 2).alias("m"),
        ratio_half_up(F.lit(1), F.lit(32), 4).alias("r"),
        count_ratio_half_up(F.lit(1), F.lit(0), 2).alias("z"),
    ).first()
    assert row["m"] == 0.13
    assert row["r"] == 0.0313
    assert row["z"] is None


def test_duration_minutes(spark):
    df = spark.createDataFrame([(T0, T0 + dt.timedelta(seconds=90))], "a timestamp, b timestamp")
    assert df.select(duration_minutes(F.col("a"), F.col("b")).alias("d")).first()["d"] == 1.5
