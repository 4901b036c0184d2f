"""Versions of trips: what held at any moment, and gaps where nothing did."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F
from tripflow.plans import history
from tripflow.plans.deploy import new_deployment
from tripflow.plans.questions import monthly_avg_total


def day(number: int) -> dt.datetime:
    return dt.datetime(2023, 5, number)


def trips(spark, file, *rows):
    """Made-up trips of May 1st: vendor (the key that varies) and distance."""
    made = spark.createDataFrame([(v, d, file) for v, d in rows], "vendor_id long, trip_distance double, file_name string")
    fixed = {"taxi_type": F.lit("green"), "pickup_datetime": F.lit(day(1)), "pickup_year": F.lit(2023), "pickup_month": F.lit(5)}
    missing = {c: F.lit(None).cast(history.TYPES[c]) for c in history.TRIP if c not in fixed and c not in made.columns}
    return made.withColumns(fixed | missing).select(*history.TRIP)


def test_versions_end_begin_and_leave_gaps(spark):
    d = new_deployment(spark, "unused", "history-test")
    b = trips(spark, "b", (1, 1.0), (5, 5.0))
    steps = [
        (day(2), trips(spark, "a", (1, 2.0), (2, 2.0), (None, 3.0), (None, 3.0)), [], None),
        (day(3), b, [], trips(spark, "a", (1, 2.0), (2, 2.0), (None, 3.0))),
        (day(4), trips(spark, "a", (None, 3.0), (6, None)), ["a"], b),  # 1 falls back to file b, 2 is withdrawn
        (day(5), trips(spark, "a", (2, 2.0), (None, 3.0), (6, None)), ["a"], b),  # 2 returns
    ]
    for step in [*steps, steps[-1]]:
        history.record_publication(spark, d, *step)
    found = history.open_history(spark, d).select("vendor_id", "trip_distance", "file_name", "valid_from", "valid_to")
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted([
        (1, 2.0, "a", day(2), day(4)), (1, 1.0, "b", day(4), None),
        (2, 2.0, "a", day(2), day(4)), (2, 2.0, "a", day(5), None),
        (None, 3.0, "a", day(2), None), (5, 5.0, "b", day(3), None), (6, None, "a", day(4), None),
    ], key=str)
