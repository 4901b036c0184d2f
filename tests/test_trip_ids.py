"""Trip numbers stay with their trips from load to load."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tripflow.plans import trip_ids
from tripflow.plans.deploy import loaded_deployment
from tripflow.plans.refunds import TRIP


@pytest.mark.parametrize("tables", ["odd"])
def test_trips_keep_their_numbers(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    rows = trip_ids.assign_trip_ids(spark, folder).collect()
    runs = {run: {tuple(r[c] for c in TRIP): r for r in rows if r.run == run} for run in (1, 2)}
    assert len(rows) == len(runs[1]) + len(runs[2])
    loaded = loaded_deployment(spark, folder)
    silver = Counter(tuple(r) for r in loaded.silver(spark).select(*TRIP).collect())
    assert {trip: r.silver_rows for trip, r in runs[1].items()} == silver
    assert all(runs[2][trip].trip_id == r.trip_id for trip, r in runs[1].items())
    assert len(runs[2]) > len(runs[1])
    assert len({r.trip_id for r in runs[2].values()}) == len(runs[2])
    assert min(r.trip_id for r in rows) > 0


def test_unchanged_trips_get_no_second_number(spark, data_dir):
    loaded = loaded_deployment(spark, os.path.join(data_dir, "odd"))
    assert trip_ids.number_new_trips(spark, loaded) > 0
    assert trip_ids.number_new_trips(spark, loaded) == 0


def test_trips_meet_their_numbers_in_one_shuffle(spark, data_dir):
    loaded = loaded_deployment(spark, os.path.join(data_dir, "odd"))
    trip_ids.number_new_trips(spark, loaded)
    plan = trip_ids.numbered_trips(spark, loaded)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
