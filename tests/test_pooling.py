"""Pooled rides, compared with a search for the most pairs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from functools import cache

from tripflow.plans.pooling import pooled_ride_savings

TRIPS = (
    "taxi_type string, vendor_id long, pickup_datetime timestamp, dropoff_datetime timestamp, "
    "pu_location_id long, do_location_id long, total_amount double"
)


def most_pairs(pickups: list[datetime]) -> int:
    """Tries every partner for each trip."""

    @cache
    def best(left: tuple[datetime, ...]) -> int:
        if not left:
            return 0
        first, rest = left[0], left[1:]
        near = [i for i, other in enumerate(rest) if abs(other - first) <= timedelta(seconds=300)]
        return max([best(rest), *(1 + best(rest[:i] + rest[i + 1 :]) for i in near)])

    return best(tuple(pickups))


def test_most_trips_share_a_cab(spark):
    rng = random.Random(5)
    midnight = datetime(2023, 3, 2)
    rows, expected = [], {}
    for zone in range(1, 31):
        pickups = [midnight + timedelta(seconds=rng.choice([rng.randint(-1500, 1500), 300 * rng.randint(-4, 4)])) for _ in range(rng.randint(1, 9))]
        rows += [("yellow", i, at, at + timedelta(minutes=9), zone, 7, 12.5) for i, at in enumerate(pickups)]
        expected[zone] = (len(pickups), most_pairs(pickups))
    noon = midnight + timedelta(hours=12)
    rows += [
        rows[0],  # repeated
        (*rows[0][:6], 99.0),  # the same trip with a corrected total
        ("green", 1, noon, noon, 50, 7, -3.0),
        ("green", 1, noon, noon, 264, 7, 3.0),
        ("green", 1, noon, noon, 7, 265, 3.0),
        ("green", 1, noon, noon, None, 7, 3.0),
        ("green", 1, noon, noon, 51, 7, None),
        ("green", None, noon, noon, 52, 7, 3.0),
        ("yellow", None, noon, noon, 52, 7, 3.0),
    ]
    expected[52] = (2, 1)
    found = pooled_ride_savings(spark.createDataFrame(rows, TRIPS)).collect()
    assert {r.pu_location_id: (r.trips, r.rides_saved) for r in found} == expected
    assert all(r.saved_share == r.rides_saved / r.trips for r in found)


def test_no_trips_save_nothing(spark):
    assert pooled_ride_savings(spark.createDataFrame([], TRIPS)).count() == 0
