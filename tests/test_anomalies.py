"""Fare anomaly flags against a brute-force check in plain Python."""

from __future__ import annotations

import datetime as dt

from tripflow.plans import anomalies

T0 = dt.datetime(2023, 2, 1, 9, 0, 0)
COLUMNS = anomalies.TRIP_COLUMNS


def _trip(pu, do, miles, fare, total, minutes, vendor=1, fleet="yellow", offset=0):
    start = T0 + dt.timedelta(minutes=offset)
    return (fleet, vendor, start, start + dt.timedelta(minutes=minutes), pu, do, miles, fare, total)


def _rows():
    rows = []
    # 25 ordinary trips between zones 1 and 2: 2.5 to 3.0 per mile.
    for i in range(25):
        miles = 2.0 + (i % 5) * 0.5
        rows.append(_trip(1, 2, miles, round(miles * (2.5 + (i % 3) * 0.25), 2), 20.0, 12, offset=i))
    rows += [
        _trip(1, 2, 2.0, 80.0, 85.0, 12, offset=100),     # fare per mile far above the pair
        _trip(1, 2, 2.0, 5.0, -5.0, 12, offset=101),      # refund
        _trip(3, 4, 0.0, 12.0, 15.0, 10, offset=102),     # charged with no distance
        _trip(3, 4, 0.0, 0.0, 5.0, 0, offset=103),        # charged with no duration
        _trip(3, 4, 50.0, 100.0, 110.0, 10, offset=104),  # 300 miles per hour
        _trip(3, 4, 1.0, 8.0, 10.0, 5, vendor=None, offset=105),  # ordinary, unknown vendor
        _trip(5, 5, None, None, 9.0, 7, offset=106),      # missing distance and fare
        _trip(1, 9, 2.0, 90.0, 95.0, 12, offset=107),     # few trips between the zones: far above the pickup zone
        _trip(1, 9, 2.0, 5.5, 9.0, 12, offset=108),       # the same zones, ordinary
        _trip(1, None, 2.0, 70.0, 75.0, 12, offset=109),  # unknown dropoff zone: far above the pickup zone
        _trip(7, 8, 2.0, 99.0, 105.0, 12, offset=110),    # few trips from the zone: far above the fleet
        _trip(None, 8, 2.0, 60.0, 65.0, 12, offset=111),  # unknown pickup zone: far above the fleet
        _trip(1, 2, 2.0, 40.0, 45.0, 12, fleet="green", offset=112),  # the only trip of its fleet
    ]
    return rows


def _brute(rows):
    rates = {}
    for r in rows:
        fleet, _, _, _, pu, do, miles, fare, _ = r
        if miles is not None and miles > 0 and fare is not None:
            for key in _groups(fleet, pu, do):
                rates.setdefault(key, []).append(fare / miles)
    base = {}
    for key, values in rates.items():
        if len(values) >= anomalies.MIN_PAIR_TRIPS or len(key) == 1:
            med = _lower_median(values)
            base[key] = (med, _lower_median([abs(v - med) for v in values]))
    out = {}
    for r in rows:
        fleet, _, start, end, pu, do, miles, fare, total = r
        minutes = (end - start).total_seconds() / 60
        reasons = []
        if total < 0:
            reasons.append("negative_total")
        if minutes == 0 and total > 0:
            reasons.append("charged_zero_duration")
        if miles is not None and miles <= 0 and fare is not None and fare > 0 and minutes > 1:
            reasons.append("charged_zero_distance")
        if minutes > 0 and miles is not None and miles / (minutes / 60) > anomalies.MAX_MPH:
            reasons.append("impossible_speed")
        if miles and miles > 0 and fare is not None:
            med, mad = next(base[key] for key in _groups(fleet, pu, do) if key in base)
            if abs(fare / miles - med) > anomalies.MAX_DEVIATIONS * max(mad, 0.01):
                reasons.append("fare_per_mile_outlier")
        if reasons:
            out[(start, pu, do)] = reasons
    return out


def _groups(fleet, pu, do):
    """The groups whose trips a trip is compared with, narrowest first."""
    return [key for key in ((fleet, pu, do), (fleet, pu), (fleet,)) if None not in key]


def _lower_median(values):
    ordered = sorted(values)
    return ordered[(len(ordered) + 1) // 2 - 1]


def test_flags_match_brute_force(spark):
    rows = _rows()
    schema = (
        "taxi_type string, vendor_id long, pickup_datetime timestamp, dropoff_datetime timestamp, "
        "pu_location_id long, do_location_id long, trip_distance double, fare_amount double, total_amount double"
    )
    got = {
        (r["pickup_datetime"], r["pu_location_id"], r["do_location_id"]): list(r["reasons"])
        for r in anomalies.fare_anomaly_flags(spark.createDataFrame(rows, schema)).collect()
    }
    want = _brute(rows)
    assert got == want
    outliers = {start.minute + 60 * (start.hour - 9) for (start, _, _), reasons in got.items() if "fare_per_mile_outlier" in reasons}
    assert {107, 109, 110, 111} <= outliers and not {108, 112} & outliers
    assert {reason for reasons in want.values() for reason in reasons} == {
        "negative_total", "charged_zero_duration", "charged_zero_distance", "impossible_speed", "fare_per_mile_outlier",
    }


def test_trips_are_joined_with_baselines_without_a_shuffle(spark):
    columns = "taxi_type string, pu_location_id long, do_location_id long, trip_distance double, fare_amount double"
    trips = spark.createDataFrame([("green", 1, 2, 1.0, float(i)) for i in range(40)], columns)
    plan = anomalies.with_baselines(trips)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan
