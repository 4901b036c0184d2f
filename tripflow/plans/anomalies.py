"""Trips whose charges look implausible for their distance, duration and zones.

Each valid trip is checked against fixed plausibility rules and against the
fare per mile of the other trips between the same two zones in the same
fleet. Where those are few, the fleet's trips from the same pickup zone stand
in, and where those are few too, all trips of the fleet. A baseline is a
median and a median absolute deviation from mergeable quantile sketches
(``percentile_approx``), so a pair with a third of all trips costs no more
memory than any other. The sketches' results are stored before they are joined
back: Spark then knows how small they are and broadcasts them, so that neither
the trips are shuffled nor a fleet's trips gathered in one task. Only a table of
zone pairs too large for that is joined by shuffling both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import duration_minutes
from ..session import new_run_folder

FLEET = ("taxi_type",)
PICKUP = ("taxi_type", "pu_location_id")
PAIR = ("taxi_type", "pu_location_id", "do_location_id")
# Rule thresholds: top plausible speed in miles per hour, the number of
# median absolute deviations a trip's fare per mile may lie from its
# baseline's median, and the fewest trips a zone pair or pickup zone needs for
# a baseline of its own.
MAX_MPH = 100.0
MAX_DEVIATIONS = 10.0
MIN_PAIR_TRIPS = 20
SKETCH_ACCURACY = 10000

TRIP_COLUMNS = (
    "taxi_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pu_location_id",
    "do_location_id", "trip_distance", "fare_amount", "total_amount",
)


def _fare_per_mile() -> F.Column:
    return F.when(F.col("trip_distance") > 0, F.col("fare_amount") / F.col("trip_distance"))


def stored(groups: DataFrame) -> DataFrame:
    """The rows of ``groups``, computed once and read back with their size known."""
    path = new_run_folder(groups.sparkSession, "baselines")
    groups.write.parquet(path)
    return groups.sparkSession.read.schema(groups.schema).parquet(path)


def baselines(trips: DataFrame, group: tuple[str, ...], min_trips: int) -> DataFrame:
    """Median fare per mile and its median absolute deviation, as the struct
    ``<last column of group>_base``, per group with at least ``min_trips``
    trips of positive distance."""
    rated = trips.select(*group, _fare_per_mile().alias("rate")).where(F.col("rate").isNotNull())
    medians = stored(rated.groupBy(*group).agg(
        F.count(F.lit(1)).alias("group_trips"),
        F.percentile_approx("rate", 0.5, SKETCH_ACCURACY).alias("median_rate"),
    ).where(F.col("group_trips") >= min_trips))
    if group != PAIR:
        medians = F.broadcast(medians)
    spread = (
        rated.join(medians, list(group))
        .groupBy(*group, "median_rate")
        .agg(F.percentile_approx(F.abs(F.col("rate") - F.col("median_rate")), 0.5, SKETCH_ACCURACY).alias("mad_rate"))
    )
    return stored(spread.select(*group, F.struct("median_rate", "mad_rate").alias(f"{group[-1]}_base")))


def with_baselines(trips: DataFrame) -> DataFrame:
    """``trips`` with the ``median_rate`` and ``mad_rate`` of the narrowest
    group that has enough trips: zone pair, pickup zone, or the whole fleet."""
    joined = (
        trips.join(baselines(trips, PAIR, MIN_PAIR_TRIPS), list(PAIR), "left")
        .join(F.broadcast(baselines(trips, PICKUP, MIN_PAIR_TRIPS)), list(PICKUP), "left")
        .join(F.broadcast(baselines(trips, FLEET, 1)), list(FLEET), "left")
    )
    base = F.coalesce(*(f"{group[-1]}_base" for group in (PAIR, PICKUP, FLEET)))
    return joined.select(*trips.columns, base["median_rate"].alias("median_rate"), base["mad_rate"].alias("mad_rate"))


def fare_anomaly_flags(valid: DataFrame) -> DataFrame:
    """One row per flagged trip with the reasons it was flagged.

    Reasons: ``negative_total`` (a refund or dispute), ``charged_zero_duration``
    (a positive total with dropoff at pickup), ``charged_zero_distance`` (a
    positive fare with no distance on a trip longer than a minute would
    cover), ``impossible_speed`` (over ``MAX_MPH``), and ``fare_per_mile_outlier``
    (fare per mile more than ``MAX_DEVIATIONS`` median absolute deviations
    from the median of its zone pair or, where that has fewer than
    ``MIN_PAIR_TRIPS`` trips, of its pickup zone or fleet).
    """
    trips = valid.select(*TRIP_COLUMNS).withColumn(
        "duration_minutes", duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    )
    with_base = with_baselines(trips)
    speed = F.when(F.col("duration_minutes") > 0, F.col("trip_distance") / (F.col("duration_minutes") / 60.0))
    deviation = F.abs(_fare_per_mile() - F.col("median_rate"))
    rules = [
        ("negative_total", F.col("total_amount") < 0),
        ("charged_zero_duration", (F.col("duration_minutes") == 0) & (F.col("total_amount") > 0)),
        ("charged_zero_distance", (F.col("trip_distance") <= 0) & (F.col("fare_amount") > 0) & (F.col("duration_minutes") > 1)),
        ("impossible_speed", speed > MAX_MPH),
        (
            "fare_per_mile_outlier",
            F.col("mad_rate").isNotNull() & (deviation > F.lit(MAX_DEVIATIONS) * F.greatest(F.col("mad_rate"), F.lit(0.01))),
        ),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    flagged = with_base.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return flagged.select(
        *TRIP_COLUMNS, F.col("duration_minutes").cast("double"), "median_rate", "mad_rate", "reasons"
    )
