"""How many trips are in progress at once, by a sweep over their ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400 * 1_000_000


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """For each fleet and date: the most trips in progress at one moment, the
    first such moment, and the seconds driven within the date.

    A trip adds one at its pickup and takes one away at its dropoff. Changes are
    summed by moment before they are shuffled, and each date is swept on its
    own, from the number of trips carried over its midnight; only one row a
    date passes through the window that carries them. A midnight is a moment
    of its own, at which a trip that ends there has ended. Time driven follows
    from the same sums: what is carried lasts all day, and a change lasts from
    its moment to the day's end.
    """
    driven = trips.where("dropoff_datetime > pickup_datetime")
    change = lambda at, step: F.struct(F.col(at).alias("at"), F.lit(step).cast("long").alias("step"))
    changes = (
        driven.select("taxi_type", F.inline(F.array(change("pickup_datetime", 1), change("dropoff_datetime", -1))))
        .groupBy("taxi_type", "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("trip_date", F.to_date("at"))
    )
    until_midnight = F.lit(DAY_MICROS) - (F.unix_micros("at") - F.unix_micros(F.col("trip_date").cast("timestamp")))
    by_date = changes.groupBy("taxi_type", "trip_date").agg(
        F.sum("step").alias("net"), F.sum((F.col("step") * until_midnight).cast("decimal(38,0)")).alias("changed_micros")
    )
    span = driven.groupBy("taxi_type").agg(F.to_date(F.min("pickup_datetime")).alias("first"), F.to_date(F.max("dropoff_datetime")).alias("last"))
    calendar = span.select("taxi_type", F.explode(F.sequence("first", "last")).alias("trip_date"))
    earlier = Window.partitionBy("taxi_type").orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = (
        calendar.join(by_date, ["taxi_type", "trip_date"], "left")
        .withColumn("carried", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
        .withColumn("busy_micros", F.col("carried") * F.lit(DAY_MICROS).cast("decimal(20,0)") + F.coalesce("changed_micros", F.lit(0)))
        .where("busy_micros > 0")
    )
    midnight = F.col("trip_date").cast("timestamp")
    moments = changes.select("taxi_type", "trip_date", "at", "step").unionByName(
        dates.select("taxi_type", "trip_date", midnight.alias("at"), F.col("carried").alias("step"))
    )
    so_far = Window.partitionBy("taxi_type", "trip_date").orderBy("at")  # equal moments count together
    peaks = (
        moments.withColumn("in_progress", F.sum("step").over(so_far))
        .groupBy("taxi_type", "trip_date")
        .agg(F.max("in_progress").alias("peak_trips"), F.min_by("at", F.struct(-F.col("in_progress"), "at")).alias("peak_at"))
    )
    busy_seconds = F.floor(F.col("busy_micros") / 1_000_000).cast("long").alias("busy_seconds")
    return dates.join(peaks, ["taxi_type", "trip_date"]).select("taxi_type", "trip_date", "peak_trips", "peak_at", busy_seconds)
