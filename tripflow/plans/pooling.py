"""Rides that pooling would save: trips that could have shared a cab."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .refunds import TRIP

ZONES = ("pu_location_id", "do_location_id")
NO_PLACE = (264, 265)
WAIT_SECONDS = 300


def _chains(pickups: DataFrame, within: tuple[str, ...]) -> DataFrame:
    """Merge rows (``within``, first, last, trips) into chains: each starts at
    most ``WAIT_SECONDS`` after the one before it ends."""
    in_order = Window.partitionBy(*within).orderBy("first")
    gap: Column = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.when(gap <= WAIT_SECONDS * 1_000_000, 0).otherwise(1)
    return (
        pickups.withColumn("starts", starts)
        .withColumn("chain", F.sum("starts").over(in_order))
        .groupBy(*within, "chain")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))
        .drop("chain")
    )


def pooled_ride_savings(valid: DataFrame) -> DataFrame:
    """For each pickup and dropoff zone: its trips, and how many rides are
    saved if as many as possible share a cab in pairs.

    Two trips can share if their pickups are at most ``WAIT_SECONDS`` apart.
    In a chain of pickups, each that close to the next, neighbours pair up, so
    a chain of n trips saves n // 2 rides, and no pair spans two chains. Chains
    are found within each date first and then joined over midnight, so no
    task sorts all trips of a busy pair of zones. Refunds and free rides do not
    count, nor do trips from or to a zone that is missing or names no place.
    Repeats of a trip with another total are one trip.
    """
    places = valid.where("total_amount > 0").where(~F.col(ZONES[0]).isin(*NO_PLACE) & ~F.col(ZONES[1]).isin(*NO_PLACE))
    moments = places.select(*TRIP).distinct().groupBy(*ZONES, "pickup_datetime").agg(F.count("*").alias("trips"))
    pickups = moments.select(*ZONES, F.to_date("pickup_datetime").alias("date"), F.col("pickup_datetime").alias("first"), F.col("pickup_datetime").alias("last"), "trips")
    chains = _chains(_chains(pickups, (*ZONES, "date")), ZONES)
    saved = chains.groupBy(*ZONES).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("rides_saved"))
    return saved.withColumn("saved_share", F.col("rides_saved") / F.col("trips"))
