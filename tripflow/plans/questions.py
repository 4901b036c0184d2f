"""Analytical questions over the gold and silver tables.

Every function takes the layer table(s) as DataFrames and returns the answer
as a DataFrame. Aggregations are plain ``groupBy``s with partial (map-side)
aggregation; windows and lookups run only on already-aggregated rows, so no
stage depends on how the trips are distributed over fleets, zones or months.
Rounding is half up from exact decimal sums and means (see
``functions.columns``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import spec
from ..functions.columns import (
    count_ratio_half_up, duration_seconds, exact, mean_half_up, ratio_half_up, percent_change_half_up, round_exact,
    sum_half_up, times_first, weekday_name, weekday_number,
)
from ..operators.quality import require_positive_duration, valid_trips
from ..scope import DEFAULT_SCOPE, Scope

def _seconds() -> F.Column:
    return duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))


# --- The three questions the tables were built for ------------------------


def monthly_avg_total(gold: DataFrame, fleet: str = "yellow") -> DataFrame:
    """Mean total charged per trip of one fleet, by pickup year and month,
    rounded to cents, ordered by period. A mean per trip, not revenue."""
    return (
        gold.where(F.col("taxi_type") == fleet)
        .groupBy("pickup_year", "pickup_month")
        .agg(mean_half_up(F.col("total_amount"), 2).alias("avg_total_amount"))
        .orderBy("pickup_year", "pickup_month")
    )


def hourly_avg_passengers(gold: DataFrame, month: int = 5, at_least_one: bool = False) -> DataFrame:
    """Mean passengers per trip by pickup hour of one month of any year,
    fleets pooled, highest first. A NULL count is 0 (it stays in the
    denominator); with ``at_least_one`` every trip counts at least 1."""
    passengers = F.coalesce(F.col("passenger_count"), F.lit(1.0 if at_least_one else 0.0))
    if at_least_one:
        passengers = F.greatest(passengers, F.lit(1.0))
    return (
        gold.where(F.col("pickup_month") == month)
        .groupBy(F.hour(F.col("pickup_datetime")).alias("pickup_hour"))
        .agg(mean_half_up(passengers, 2).alias("avg_passengers"))
        .orderBy(F.desc("avg_passengers"), F.asc("pickup_hour"))
    )


def weekday_avg_duration(gold: DataFrame, month: int = 5) -> DataFrame:
    """Mean trip minutes by pickup weekday of one month of any year, fleets
    pooled, positive durations only, rounded to whole minutes, Sunday first."""
    trips = require_positive_duration(gold.where(F.col("pickup_month") == month))
    return (
        trips.groupBy(weekday_name(F.col("pickup_datetime")).alias("day_name"), weekday_number(F.col("pickup_datetime")).alias("day_number"))
        .agg(ratio_half_up(F.sum(_seconds()), F.count(F.lit(1)) * 60, 0).alias("avg_minutes"))
        .orderBy("day_number", F.desc("avg_minutes"))
    )


# --- Gold summaries ---------------------------------------------------------


def monthly_avg_total_by_fleet(gold: DataFrame) -> DataFrame:
    return (
        gold.groupBy("taxi_type", "pickup_year", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"), mean_half_up(F.col("total_amount"), 2).alias("avg_total_amount"))
        .orderBy("taxi_type", "pickup_year", "pickup_month")
    )


def monthly_revenue(gold: DataFrame) -> DataFrame:
    """Sum of totals per fleet and month (negative totals included)."""
    return (
        gold.groupBy("taxi_type", "pickup_year", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"), sum_half_up(F.col("total_amount"), 2).alias("revenue"))
        .orderBy("taxi_type", "pickup_year", "pickup_month")
    )


def daily_trip_summary(gold: DataFrame) -> DataFrame:
    return gold.groupBy("taxi_type", F.to_date(F.col("pickup_datetime")).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        sum_half_up(F.col("total_amount"), 2).alias("revenue"),
        mean_half_up(F.col("total_amount"), 2).alias("avg_total_amount"),
    )


def weekday_hour_trip_counts(gold: DataFrame) -> DataFrame:
    return gold.groupBy(
        weekday_number(F.col("pickup_datetime")).alias("day_number"), F.hour(F.col("pickup_datetime")).alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("trips"))


def duration_percentiles_by_month(gold: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of minutes.

    ``percentile_disc`` keeps a value -> count map per group, merged across
    partitions, so its memory follows the distinct durations (whole seconds),
    not the number of trips."""
    secs = "unix_timestamp(dropoff_datetime) - unix_timestamp(pickup_datetime)"
    return gold.groupBy("taxi_type", "pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {secs})") / 60.0).alias("p50_minutes"),
        (F.expr(f"percentile_disc(0.9) WITHIN GROUP (ORDER BY {secs})") / 60.0).alias("p90_minutes"),
    )


def approx_duration_quantiles(gold: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of minutes from a mergeable quantile sketch
    (rank error about 1/accuracy of the group size)."""
    q = F.percentile_approx(_seconds(), [0.5, 0.9], accuracy)
    return (
        gold.groupBy("taxi_type", "pickup_year", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select(
            "taxi_type", "pickup_year", "pickup_month", "trips",
            (F.col("q")[0] / 60.0).alias("p50_minutes"),
            (F.col("q")[1] / 60.0).alias("p90_minutes"),
        )
    )


def vendor_monthly_summary(gold: DataFrame) -> DataFrame:
    return gold.groupBy("vendor_id", "taxi_type", "pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        mean_half_up(F.col("total_amount"), 2).alias("avg_total_amount"),
        mean_half_up(F.col("passenger_count"), 2).alias("avg_passengers"),
    )


def passenger_count_distribution(gold: DataFrame) -> DataFrame:
    counts = gold.groupBy("taxi_type", "passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    fleet_total = F.sum("trips").over(Window.partitionBy("taxi_type"))
    return counts.withColumn("share", count_ratio_half_up(F.col("trips"), fleet_total, 4))


def negative_totals_by_month(gold: DataFrame) -> DataFrame:
    negative = F.col("total_amount") < 0
    return (
        gold.groupBy("taxi_type", "pickup_year", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(negative, 1)).alias("negative_trips"),
            F.coalesce(F.sum(F.when(negative, exact(F.col("total_amount")))), F.lit(0).cast(T.DecimalType(38, 9))).alias("_neg"),
        )
        .select(
            "taxi_type", "pickup_year", "pickup_month", "trips", "negative_trips",
            round_exact(F.col("_neg"), 2).alias("negative_sum"),
            count_ratio_half_up(F.col("negative_trips"), F.col("trips"), 4).alias("negative_share"),
        )
    )


def _monthly_sums(gold: DataFrame) -> DataFrame:
    return gold.groupBy("taxi_type", "pickup_year", "pickup_month").agg(
        F.sum(exact(F.col("total_amount"))).alias("_revenue")
    )


def running_revenue_by_month(gold: DataFrame) -> DataFrame:
    """Each month's revenue and the fleet's running total through it, within the year."""
    monthly = _monthly_sums(gold)
    upto = (
        Window.partitionBy("taxi_type", "pickup_year").orderBy("pickup_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "taxi_type", "pickup_year", "pickup_month",
        round_exact(F.col("_revenue"), 2).alias("revenue"),
        round_exact(F.sum("_revenue").over(upto), 2).alias("running_revenue"),
    )


def month_over_month_revenue(gold: DataFrame) -> DataFrame:
    """Revenue with the previous calendar month's revenue and the change in percent."""
    monthly = _monthly_sums(gold).withColumn("_period", F.col("pickup_year") * 12 + F.col("pickup_month") - 1)
    previous = monthly.select(
        F.col("taxi_type").alias("_p_fleet"), (F.col("_period") + 1).alias("_p_next"), F.col("_revenue").alias("_prev")
    )
    joined = monthly.join(
        previous,
        (F.col("taxi_type") == F.col("_p_fleet")) & (F.col("_period") == F.col("_p_next")),
        "left",
    )
    change = percent_change_half_up(F.col("_revenue"), F.col("_prev"))
    return joined.select(
        "taxi_type", "pickup_year", "pickup_month",
        round_exact(F.col("_revenue"), 2).alias("revenue"),
        round_exact(F.col("_prev"), 2).alias("prev_revenue"),
        change.alias("change_pct"),
    )


def rolling_7day_trips(gold: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Trips per fleet and calendar date of the scope (0 when none), with the
    mean over that date and the six before it, counting dates in scope only."""
    first = dt.date(scope.year, min(scope.months), 1)
    last_month = max(scope.months)
    last = (dt.date(scope.year + (last_month == 12), last_month % 12 + 1, 1) - dt.timedelta(days=1))
    daily = (
        gold.where(F.to_date(F.col("pickup_datetime")).between(F.lit(first), F.lit(last)))
        .groupBy("taxi_type", F.to_date(F.col("pickup_datetime")).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("_trips"))
    )
    spine = (
        gold.select("taxi_type").distinct()
        .select("taxi_type", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("pickup_date"))
    )
    filled = spine.join(daily, ["taxi_type", "pickup_date"], "left").withColumn(
        "trips", F.coalesce(F.col("_trips"), F.lit(0)).cast(T.LongType())
    )
    week = Window.partitionBy("taxi_type").orderBy("pickup_date").rowsBetween(-6, Window.currentRow)
    return filled.select(
        "taxi_type", "pickup_date", "trips",
        count_ratio_half_up(F.sum("trips").over(week), F.count(F.lit(1)).over(week), 2).alias("avg_7d"),
    )


def longest_trips_per_month(gold: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` longest trips per fleet and month. The rank filter plans as
    a partial window-group limit, so each task forwards at most ``top`` rows
    per month to the shuffle."""
    order = Window.partitionBy("taxi_type", "pickup_year", "pickup_month").orderBy(
        F.desc("_secs"), F.asc("pickup_datetime"), F.asc_nulls_first("vendor_id")
    )
    return (
        gold.withColumn("_secs", _seconds())
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(
            "taxi_type", "pickup_year", "pickup_month", F.col("rank").cast(T.IntegerType()).alias("rank"),
            "vendor_id", "pickup_datetime", "dropoff_datetime",
            (F.col("_secs") / 60.0).alias("minutes"), "total_amount",
        )
    )


def busiest_hour_per_day(gold: DataFrame) -> DataFrame:
    hourly = gold.groupBy(F.to_date(F.col("pickup_datetime")).alias("pickup_date"), F.hour(F.col("pickup_datetime")).alias("hour")).agg(
        F.count(F.lit(1)).alias("hour_trips")
    )
    day = Window.partitionBy("pickup_date")
    ranked = hourly.withColumn("trips", F.sum("hour_trips").over(day)).withColumn(
        "_rank", F.row_number().over(day.orderBy(F.desc("hour_trips"), F.asc("hour")))
    )
    return ranked.where(F.col("_rank") == 1).select(
        "pickup_date", "trips", F.col("hour").alias("busiest_hour"), "hour_trips",
        count_ratio_half_up(F.col("hour_trips"), F.col("trips"), 4).alias("hour_share"),
    )


def sample_trips_by_month(gold: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample: a row is kept when a seeded hash of its
    key falls below ``fraction``. The decision depends on the row alone, not
    on partitioning or order, so the same seed and input give the same rows,
    and each stratum (fleet, year, month) is sampled at the same rate."""
    draw = F.abs(F.xxhash64(F.lit(seed), *[F.col(c) for c in spec.GOLD_KEY])) % F.lit(1 << 40)
    return gold.where(draw < F.lit(int(fraction * (1 << 40)))).select(*spec.GOLD_COLUMNS)


# --- Valid silver trips -------------------------------------------------------


def _zone_lookup(zones: DataFrame) -> DataFrame:
    """location_id -> trimmed borough ('Unknown' when NULL), zone and service zone."""
    return zones.select(
        F.col("location_id"),
        F.coalesce(F.trim(F.col("borough")), F.lit("Unknown")).alias("borough"),
        F.trim(F.col("zone")).alias("zone"),
        F.trim(F.col("service_zone")).alias("service_zone"),
    )


def _borough_of(ids: DataFrame, id_col: str, zones: DataFrame, alias: str) -> DataFrame:
    lookup = _zone_lookup(zones).select(F.col("location_id").alias(f"_{alias}_id"), F.col("borough").alias(alias))
    return ids.join(lookup, F.col(id_col) == F.col(f"_{alias}_id"), "left").withColumn(
        alias, F.coalesce(F.col(alias), F.lit("Unknown"))
    ).drop(f"_{alias}_id")


def top_pickup_zones_by_month(valid: DataFrame, zones: DataFrame, top: int = 10) -> DataFrame:
    counts = valid.groupBy("pickup_year", "pickup_month", F.col("pu_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    order = Window.partitionBy("pickup_year", "pickup_month").orderBy(F.desc("trips"), F.asc("location_id"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    lookup = _zone_lookup(zones).select(F.col("location_id").alias("_id"), "borough", "zone")
    return ranked.join(lookup, F.col("location_id") == F.col("_id"), "left").select(
        "pickup_year", "pickup_month", F.col("rank").cast(T.IntegerType()).alias("rank"), "location_id",
        F.coalesce(F.col("borough"), F.lit("Unknown")).alias("borough"), "zone", "trips",
    )


def zone_pair_trips(valid: DataFrame) -> DataFrame:
    return valid.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        mean_half_up(F.col("trip_distance"), 2).alias("avg_distance"),
        mean_half_up(F.col("total_amount"), 2).alias("avg_total_amount"),
    )


def borough_flow_matrix(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue between boroughs. Trips are first summed per zone
    pair, so the zone lookup joins a few thousand rows, not every trip."""
    pairs = valid.groupBy("taxi_type", "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("_trips"), F.sum(exact(F.col("total_amount"))).alias("_revenue")
    )
    named = _borough_of(_borough_of(pairs, "pu_location_id", zones, "pu_borough"), "do_location_id", zones, "do_borough")
    return named.groupBy("taxi_type", "pu_borough", "do_borough").agg(
        F.sum("_trips").alias("trips"), round_exact(F.sum("_revenue"), 2).alias("revenue")
    )


def airport_trip_summary(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Airport trips per fleet and month: a pickup or dropoff zone whose
    service zone is 'Airport', or a positive airport fee."""
    pairs = valid.groupBy(
        "taxi_type", "pickup_month", "pu_location_id", "do_location_id",
        F.coalesce(F.col("airport_fee") > 0, F.lit(False)).alias("_fee"),
    ).agg(
        F.count(F.lit(1)).alias("_trips"),
        F.sum(exact(F.col("total_amount"))).alias("_total"),
        F.count(F.col("trip_distance")).alias("_dist_n"),
        F.sum(exact(F.col("trip_distance"))).alias("_dist"),
    )
    airports = _zone_lookup(zones).where(F.lower(F.col("service_zone")) == "airport").select(
        F.col("location_id").alias("_airport_id")
    )
    pu = airports.select(F.col("_airport_id").alias("_pu_airport"))
    do = airports.select(F.col("_airport_id").alias("_do_airport"))
    flagged = (
        pairs.join(pu, F.col("pu_location_id") == F.col("_pu_airport"), "left")
        .join(do, F.col("do_location_id") == F.col("_do_airport"), "left")
        .withColumn("_airport", F.col("_fee") | F.col("_pu_airport").isNotNull() | F.col("_do_airport").isNotNull())
    )
    per_month = flagged.groupBy("taxi_type", "pickup_month").agg(
        F.sum("_trips").alias("_all"),
        F.sum(F.when(F.col("_airport"), F.col("_trips"))).alias("trips"),
        F.sum(F.when(F.col("_airport"), F.col("_total"))).alias("_total"),
        F.sum(F.when(F.col("_airport"), F.col("_dist_n"))).alias("_dist_n"),
        F.sum(F.when(F.col("_airport"), F.col("_dist"))).alias("_dist"),
    )
    return per_month.where(F.col("trips") > 0).select(
        "taxi_type", "pickup_month", "trips",
        ratio_half_up(F.col("_total"), F.col("trips"), 2).alias("avg_total_amount"),
        ratio_half_up(F.col("_dist"), F.col("_dist_n"), 2).alias("avg_distance"),
        count_ratio_half_up(F.col("trips"), F.col("_all"), 4).alias("share"),
    )


def tip_rate_by_payment_type(valid: DataFrame) -> DataFrame:
    return (
        valid.where(F.col("fare_amount") > 0)
        .groupBy("payment_type", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            ratio_half_up(F.sum(exact(F.col("tip_amount"))), F.sum(exact(F.col("fare_amount"))), 4).alias("tip_rate"),
        )
    )


def fare_per_mile_by_month(valid: DataFrame) -> DataFrame:
    return (
        valid.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
        .groupBy("taxi_type", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            ratio_half_up(F.sum(exact(F.col("fare_amount"))), F.sum(exact(F.col("trip_distance"))), 4).alias("fare_per_mile"),
        )
    )


def trip_distance_histogram(valid: DataFrame, cap: int = 50) -> DataFrame:
    d = F.col("trip_distance")
    bucket = F.when(d >= cap, F.lit(cap)).when(d >= 0, F.floor(d)).cast(T.IntegerType())
    return valid.groupBy("taxi_type", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("trips"))


def avg_speed_by_hour(valid: DataFrame) -> DataFrame:
    """Total miles over total hours per pickup hour (positive distance and duration)."""
    moving = valid.where((F.col("trip_distance") > 0) & (F.col("dropoff_datetime") > F.col("pickup_datetime")))
    return moving.groupBy(F.hour(F.col("pickup_datetime")).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        ratio_half_up(F.sum(exact(F.col("trip_distance"))) * 3600, F.sum(_seconds()), 2).alias("avg_mph"),
    )


def zone_rank_within_borough(valid: DataFrame, zones: DataFrame) -> DataFrame:
    counts = valid.groupBy(F.col("pu_location_id").alias("location_id")).agg(F.count(F.lit(1)).alias("trips"))
    named = _borough_of(counts, "location_id", zones, "borough")
    order = Window.partitionBy("borough").orderBy(F.desc("trips"))
    return named.select("borough", "location_id", "trips", F.rank().over(order).cast(T.IntegerType()).alias("rank"))


def payment_type_mix(valid: DataFrame) -> DataFrame:
    counts = valid.groupBy("taxi_type", "pickup_month", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("taxi_type", "pickup_month"))
    return counts.withColumn("share", count_ratio_half_up(F.col("trips"), month_total, 4))


def store_and_forward_share(valid: DataFrame) -> DataFrame:
    flagged = F.upper(F.trim(F.col("store_and_fwd_flag"))) == "Y"
    return (
        valid.groupBy("taxi_type", "vendor_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.count(F.when(flagged, 1)).alias("flagged"))
        .withColumn("share", count_ratio_half_up(F.col("flagged"), F.col("trips"), 4))
    )


def zone_reference_check(valid: DataFrame, zones: DataFrame, unknown_ids=(264, 265)) -> DataFrame:
    """Valid trips per fleet, role and zone id that is 'unknown' (an id the
    lookup reserves for unknown or outside) or 'not_in_lookup'."""
    roles = valid.select(
        "taxi_type",
        F.explode(F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("pu_location_id").alias("location_id")),
            F.struct(F.lit("dropoff").alias("role"), F.col("do_location_id").alias("location_id")),
        )).alias("r"),
    ).select("taxi_type", "r.role", "r.location_id")
    counts = roles.groupBy("taxi_type", "role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    known = zones.select(F.col("location_id").alias("_known")).distinct()
    reason = (
        F.when(F.col("location_id").isin(list(unknown_ids)), F.lit("unknown"))
        .when(F.col("_known").isNull(), F.lit("not_in_lookup"))
    )
    return (
        counts.join(known, F.col("location_id") == F.col("_known"), "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("taxi_type", "role", "location_id", "reason", "trips")
    )


def approx_distinct_zone_pairs(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct pickup-dropoff pairs per fleet and month from a HyperLogLog++
    sketch (relative standard deviation ``rsd``)."""
    return valid.groupBy("taxi_type", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct("pu_location_id", "do_location_id"), rsd).alias("approx_pairs"),
    )


def approx_top_pickup_zones(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of their month's trips.

    Zone ids form a bounded key space, so exact per-zone counts with map-side
    partial aggregation are cheaper than a sketch and give estimates with
    zero error; the month total comes from the same aggregate."""
    counts = valid.groupBy("pickup_year", "pickup_month", F.col("pu_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("est_trips")
    )
    month_total = F.sum("est_trips").over(Window.partitionBy("pickup_year", "pickup_month"))
    return (
        counts.withColumn("_n", month_total)
        .where(F.col("est_trips") * 1.0 >= F.col("_n") * share)
        .select("pickup_year", "pickup_month", "location_id", "est_trips")
    )


def gold_key_collisions(valid: DataFrame) -> DataFrame:
    """Gold keys shared by several valid silver trips."""
    pair = F.concat_ws("|", F.col("pu_location_id").cast("string"), F.col("do_location_id").cast("string"))
    return (
        valid.groupBy(*spec.GOLD_KEY)
        .agg(
            F.count(F.lit(1)).alias("silver_rows"),
            F.countDistinct("total_amount").alias("distinct_totals"),
            F.countDistinct(pair).alias("distinct_zone_pairs"),
        )
        .where(F.col("silver_rows") > 1)
    )


# --- Silver accounting --------------------------------------------------------


def null_key_rows(silver: DataFrame) -> DataFrame:
    """Silver rows with a NULL in a key column, naming those columns."""
    names = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in spec.SILVER_KEY]))
    return (
        silver.withColumn("null_columns", names)
        .where(F.size("null_columns") > 0)
        .select(*spec.SILVER_KEY, "null_columns")
    )


def monthly_trip_counts(silver: DataFrame, gold: DataFrame) -> DataFrame:
    keys = ["taxi_type", "pickup_year", "pickup_month"]
    s = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("silver_rows"))
    g = gold.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("gold_rows"))
    cond = (
        (F.col("taxi_type") == F.col("_g_taxi_type"))
        & F.col("pickup_year").eqNullSafe(F.col("_g_pickup_year"))
        & F.col("pickup_month").eqNullSafe(F.col("_g_pickup_month"))
    )
    return s.join(g, cond, "left").select(
        *keys, "silver_rows", F.coalesce(F.col("gold_rows"), F.lit(0)).cast(T.LongType()).alias("gold_rows")
    )


def quality_outcomes(silver: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Each silver row with the first gold rule that removed it, or
    'collapsed' / 'kept' for valid rows (kept = the row the gold load keeps)."""
    in_period = (F.col("pickup_year") == scope.year) & F.col("pickup_month").isin(list(scope.months))
    outcome = (
        F.when(~F.coalesce(in_period, F.lit(False)), F.lit("out_of_period"))
        .when(F.col("pickup_datetime").isNull(), F.lit("null_pickup"))
        .when(F.col("dropoff_datetime").isNull(), F.lit("null_dropoff"))
        .when(F.col("total_amount").isNull(), F.lit("null_total"))
        .when(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit("dropoff_before_pickup"))
    )
    labelled = silver.withColumn("outcome", outcome)
    survivor = Window.partitionBy(*spec.GOLD_KEY).orderBy(*[F.col(c).desc_nulls_last() for c in spec.GOLD_SURVIVOR_ORDER])
    valid = labelled.where(F.col("outcome").isNull()).withColumn(
        "outcome", F.when(F.row_number().over(survivor) == 1, F.lit("kept")).otherwise(F.lit("collapsed"))
    )
    return labelled.where(F.col("outcome").isNotNull()).unionByName(valid)


def quality_rejects_by_rule(silver: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return quality_outcomes(silver, scope).groupBy("taxi_type", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def _file_name(path: F.Column) -> F.Column:
    return F.element_at(F.split(path, "/"), -1)


def out_of_period_trips(silver: DataFrame) -> DataFrame:
    """Silver rows whose pickup period differs from their file's month."""
    name = _file_name(F.col("source_file"))
    file_year = F.regexp_extract(name, r"(\d{4})-(\d{2})\.parquet$", 1).cast(T.IntegerType())
    file_month = F.regexp_extract(name, r"(\d{4})-(\d{2})\.parquet$", 2).cast(T.IntegerType())
    outside = F.col("pickup_datetime").isNull() | (F.col("pickup_year") != file_year) | (F.col("pickup_month") != file_month)
    return (
        silver.where(outside)
        .groupBy(name.alias("file_name"), "pickup_year", "pickup_month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def silver_partition_inventory(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*spec.PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files")
    )


# --- Raw file profiles ----------------------------------------------------------


def duplicate_rows_by_file(conformed: DataFrame) -> DataFrame:
    """Rows, distinct rows, distinct silver keys and distinct gold keys per raw file.

    The raw rows are shuffled and sorted once, by the gold key, then by the rest
    of the silver key and by the other columns. Equal rows and equal keys then
    stand together, so a row that differs from the one before it starts a new
    one, and all four counts come from the same pass.
    """
    rest = [c for c in spec.SILVER_KEY if c not in spec.GOLD_KEY]
    others = [c for c in spec.CONFORMED_COLUMNS if c not in spec.SILVER_KEY]
    named = conformed.withColumn("file_name", _file_name(F.col("source_file")))
    same_gold_key = Window.partitionBy(*times_first(named.schema, ["file_name", *spec.GOLD_KEY])).orderBy(*rest, *others)

    def starts(columns: list[str]) -> F.Column:
        """Whether the row differs in ``columns`` from the one before it."""
        values = F.struct(*columns)
        return ~F.lag(values).over(same_gold_key).eqNullSafe(values)

    marked = named.select(
        "file_name",
        starts([*rest, *others]).alias("_row"),
        starts(rest).alias("_silver"),
        (F.row_number().over(same_gold_key) == 1).alias("_gold"),
    )
    return marked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_row").alias("distinct_rows"),
        F.count_if("_silver").alias("silver_keys"),
        F.count_if("_gold").alias("gold_keys"),
    )


def null_profile_by_file(conformed: DataFrame) -> DataFrame:
    """NULLs per conformed trip column and raw file, one aggregate pass."""
    named = conformed.withColumn("file_name", _file_name(F.col("source_file")))
    sums = named.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in spec.TRIP_COLUMNS],
    )
    return sums.unpivot(["file_name", "rows"], list(spec.TRIP_COLUMNS), "column_name", "nulls").select(
        "file_name", "column_name", "rows", "nulls"
    )
