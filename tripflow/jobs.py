"""Runnable jobs: each takes a Spark session and the folder of publisher
tables (``<root>/<table>.parquet``) and returns its result as a DataFrame.

Questions run on a deployment loaded once per Spark application with the
default scope (2023, January to May, both fleets). Loads and scenarios build
a fresh deployment of their own, so they never disturb each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators.quality import valid_trips
from .plans import questions as q
from .plans import anomalies, scenarios, streams, zone_graph
from .plans.deploy import loaded_deployment, new_deployment, run_load_all
from .plans import audit, daily_totals, dictionary, history, monthly, occupancy, pooling, publications, refunds, replace, trip_ids
from .plans.load import dedup_trip_batch as _dedup_batch, load_gold as _load_gold, load_silver as _load_silver
from .scope import DEFAULT_SCOPE, Scope
from .sources.bronze import scan_bronze
from .sources.catalog import create_layer_tables
from .sources.landing import PublisherTables, land_trip_files as _land, verify_landing as _verify
from .sources.schema import schema_drift_report as _drift


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return loaded_deployment(spark, root).gold(spark)


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return loaded_deployment(spark, root).silver(spark)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_trips(_silver(spark, root), DEFAULT_SCOPE.year, DEFAULT_SCOPE.months)


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return PublisherTables(root).read(spark, "taxi_zones")


def _conformed(spark: SparkSession, root: str) -> DataFrame:
    d = loaded_deployment(spark, root)
    return scan_bronze(spark, d.bronze_root, DEFAULT_SCOPE)


# --- Loading ------------------------------------------------------------------


def land_trip_files(spark: SparkSession, root: str) -> DataFrame:
    """Land the default scope into a fresh bronze folder; the per-file report."""
    d = new_deployment(spark, root, "landing")
    return _land(spark, DEFAULT_SCOPE, d.source, d.bronze_root)


def verify_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land January to June, then check every expected file against the
    catalogue and bronze."""
    d = new_deployment(spark, root, "verify")
    scope = Scope(2023, (1, 2, 3, 4, 5, 6), ("yellow", "green"))
    _land(spark, scope, d.source, d.bronze_root)
    return _verify(spark, scope, d.source.read(spark, "trip_files"), d.bronze_root)


def scan_bronze_conformed(spark: SparkSession, root: str) -> DataFrame:
    return _conformed(spark, root)


def dedup_trip_batch(spark: SparkSession, root: str) -> DataFrame:
    return _dedup_batch(_conformed(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    d = loaded_deployment(spark, root)
    return _drift(spark, d.bronze_root, DEFAULT_SCOPE)


def load_silver(spark: SparkSession, root: str) -> DataFrame:
    """Create the tables, land the default scope and load silver; the silver table."""
    d = new_deployment(spark, root, "load-silver")
    create_layer_tables(spark, d.layers)
    _land(spark, DEFAULT_SCOPE, d.source, d.bronze_root)
    _load_silver(spark, d.layers, DEFAULT_SCOPE, d.bronze_root)
    return d.silver(spark)


def load_gold(spark: SparkSession, root: str) -> DataFrame:
    """Silver as load_silver leaves it, then the gold load; the gold table."""
    d = new_deployment(spark, root, "load-gold")
    create_layer_tables(spark, d.layers)
    _land(spark, DEFAULT_SCOPE, d.source, d.bronze_root)
    _load_silver(spark, d.layers, DEFAULT_SCOPE, d.bronze_root)
    _load_gold(spark, d.layers, DEFAULT_SCOPE)
    return d.gold(spark)


def load_all(spark: SparkSession, root: str) -> DataFrame:
    """The whole job from publisher files to gold; the gold table."""
    d = new_deployment(spark, root, "load-all")
    run_load_all(spark, d)
    return d.gold(spark)


def layer_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the loaded silver and gold tables, described and profiled."""
    return dictionary.layer_data_dictionary(spark, loaded_deployment(spark, root).layers)


def ad_hoc_layer_sql(spark: SparkSession, root: str, statement: str | None = None) -> DataFrame:
    """Run an analyst's statement over views ``silver`` and ``gold``."""
    from .plans.adhoc import EXAMPLE_STATEMENT, query_layers

    d = loaded_deployment(spark, root)
    return query_layers(spark, d.layers, statement or EXAMPLE_STATEMENT)


upsert_silver = scenarios.upsert_silver_restated
upsert_gold = scenarios.upsert_gold_restated
reload_restated_month = scenarios.reload_restated_month
rerun_unchanged_load = scenarios.rerun_unchanged_load
recover_interrupted_update = scenarios.recover_interrupted_update
restart_interrupted_load = scenarios.restart_interrupted_load
load_new_publications = publications.load_new_publications
refresh_daily_totals = daily_totals.refresh_daily_totals
silver_load_audit = audit.silver_load_audit
load_month_by_month = monthly.load_month_by_month
assign_trip_ids = trip_ids.assign_trip_ids
trip_version_history = history.trip_version_history
replace_restated_month = replace.replace_restated_month
load_next_month = scenarios.load_next_month
diff_restated_file = scenarios.diff_restated_file
accept_new_source_columns = scenarios.accept_new_source_columns


def peak_trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.peak_trips_in_progress(_gold(spark, root))


def net_revenue_after_refunds(spark: SparkSession, root: str) -> DataFrame:
    return refunds.net_revenue_after_refunds(_valid(spark, root))


def pooled_ride_savings(spark: SparkSession, root: str) -> DataFrame:
    return pooling.pooled_ride_savings(_valid(spark, root))


# --- Questions on gold ------------------------------------------------------------


def monthly_avg_total(spark: SparkSession, root: str) -> DataFrame:
    return q.monthly_avg_total(_gold(spark, root))


def hourly_avg_passengers(spark: SparkSession, root: str) -> DataFrame:
    return q.hourly_avg_passengers(_gold(spark, root))


def hourly_avg_passengers_min_one(spark: SparkSession, root: str) -> DataFrame:
    return q.hourly_avg_passengers(_gold(spark, root), at_least_one=True)


def weekday_avg_duration(spark: SparkSession, root: str) -> DataFrame:
    return q.weekday_avg_duration(_gold(spark, root))


def monthly_avg_total_by_fleet(spark: SparkSession, root: str) -> DataFrame:
    return q.monthly_avg_total_by_fleet(_gold(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return q.monthly_revenue(_gold(spark, root))


def daily_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    return q.daily_trip_summary(_gold(spark, root))


def weekday_hour_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return q.weekday_hour_trip_counts(_gold(spark, root))


def duration_percentiles_by_month(spark: SparkSession, root: str) -> DataFrame:
    return q.duration_percentiles_by_month(_gold(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return q.approx_duration_quantiles(_gold(spark, root))


def vendor_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return q.vendor_monthly_summary(_gold(spark, root))


def passenger_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    return q.passenger_count_distribution(_gold(spark, root))


def negative_totals_by_month(spark: SparkSession, root: str) -> DataFrame:
    return q.negative_totals_by_month(_gold(spark, root))


def running_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return q.running_revenue_by_month(_gold(spark, root))


def month_over_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    return q.month_over_month_revenue(_gold(spark, root))


def rolling_7day_trips(spark: SparkSession, root: str) -> DataFrame:
    return q.rolling_7day_trips(_gold(spark, root))


def longest_trips_per_month(spark: SparkSession, root: str) -> DataFrame:
    return q.longest_trips_per_month(_gold(spark, root))


def busiest_hour_per_day(spark: SparkSession, root: str) -> DataFrame:
    return q.busiest_hour_per_day(_gold(spark, root))


def sample_trips_by_month(spark: SparkSession, root: str) -> DataFrame:
    return q.sample_trips_by_month(_gold(spark, root))


# --- Questions on valid silver trips ---------------------------------------------


def top_pickup_zones_by_month(spark: SparkSession, root: str) -> DataFrame:
    return q.top_pickup_zones_by_month(_valid(spark, root), _zones(spark, root))


def zone_pair_trips(spark: SparkSession, root: str) -> DataFrame:
    return q.zone_pair_trips(_valid(spark, root))


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return q.borough_flow_matrix(_valid(spark, root), _zones(spark, root))


def airport_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    return q.airport_trip_summary(_valid(spark, root), _zones(spark, root))


def tip_rate_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return q.tip_rate_by_payment_type(_valid(spark, root))


def fare_per_mile_by_month(spark: SparkSession, root: str) -> DataFrame:
    return q.fare_per_mile_by_month(_valid(spark, root))


def trip_distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    return q.trip_distance_histogram(_valid(spark, root))


def avg_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return q.avg_speed_by_hour(_valid(spark, root))


def zone_rank_within_borough(spark: SparkSession, root: str) -> DataFrame:
    return q.zone_rank_within_borough(_valid(spark, root), _zones(spark, root))


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return q.payment_type_mix(_valid(spark, root))


def store_and_forward_share(spark: SparkSession, root: str) -> DataFrame:
    return q.store_and_forward_share(_valid(spark, root))


def zone_reference_check(spark: SparkSession, root: str) -> DataFrame:
    return q.zone_reference_check(_valid(spark, root), _zones(spark, root))


def approx_distinct_zone_pairs(spark: SparkSession, root: str) -> DataFrame:
    return q.approx_distinct_zone_pairs(_valid(spark, root))


def approx_top_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    return q.approx_top_pickup_zones(_valid(spark, root))


def gold_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return q.gold_key_collisions(_valid(spark, root))


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    return zone_graph.zone_flow_rank(_valid(spark, root))


def zone_components(spark: SparkSession, root: str) -> DataFrame:
    return zone_graph.zone_components(_valid(spark, root))


def fare_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.fare_anomaly_flags(_valid(spark, root))


# --- Silver and raw-file accounting -------------------------------------------------


def null_key_rows(spark: SparkSession, root: str) -> DataFrame:
    return q.null_key_rows(_silver(spark, root))


def monthly_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return q.monthly_trip_counts(_silver(spark, root), _gold(spark, root))


def quality_rejects_by_rule(spark: SparkSession, root: str) -> DataFrame:
    return q.quality_rejects_by_rule(_silver(spark, root))


def out_of_period_trips(spark: SparkSession, root: str) -> DataFrame:
    return q.out_of_period_trips(_silver(spark, root))


def silver_partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    d = loaded_deployment(spark, root)
    return q.silver_partition_inventory(spark.table(d.layers.silver))


def duplicate_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    return q.duplicate_rows_by_file(_conformed(spark, root))


def null_profile_by_file(spark: SparkSession, root: str) -> DataFrame:
    return q.null_profile_by_file(_conformed(spark, root))




# --- Streams ------------------------------------------------------------------

stream_ingest_new_files = streams.stream_ingest_new_files
stream_gold_upsert = streams.stream_gold_upsert
stream_dedup_trips = streams.stream_dedup_trips
stream_hourly_window_counts = streams.stream_hourly_window_counts
stream_running_zone_totals = streams.stream_running_zone_totals
stream_watermarked_revenue = streams.stream_watermarked_revenue
stream_file_profile = streams.stream_file_profile
stream_quarantine_stray_rows = streams.stream_quarantine_stray_rows
