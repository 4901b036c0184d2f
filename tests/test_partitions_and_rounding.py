"""Exact partition choice, single rounding and revenue windows of a stream."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import functions as F

from tripflow import jobs, spec
from tripflow.functions.columns import percent_change_half_up
from tripflow.plans.deploy import loaded_deployment
from tripflow.scope import Scope
from tripflow.sources.bronze import scan_bronze
from tripflow.sources.catalog import partition_filter


def test_partition_filter_takes_no_other_combination(spark):
    rows = [(2023, 1, "yellow"), (2023, 2, "green"), (2023, 1, "green"), (2022, 2, "green"), (None, 1, "green")]
    table = spark.createDataFrame(rows, "pickup_year int, pickup_month int, taxi_type string")
    wanted = [(2023, 1, "yellow"), (2023, 2, "green"), (None, 1, "green")]
    found = table.where(partition_filter(wanted, table.columns)).collect()
    assert {tuple(r) for r in found} == set(wanted)
    assert table.where(partition_filter([], table.columns)).count() == 0


def test_percent_change_rounds_once(spark):
    rows = [("112.3449996", "100"), ("100.125", "100"), ("99.875", "100"), ("-50", "-100"), ("5", "0"), ("5", None), ("200", "100")]
    table = spark.createDataFrame([(i, Decimal(a), b and Decimal(b)) for i, (a, b) in enumerate(rows)], "i int, value decimal(28,9), before decimal(28,9)")
    found = table.orderBy("i").select(percent_change_half_up(F.col("value"), F.col("before"))).collect()
    assert [r[0] for r in found] == [12.34, 0.13, -0.13, -50.0, None, None, 100.0]


def test_upsert_returns_each_silver_key_once(spark, data_dir):
    table = jobs.upsert_silver(spark, f"{data_dir}/sf0.001")
    assert table.count() == table.select(*spec.SILVER_KEY).distinct().count()


def test_revenue_windows_lose_no_month(spark, data_dir):
    windows = jobs.stream_watermarked_revenue(spark, f"{data_dir}/sf0.001").where(F.year("window_start") == 2023)
    closed = {r.month: r.trips for r in windows.groupBy(F.month("window_start").alias("month")).agg(F.sum("trips").alias("trips")).collect()}
    assert set(closed) == {1, 2, 3, 4, 5}
    # The first three files of each fleet came together, so none of their trips was late.
    d = loaded_deployment(spark, f"{data_dir}/sf0.001")
    arrived = scan_bronze(spark, d.bronze_root, Scope(2023, (1, 2, 3))).where("pickup_year = 2023")
    file_month = F.regexp_extract("source_file", r"-(\d{2})\.parquet$", 1).cast("int")
    counted = arrived.where(F.col("pickup_month") <= file_month).groupBy("pickup_month").count()
    expected = {r.pickup_month: r["count"] for r in counted.collect()}
    assert (closed[1], closed[2]) == (expected[1], expected[2])
