"""Landing months that many tasks copy, and copies that died halfway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripflow.scope import Scope
from tripflow.sources.bronze import scan_bronze
from tripflow.sources.files import HadoopFiles
from tripflow.sources.landing import PublisherTables, is_landed, land_trip_files, unfinished_marker, verify_landing

SCOPE = Scope(2023, (2, 3), ("yellow",))


@pytest.fixture
def publisher(spark, data_dir, tmp_path):
    """A publisher whose files lie in several pieces, below a folder with a space."""
    root = f"{tmp_path}/the publisher"
    for table in ("yellow_trips_v1", "yellow_trips_v2"):
        spark.read.parquet(f"{data_dir}/odd/{table}.parquet").repartition(5).write.parquet(f"{root}/{table}.parquet")
    return PublisherTables(root)


def statuses(report):
    return {r.file_name: r.status for r in report.collect()}


def test_a_month_in_many_parts_lands_whole_and_unchanged(spark, publisher, tmp_path):
    bronze = f"{tmp_path}/bronze"
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 50)
    try:
        for _ in range(2):  # the second landing replaces the first
            report = land_trip_files(spark, SCOPE, publisher, bronze)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert set(statuses(report).values()) == {"ok"}
    for row in report.collect():
        landed = spark.read.parquet(row.target_path)
        source = publisher.read(spark, "yellow_trips_v2").where(F.col("file_name") == row.file_name)
        assert len(landed.inputFiles()) > 5 and landed.schema == source.schema
        assert landed.exceptAll(source).isEmpty() and source.exceptAll(landed).isEmpty()
    found = scan_bronze(spark, bronze, SCOPE).select("source_file").distinct().collect()
    assert {r.source_file.rsplit("/", 1)[1] for r in found} == set(statuses(report))


def test_a_copy_that_died_is_named_and_mended(spark, publisher, tmp_path):
    bronze = f"{tmp_path}/bronze"
    target = land_trip_files(spark, SCOPE, publisher, bronze).where("data_month = 3").first().target_path
    HadoopFiles(spark).write_text(unfinished_marker(target), "as a copy that died leaves it")
    catalogue = spark.createDataFrame([("yellow", "yellow_tripdata_2023-03.parquet", 2)], "fleet string, file_name string, revision int")
    found = {r.data_month: (r.listed, r.landed) for r in verify_landing(spark, SCOPE, catalogue, bronze).collect()}
    assert found == {2: (False, True), 3: (True, False)}
    with pytest.raises(FileNotFoundError, match="2023-03.parquet was not copied to its end"):
        scan_bronze(spark, bronze, SCOPE)
    land_trip_files(spark, SCOPE, publisher, bronze)
    assert is_landed(HadoopFiles(spark), target) and scan_bronze(spark, bronze, SCOPE).count() > 0


def test_a_missing_file_is_reported_and_the_others_land(spark, publisher, tmp_path):
    report = land_trip_files(spark, Scope(2023, (3, 12), ("yellow",)), publisher, f"{tmp_path}/bronze")
    assert statuses(report) == {"yellow_tripdata_2023-03.parquet": "ok", "yellow_tripdata_2023-12.parquet": "error"}
    assert "yellow_tripdata_2023-12.parquet" in report.where("status = 'error'").first().error
