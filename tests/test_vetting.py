"""Faults of landed files, each on a small file made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tripflow.plans.vetting import file_fault

JANUARY, MARCH = dt.datetime(2023, 1, 31, 23, 59), dt.datetime(2023, 3, 1)
TIMES = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


@pytest.mark.parametrize("rows, columns, fault", [
    ([(MARCH, MARCH), (MARCH, None), (JANUARY, MARCH)], TIMES, None),
    ([(MARCH, MARCH), (JANUARY, MARCH)], TIMES, "wrong_period"),
    ([(MARCH, MARCH), (None, MARCH)], TIMES, "wrong_period"),
    ([], TIMES, "wrong_period"),
    ([(MARCH, 1)], "tpep_pickup_datetime timestamp_ntz, VendorID int", "missing_column"),
    ([(1, MARCH)], "VendorID int, tpep_dropoff_datetime timestamp_ntz", "missing_column"),
    ([("2023-03-05 10:00:00", "?"), ("soon", "?"), ("2023-03-05", "?")], "TPEP_pickup_datetime string, tpep_dropoff_datetime string", None),
])
def test_first_fault_of_a_file(spark, tmp_path, rows, columns, fault):
    path = f"{tmp_path}/file.parquet"
    spark.createDataFrame(rows, columns).write.parquet(path)
    assert file_fault(spark, "yellow", 2023, 3, path) == fault


def test_one_damaged_part_makes_a_file_unreadable(spark, tmp_path):
    path = tmp_path / "file.parquet"
    assert file_fault(spark, "yellow", 2023, 3, str(path)) == "unreadable"
    spark.createDataFrame([(MARCH, MARCH)] * 4, TIMES).repartition(4).write.parquet(str(path))
    assert file_fault(spark, "yellow", 2023, 3, str(path)) is None
    part = sorted(path.glob("part-*"))[-1]
    part.write_bytes(part.read_bytes()[:-20])
    (path / f".{part.name}.crc").write_bytes(b"")
    assert file_fault(spark, "yellow", 2023, 3, str(path)) == "unreadable"
