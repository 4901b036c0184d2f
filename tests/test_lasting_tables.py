"""Tables that outlive the application that loaded them."""

from __future__ import annotations

import subprocess
import sys

import pytest

# What one application does: open the tables, load one month if asked, answer.
APPLICATION = """
import sys
from pyspark.sql import SparkSession
from tripflow import jobs
from tripflow.plans.deploy import open_deployment, run_load_all
from tripflow.scope import Scope

source, tables, month = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.tripflow.tables", tables)
         .config("spark.sql.warehouse.dir", tables + "/catalogue").getOrCreate())
if month != "0":
    run_load_all(spark, open_deployment(spark, tables, source), Scope(2023, (int(month),)))
print("months", [r.pickup_month for r in jobs.monthly_avg_total(spark, source).collect()])
"""


def run(source: str, tables: str, month: int) -> str:
    done = subprocess.run([sys.executable, "-c", APPLICATION, source, tables, str(month)], capture_output=True, text=True, check=True)
    return next(line for line in done.stdout.splitlines() if line.startswith("months"))


def test_a_new_application_extends_and_queries_existing_tables(data_dir, tmp_path):
    assert run(f"{data_dir}/sf0.001", str(tmp_path), 1) == "months [1]"
    assert run(f"{data_dir}/sf0.001", str(tmp_path), 2) == "months [1, 2]"
    assert run("/no/such/source", str(tmp_path), 0) == "months [1, 2]"
