"""The data dictionary against one count for each column."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripflow import jobs, spec
from tripflow.plans.deploy import loaded_deployment
from tripflow.plans.dictionary import column_profile


def test_profile_counts_values_exactly(spark):
    rows = [(0.0, "a", None), (-0.0, "A", None), (float("nan"), "a ", None), (None, "", None)]
    found = column_profile(spark.createDataFrame(rows, "x double, text string, nothing int")).collect()
    assert sorted(map(tuple, found)) == [("nothing", 4, 4, 0), ("text", 4, 0, 4), ("x", 4, 1, 2)]


def test_every_column_is_described_and_counted(spark, data_dir):
    source = f"{data_dir}/odd"
    found = {(r.table_name, r.column_name): r for r in jobs.layer_data_dictionary(spark, source).collect()}
    d = loaded_deployment(spark, source)
    for name, table, columns in (("silver", d.silver(spark), spec.SILVER_COLUMNS), ("gold", d.gold(spark), spec.GOLD_COLUMNS)):
        counts = table.agg(*[F.count(c).alias(f"filled_{c}") for c in columns], *[F.countDistinct(c).alias(c) for c in columns]).first()
        total = table.count()
        for position, column in enumerate(columns, 1):
            row = found.pop((name, column))
            assert (row.position, row.data_type) == (position, spec.column_type(column).simpleString())
            assert row.rows == total and row.nulls == row.rows - counts[f"filled_{column}"]
            assert row.distinct_values == counts[column]
            assert row.description.strip() not in ("", column)
    assert not found
