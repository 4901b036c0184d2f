"""Ad hoc SQL over the layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.catalog import LayerTables

# An analyst's example: how much of each fleet's silver reaches gold, per month.
EXAMPLE_STATEMENT = """
SELECT s.taxi_type, s.pickup_month, COUNT(*) AS silver_rows, MAX(g.gold_rows) AS gold_rows
FROM silver s
LEFT JOIN (
    SELECT taxi_type, pickup_month, COUNT(*) AS gold_rows
    FROM gold WHERE pickup_year = :year GROUP BY taxi_type, pickup_month
) g ON s.taxi_type = g.taxi_type AND s.pickup_month = g.pickup_month
WHERE s.pickup_year = :year
GROUP BY s.taxi_type, s.pickup_month
"""


def query_layers(spark: SparkSession, layers: LayerTables, statement: str, args: dict | None = None) -> DataFrame:
    """Run ``statement`` with the silver and gold tables visible as views
    ``silver`` and ``gold``; named parameters (``:name``) come from ``args``."""
    spark.table(layers.silver).createOrReplaceTempView("silver")
    spark.table(layers.gold).createOrReplaceTempView("gold")
    return spark.sql(statement, args=args if args is not None else {"year": 2023})
