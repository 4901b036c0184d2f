"""The load as a team runs it: once a month, each time as a new application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..scope import DEFAULT_SCOPE, Scope
from ..session import new_run_folder
from ..sources.catalog import forget_tables
from .deploy import Deployment, open_deployment, run_load_all
from .load import load_gold


def load_month_by_month(spark: SparkSession, source_root: str) -> DataFrame:
    """Gold after five monthly loads and a last gold load over all five months.

    Each load opens the tables that the one before left, reads the files of its
    own month only, and leaves gold's other months alone. Trips that came in a
    later month's file reach gold by the last step, which reads no files.
    Between the loads the catalogue forgets the tables, as one in memory does
    when its application ends, so only names and storage are shared.
    """
    root = new_run_folder(spark, "monthly")
    tag = root.rsplit("-", 1)[-1]

    def application() -> Deployment:
        return open_deployment(spark, root, source_root, f"silver_{tag}.taxi", f"gold_{tag}.taxi")

    for month in DEFAULT_SCOPE.months:
        tables = application()
        run_load_all(spark, tables, Scope(DEFAULT_SCOPE.year, (month,), DEFAULT_SCOPE.fleets))
        forget_tables(spark, tables.layers)
    tables = application()
    load_gold(spark, tables.layers, DEFAULT_SCOPE)
    return tables.gold(spark)
