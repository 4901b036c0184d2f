"""Row rules that decide which silver trips reach gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import all_of


def filter_period(df: DataFrame, year: int, months) -> DataFrame:
    """Keep one pickup year and a set of pickup months; a NULL period is dropped.

    The predicate is on the partition columns, so a table scan prunes
    partitions instead of reading them.
    """
    return df.where((F.col("pickup_year") == F.lit(year)) & F.col("pickup_month").isin([int(m) for m in months]))


def require_not_null(df: DataFrame, columns) -> DataFrame:
    """Drop rows with a NULL in any of ``columns`` (NaN is a value, not NULL)."""
    return df.where(all_of(F.col(c).isNotNull() for c in columns))


def require_ordered(df: DataFrame, start: str = "pickup_datetime", end: str = "dropoff_datetime") -> DataFrame:
    """Keep rows whose end is not before their start; zero-length trips stay."""
    return df.where(F.col(end) >= F.col(start))


def require_positive_duration(df: DataFrame, start: str = "pickup_datetime", end: str = "dropoff_datetime") -> DataFrame:
    """Keep rows with both times and the end strictly after the start."""
    return df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start)))


def valid_trips(silver: DataFrame, year: int, months) -> DataFrame:
    """Silver rows that pass the gold rules: in period, times and total
    present, dropoff not before pickup. Negative totals, NULL vendors and NULL
    passenger counts stay."""
    df = filter_period(silver, year, months)
    df = require_not_null(df, ("pickup_datetime", "dropoff_datetime", "total_amount"))
    return require_ordered(df)
