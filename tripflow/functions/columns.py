"""Column builders shared by the loaders and the questions.

All are compositions of built-in Spark SQL functions, so they stay inside
whole-stage code generation. Rounding is half up from the exact value: sums
and means are computed over decimals (money and distances are decimal
quantities stored as doubles), so a mean of 10.015 rounds to 10.02 and not to
10.01 as the binary double would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact working type for amounts: 19 integer digits, 9 decimals.
EXACT = T.DecimalType(28, 9)
# Working type for counts in exact ratios.
COUNT_EXACT = T.DecimalType(20, 0)


def optional_column(schema: T.StructType, candidates, dtype: T.DataType, alias: str) -> Column:
    """Cast and rename the first candidate column present, else a typed NULL.

    A candidate matches by exact name first; failing that, by name ignoring
    case. The lookup happens on the schema at plan time, not per row.
    """
    name = resolve_name(schema, candidates)
    if name is None:
        return F.lit(None).cast(dtype).alias(alias)
    return cast_value(F.col(f"`{name}`"), dtype).alias(alias)


def required_column(schema: T.StructType, name: str, dtype: T.DataType, alias: str) -> Column:
    """Like ``optional_column`` for a column the layout must have."""
    found = resolve_name(schema, (name,))
    if found is None:
        raise ValueError(f"required column {name!r} is missing; columns: {', '.join(schema.names)}")
    return cast_value(F.col(f"`{found}`"), dtype).alias(alias)


def resolve_name(schema: T.StructType, candidates) -> str | None:
    names = schema.names
    for c in candidates:
        if c in names:
            return c
    lowered = {n.lower(): n for n in names}
    for c in candidates:
        if c.lower() in lowered:
            return lowered[c.lower()]
    return None


def times_first(schema: T.StructType, keys) -> list[str]:
    """``keys`` with timestamps before the others.

    Sorts compare the first column fastest, and times tell most trips apart,
    while a fleet or vendor is the same for millions.
    """
    return sorted(keys, key=lambda k: not isinstance(schema[k].dataType, (T.TimestampType, T.TimestampNTZType)))


def cast_value(col: Column, dtype: T.DataType) -> Column:
    """Cast that never fails a load: a value that cannot convert becomes NULL."""
    return col.try_cast(dtype)


def all_of(conditions) -> Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conditions)


def any_of(conditions) -> Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def duration_minutes(start: Column, end: Column) -> Column:
    return duration_seconds(start, end) / F.lit(60.0)


def weekday_name(ts: Column) -> Column:
    """Full English day name, e.g. 'Sunday'."""
    return F.date_format(ts, "EEEE")


def weekday_number(ts: Column) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(ts)


def exact(col: Column) -> Column:
    return col.cast(EXACT)


def mean_half_up(col: Column, digits: int) -> Column:
    """Mean of a decimal quantity, rounded half up from the exact mean."""
    return F.round(F.avg(exact(col)), digits).cast(T.DoubleType())


def sum_half_up(col: Column, digits: int) -> Column:
    return F.round(F.sum(exact(col)), digits).cast(T.DoubleType())


def round_exact(col: Column, digits: int) -> Column:
    """Round an exact (decimal) value half up and return a double."""
    return F.round(col, digits).cast(T.DoubleType())


def ratio_half_up(numerator: Column, denominator: Column, digits: int) -> Column:
    """numerator / denominator, rounded half up; NULL when the denominator is 0.

    Both sides should be exact (counts or decimal sums); the division runs in
    decimal arithmetic so ties such as 1/32 = 0.03125 round up.
    """
    num = numerator.cast(EXACT)
    den = denominator.cast(EXACT)
    return F.when(den != 0, F.round(num / den, digits)).cast(T.DoubleType())


def percent_change_half_up(value: Column, before: Column) -> Column:
    """Change from ``before`` to ``value`` in percent, rounded half up to two
    decimals; NULL without a value before or when it is 0.

    A quotient cut to whole hundredths is corrected by comparing its exact
    remainder with one half, so no digit is rounded twice.
    """
    wide = T.DecimalType(38, 9)
    base = F.abs(before).cast(wide)
    scaled = (F.abs(value - before) * 10_000).cast(wide)
    rest = (scaled % base).cast(wide)
    whole = ((scaled - rest) / base).cast(T.DecimalType(38, 0))
    size = whole + F.when(rest * 2 >= base, 1).otherwise(0)
    sign = F.when((value < before) != (before < 0), -1).otherwise(1)
    return F.when(before != 0, (size * sign).cast(T.DoubleType()) / 100)


def count_ratio_half_up(part: Column, whole: Column, digits: int) -> Column:
    """part / whole for counts, rounded half up exactly."""
    return F.when(
        whole != 0,
        F.round(part.cast(COUNT_EXACT) / whole.cast(COUNT_EXACT), digits),
    ).cast(T.DoubleType())
