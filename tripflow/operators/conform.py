"""Conforming raw trip layouts to the typed trip columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import spec
from ..functions.columns import cast_value, optional_column, required_column, resolve_name

# Raw columns that are lineage, not trip data.
LINEAGE_RAW_COLUMNS = ("file_name",)


def fleet_columns(schema: T.StructType, fleet: str) -> list[Column]:
    """The 20 trip columns of ``spec.TRIP_RULES`` for one fleet's raw layout."""
    pickup, dropoff = spec.FLEET_TIMESTAMPS[spec.check_fleet(fleet)]
    out = []
    for rule in spec.TRIP_RULES:
        if rule.name == "taxi_type":
            out.append(F.lit(fleet).alias("taxi_type"))
            continue
        sources = tuple(s.format(pickup=pickup, dropoff=dropoff) for s in rule.sources)
        if rule.required:
            out.append(required_column(schema, sources[0], rule.dtype, rule.name))
        else:
            out.append(optional_column(schema, sources, rule.dtype, rule.name))
    return out


def mapped_raw_columns(schema: T.StructType, fleet: str) -> dict[str, str]:
    """Physical column name -> silver column it feeds, for one layout."""
    pickup, dropoff = spec.FLEET_TIMESTAMPS[spec.check_fleet(fleet)]
    mapped = {}
    for rule in spec.TRIP_RULES:
        sources = tuple(s.format(pickup=pickup, dropoff=dropoff) for s in rule.sources)
        name = resolve_name(schema, sources) if sources else None
        if name is not None:
            mapped[name] = rule.name
    return mapped


def extra_raw_columns(schema: T.StructType, fleet: str) -> list[str]:
    """Raw columns the mapping does not know, lineage excluded."""
    mapped = mapped_raw_columns(schema, fleet)
    return [n for n in schema.names if n not in mapped and n not in LINEAGE_RAW_COLUMNS]


def published_file() -> Column:
    """Path of the landed file a row was read from, without the part that one
    task wrote.

    The part's name is at hand, which spares each row a search through its path.
    Only where the path writes the name with escapes must it be searched.
    """
    path, name = F.col("_metadata.file_path"), F.col("_metadata.file_name")
    part = F.substring_index(path, "/", -1)
    return (
        F.when(~name.startswith("part-"), path)
        .when(path.endswith(name), F.left(path, F.length(path) - F.length(name) - 1))
        .otherwise(F.left(path, F.length(path) - F.length(part) - 1))
    )


def derive_period(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Add calendar ``pickup_year`` and ``pickup_month`` (NULL for a NULL time)."""
    return df.withColumns({
        "pickup_year": F.year(F.col(ts)).cast(T.IntegerType()),
        "pickup_month": F.month(F.col(ts)).cast(T.IntegerType()),
    })


def conform_schema(raw: DataFrame, fleet: str, keep_extra_columns: bool = False) -> DataFrame:
    """Project one raw layout to the conformed trip columns with file lineage.

    Unlisted raw columns are dropped unless ``keep_extra_columns``; then they
    are kept after the conformed columns, numbers as double and anything else
    as string. Lineage comes from the file each row was read from.
    """
    columns = fleet_columns(raw.schema, fleet)
    columns.append(published_file().alias("source_file"))
    extra_names = extra_raw_columns(raw.schema, fleet) if keep_extra_columns else []
    for name in extra_names:
        dtype = raw.schema[name].dataType
        target = T.DoubleType() if isinstance(dtype, T.NumericType) else T.StringType()
        columns.append(cast_value(F.col(f"`{name}`"), target).alias(name))
    conformed = derive_period(raw.select(*columns))
    return conformed.select(*spec.CONFORMED_COLUMNS, *extra_names)


def union_batches(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Concatenate conformed batches by column name, keeping repeats."""
    if not frames:
        raise ValueError("no batches to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)
