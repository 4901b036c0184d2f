"""Declarative description of the taxi-trip tables.

Everything that is specific to taxi trips lives here: the raw layouts the
publisher uses, how raw columns map to the typed trip table, the silver and
gold schemas with their comments, the business keys and the partitioning.
The operators elsewhere in the package are generic DataFrame functions that
take these lists as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Fleets the loader knows, with the raw names of their two trip timestamps.
# Yellow cabs use the taximeter (tpep_) prefix, green cabs the livery (lpep_) one.
FLEET_TIMESTAMPS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}

# Publisher file name of one fleet and month, e.g. yellow_tripdata_2023-01.parquet.
FILE_NAME_FORMAT = "{fleet}_tripdata_{year:04d}-{month:02d}.parquet"


@dataclass(frozen=True)
class ColumnRule:
    """How one silver column is produced from a raw file.

    ``sources`` lists raw spellings in order of preference; the first one
    present wins (exact name first, then a case-insensitive match). An empty
    list means the value is not read from the file (fleet, lineage, period).
    ``{pickup}`` and ``{dropoff}`` stand for the fleet's timestamp names.
    """

    name: str
    dtype: T.DataType
    sources: tuple[str, ...]
    comment: str
    required: bool = False


# Silver columns 1-20 are trip columns taken from the raw file; 21-23 are
# lineage and period; 24-25 are audit columns set by the merge.
TRIP_RULES: tuple[ColumnRule, ...] = (
    ColumnRule("taxi_type", T.StringType(), (), "Fleet: yellow or green"),
    ColumnRule("vendor_id", T.LongType(), ("VendorID",), "Technology vendor code"),
    ColumnRule("pickup_datetime", T.TimestampType(), ("{pickup}",), "Meter engaged (wall clock)", True),
    ColumnRule("dropoff_datetime", T.TimestampType(), ("{dropoff}",), "Meter disengaged (wall clock)", True),
    ColumnRule("passenger_count", T.DoubleType(), ("passenger_count",), "Driver-entered passengers"),
    ColumnRule("trip_distance", T.DoubleType(), ("trip_distance",), "Miles on the meter"),
    ColumnRule("rate_code_id", T.DoubleType(), ("RatecodeID",), "Rate code in force at the end of the trip"),
    ColumnRule("store_and_fwd_flag", T.StringType(), ("store_and_fwd_flag",), "Y when held in the vehicle before sending"),
    ColumnRule("pu_location_id", T.LongType(), ("PULocationID",), "Pickup zone"),
    ColumnRule("do_location_id", T.LongType(), ("DOLocationID",), "Dropoff zone"),
    ColumnRule("payment_type", T.LongType(), ("payment_type",), "Payment code"),
    ColumnRule("fare_amount", T.DoubleType(), ("fare_amount",), "Time-and-distance fare"),
    ColumnRule("extra", T.DoubleType(), ("extra",), "Extras and surcharges"),
    ColumnRule("mta_tax", T.DoubleType(), ("mta_tax",), "Transit tax"),
    ColumnRule("tip_amount", T.DoubleType(), ("tip_amount",), "Tip (card tips only)"),
    ColumnRule("tolls_amount", T.DoubleType(), ("tolls_amount",), "Tolls paid"),
    ColumnRule("improvement_surcharge", T.DoubleType(), ("improvement_surcharge",), "Improvement surcharge"),
    ColumnRule("total_amount", T.DoubleType(), ("total_amount",), "Amount charged"),
    ColumnRule("congestion_surcharge", T.DoubleType(), ("congestion_surcharge",), "Congestion surcharge"),
    ColumnRule("airport_fee", T.DoubleType(), ("airport_fee", "Airport_fee"), "Airport pickup fee"),
)

TRIP_COLUMNS: tuple[str, ...] = tuple(r.name for r in TRIP_RULES)
LINEAGE_COLUMNS: tuple[str, ...] = ("source_file", "pickup_year", "pickup_month")
AUDIT_COLUMNS: tuple[str, ...] = ("last_ingestion", "last_updated")

# Columns of a conformed raw batch, in table order.
CONFORMED_COLUMNS: tuple[str, ...] = TRIP_COLUMNS + LINEAGE_COLUMNS
# Columns of the silver table, in table order.
SILVER_COLUMNS: tuple[str, ...] = CONFORMED_COLUMNS + AUDIT_COLUMNS

PARTITION_COLUMNS: tuple[str, ...] = ("pickup_year", "pickup_month", "taxi_type")

SILVER_KEY: tuple[str, ...] = (
    "taxi_type", "vendor_id", "pickup_datetime", "dropoff_datetime",
    "pu_location_id", "do_location_id", "total_amount",
)
# Non-key, non-audit silver columns: compared by the merge and, in this
# order, used to pick the surviving repeat of a key.
SILVER_COMPARED: tuple[str, ...] = tuple(c for c in CONFORMED_COLUMNS if c not in SILVER_KEY)
# Columns a changed silver row takes from the batch (the key total is a no-op).
SILVER_ASSIGNED: tuple[str, ...] = SILVER_COMPARED + ("total_amount",)

GOLD_COLUMNS: tuple[str, ...] = (
    "vendor_id", "passenger_count", "total_amount", "pickup_datetime",
    "dropoff_datetime", "pickup_year", "pickup_month", "taxi_type",
)
GOLD_KEY: tuple[str, ...] = ("vendor_id", "pickup_datetime", "dropoff_datetime", "taxi_type")
GOLD_COMPARED: tuple[str, ...] = ("passenger_count", "total_amount")
GOLD_ASSIGNED: tuple[str, ...] = ("passenger_count", "total_amount", "pickup_year", "pickup_month")
# Survivor order among silver rows sharing a gold key: newest load first,
# then the greatest total, then the greatest passenger count.
GOLD_SURVIVOR_ORDER: tuple[str, ...] = ("last_ingestion", "total_amount", "passenger_count")

_TYPES = {r.name: r.dtype for r in TRIP_RULES}
_TYPES.update(
    source_file=T.StringType(),
    pickup_year=T.IntegerType(),
    pickup_month=T.IntegerType(),
    last_ingestion=T.TimestampType(),
    last_updated=T.TimestampType(),
)

_COMMENTS = {r.name: r.comment for r in TRIP_RULES}
_COMMENTS.update(
    source_file="Path of the bronze file the row was read from",
    pickup_year="Calendar year of the pickup",
    pickup_month="Calendar month of the pickup",
    last_ingestion="Time the row was first inserted",
    last_updated="Time the row was last changed by a load; NULL if never",
)

SILVER_COMMENT = (
    "Typed trips of every loaded fleet and file, one row per silver key, "
    "out-of-period pickups kept, with file lineage and load audit times"
)
GOLD_COMMENT = (
    "Valid in-period trips of both fleets for analysis, one row per vendor, "
    "fleet and trip times"
)


def column_type(name: str) -> T.DataType:
    return _TYPES[name]


def column_comment(name: str) -> str:
    return _COMMENTS[name]


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


CONFORMED_SCHEMA = struct_of(CONFORMED_COLUMNS)
SILVER_SCHEMA = struct_of(SILVER_COLUMNS)
GOLD_SCHEMA = struct_of(GOLD_COLUMNS)


def file_name(fleet: str, year: int, month: int) -> str:
    return FILE_NAME_FORMAT.format(fleet=fleet, year=year, month=month)


def check_fleet(fleet: str) -> str:
    if fleet not in FLEET_TIMESTAMPS:
        known = ", ".join(sorted(FLEET_TIMESTAMPS))
        raise ValueError(f"unknown fleet {fleet!r}; known fleets: {known}")
    return fleet

# Order of the columns outside the mapping that the publisher is known to add;
# any others follow by name.
EXTRA_COLUMNS = ("trip_type", "ehail_fee")
