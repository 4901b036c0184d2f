"""One row per business key, with a repeatable survivor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import times_first

_RANK = "_survivor_rank"


def keep_one_per_key(df: DataFrame, keys, order_desc, by_range=()) -> DataFrame:
    """Keep, for each key, the row greatest in ``order_desc`` (NULL lowest).

    Keys group NULL with NULL. When ``order_desc`` lists every non-key column,
    only identical rows tie, so the result does not depend on input order or
    partitioning.

    ``by_range`` names columns that follow from the key, such as the partition
    of a table. The rows then come in ranges of these columns, a few values to a
    task, and can be written by them without another shuffle. They are sorted
    only after the shuffle. Without it, a key repeated many times is cut down
    before the shuffle.
    """
    ordered_keys = times_first(df.schema, keys)
    others = [c for c in by_range if c not in ordered_keys]
    if by_range:  # windows group floating-point keys by a normalised value, which a range of them would not serve
        finer = [k for k in ordered_keys if k not in by_range and not isinstance(df.schema[k].dataType, T.FractionalType)]
        df = df.repartitionByRange(*by_range, *finer)
    window = Window.partitionBy(*[F.col(k) for k in (*ordered_keys, *others)]).orderBy(
        *[F.col(c).desc_nulls_last() for c in order_desc if c not in others]
    )
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)
