"""Revenue after refunds, each paired with the charge it reverses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import exact, round_exact

TRIP = ("taxi_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id")


def net_revenue_after_refunds(valid: DataFrame) -> DataFrame:
    """Charges, reversed charges, refunds without a charge, and net revenue of
    each fleet and month, from valid silver trips.

    Silver holds a total once for each trip, so grouping trips by the size of
    their total brings a charge and its refund together: one shuffle pairs
    them, and NULL keys count as equal.
    """
    total = F.col("total_amount")
    pairs = valid.groupBy(*TRIP, "pickup_month", F.abs(total).alias("amount")).agg(
        F.max(total > 0).alias("charged"), F.max(total < 0).alias("refunded")
    )
    amount = exact(F.col("amount"))
    charged, refunded = F.col("charged"), F.col("refunded")

    def total_of(rows, value=amount):
        return F.coalesce(F.sum(F.when(rows, value)), F.lit(0))

    paid = charged & ~refunded
    return pairs.groupBy("taxi_type", "pickup_month").agg(
        F.count_if(charged).alias("charges"),
        round_exact(total_of(charged), 2).alias("gross_revenue"),
        F.count_if(charged & refunded).alias("reversed"),
        round_exact(total_of(charged & refunded), 2).alias("reversed_amount"),
        F.count_if(refunded & ~charged).alias("orphan_refunds"),
        round_exact(total_of(refunded & ~charged, -amount), 2).alias("orphan_amount"),
        round_exact(total_of(paid) + total_of(refunded & ~charged, -amount), 2).alias("net_revenue"),
        (F.sum(F.when(paid, amount)).cast("double") / F.count_if(paid)).alias("avg_paid"),
    )
