"""Expressions for converting warehouse execution time to credits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import translate

WAREHOUSE_SERVICE = "WAREHOUSE_METERING"
MS_PER_HOUR = 3_600_000

# Warehouse sizes in ascending order. The smallest costs one credit per hour, and the rate doubles with each size.
WAREHOUSE_SIZES = (
    "X-Small",
    "Small",
    "Medium",
    "Large",
    "X-Large",
    "2X-Large",
    "3X-Large",
    "4X-Large",
    "5X-Large",
    "6X-Large",
)


def is_warehouse_metering() -> Column:
    """Check whether a metering row is for a warehouse rather than a serverless service."""
    return F.col("service_type") == WAREHOUSE_SERVICE


def hourly_rate(largest: str, otherwise: int) -> Column:
    """Return credits per hour for each ``warehouse_size`` up to ``largest``, or ``otherwise`` for any other size."""
    rated_sizes = WAREHOUSE_SIZES[: WAREHOUSE_SIZES.index(largest) + 1]
    return translate(
        "warehouse_size",
        {size: 2**index for index, size in enumerate(rated_sizes)},
        otherwise,
    )


def sum_estimated_credits(rate: Column, condition: Column | None = None) -> Column:
    """Sum estimated query credits (execution time * rate), optionally filtered by ``condition``; 0 if no rows match.

    Integer milliseconds are summed before dividing, so equal costs compare exactly equal regardless of row order.
    """
    cost = F.col("execution_time") * rate
    return (
        F.coalesce(
            F.sum(cost if condition is None else F.when(condition, cost)), F.lit(0)
        )
        / MS_PER_HOUR
    )
