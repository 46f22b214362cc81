"""Synthetic orders at any scale, for sizing a cluster or testing a table layout before real data exists."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import translate
from tallyhouse.functions.dates import timestamp_ntz_literal

# Each of these statuses accounts for 1% of orders; the rest are shipped.
_RARE_STATUSES = ("cancelled", "returned", "processing")


def generate_orders(
    spark: SparkSession,
    num_orders: int,
    num_customers: int = 5000,
    num_products: int = 500,
    start: datetime = datetime(2026, 1, 1),
    num_days: int = 181,
    seed: int = 0,
) -> DataFrame:
    """Generate uniformly distributed ``raw_orders`` rows. Each row is deterministic given its ID and the seed."""

    def random_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "id"), F.lit(upper_bound))

    order_ts = F.timestamp_add(
        "SECOND", random_int("time", num_days * 86400), timestamp_ntz_literal(start)
    )
    return spark.range(1, num_orders + 1).select(
        F.col("id").alias("order_id"),
        (random_int("customer", num_customers) + 1).alias("customer_id"),
        order_ts.alias("order_ts"),
        translate(
            random_int("status", 100), dict(enumerate(_RARE_STATUSES)), "shipped"
        ).alias("order_status"),
        ((random_int("cents", 100_000) + 1) / 100)
        .cast("decimal(12,2)")
        .alias("amount"),
        F.format_string("P-%07d", random_int("product", num_products) + 1).alias(
            "product_sku"
        ),
        F.timestamp_add("MINUTE", random_int("delay", 60), order_ts).alias(
            "_ingested_at"
        ),
        F.col("id").alias("_seq"),
    )
