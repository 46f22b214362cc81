"""Order sharing for external consumers, with row-level security by region and personal data excluded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import explode_by_conditions
from tallyhouse.plans.shop.orders import get_current_customers, enrich_orders
from tallyhouse.sources.raw import read_table

Entitlements = Mapping[str, Sequence[str]]

ENTITLEMENTS: Entitlements = {
    "READER_A": ["NORTH"],
    "READER_B": ["SOUTH", "EAST"],
    "READER_C": ["NORTH", "ISLES"],
}

# Use an allowlist so that a column added to a source is never shared by accident.
SHARED_COLUMNS = ("consumer", "order_id", "sales_region", "order_ts", "amount")


def get_shared_orders(
    orders: DataFrame,
    users: DataFrame,
    entitlements: Entitlements,
    consumer: str | None = None,
) -> DataFrame:
    """Return the paid orders visible to ``consumer``, or to each consumer if None. Unknown consumers get no rows."""
    if consumer is not None:
        entitlements = {consumer: entitlements.get(consumer, [])}
    region = F.col("sales_region")
    is_shared_region = region.isin(
        [name for regions in entitlements.values() for name in regions]
    )
    paid_orders = orders.filter(F.col("amount") > 0).select(
        "order_id", "customer_id", "order_ts", "amount"
    )
    visible_orders = enrich_orders(
        paid_orders, get_current_customers(users).filter(is_shared_region)
    )
    consumer_filters = {
        name: region.isin(list(regions)) for name, regions in entitlements.items()
    }
    return explode_by_conditions(visible_orders, "consumer", consumer_filters).select(
        *SHARED_COLUMNS
    )


def register_share(shared_orders: DataFrame, name: str = "orders_for") -> None:
    """Register a SQL table function that filters orders by consumer: ``SELECT * FROM orders_for('READER_A')``."""
    shared_orders.createOrReplaceTempView(f"{name}_everyone")
    shared_orders.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(reader STRING) RETURNS TABLE "
        f"RETURN SELECT * FROM {name}_everyone WHERE consumer = reader"
    )


def entitled_orders_share(
    spark: SparkSession,
    data_dir: str,
    entitlements: Entitlements = ENTITLEMENTS,
    consumer: str | None = None,
) -> DataFrame:
    """Return orders without personal data, restricted to the regions each consumer is entitled to."""
    orders = read_table(spark, data_dir, "raw_orders")
    users = read_table(spark, data_dir, "raw_users")
    return get_shared_orders(orders, users, entitlements, consumer)
