"""Order and customer definitions shared by the batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present
from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import get_latest_versions

ORDER_COLUMNS = ("order_id", "customer_id", "order_ts", "amount")


def is_return() -> Column:
    """Check whether an order log row records a return. The status must match exactly."""
    return F.col("order_status") == "returned"


def clean_orders(orders: DataFrame) -> DataFrame:
    """Filter out returns and rows with a null status. The log is append-only, so duplicate rows are kept."""
    return orders.filter(~is_return()).select(*ORDER_COLUMNS)


def staged_orders(orders: DataFrame) -> DataFrame:
    """Return the cleaned orders with a lowercase ``order_status``."""
    return orders.filter(~is_return()).select(
        *ORDER_COLUMNS, F.lower("order_status").alias("order_status")
    )


def get_customer_versions(users: DataFrame) -> DataFrame:
    """Map user records to the customer schema, dropping rows with a null ``user_id``."""
    valid_users = users.filter(present("user_id"))
    return valid_users.select(
        F.col("user_id").alias("customer_id"), "user_name", "sales_region", "_seq"
    )


def get_current_customers(users: DataFrame) -> DataFrame:
    """Return the latest record for each customer."""
    return get_latest_versions(get_customer_versions(users), "customer_id")


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's name and region to each order, dropping orders with no matching customer."""
    return lookup_join(orders, customers.drop("_seq"), ["customer_id"])


def order_totals() -> list[Column]:
    """Return the aggregate expressions for ``order_count`` and ``revenue``."""
    return [F.count("*").alias("order_count"), sum_money("amount").alias("revenue")]
