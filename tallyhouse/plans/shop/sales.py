"""Sales reports over the full order history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label
from tallyhouse.functions.dates import bucket_start, in_time_range
from tallyhouse.functions.numbers import MONEY, approximate_p95, safe_divide
from tallyhouse.operators.ordered import with_running_total
from tallyhouse.plans.shop.orders import clean_orders, order_totals
from tallyhouse.sources.raw import read_table


def classify_buyer_retention(orders: DataFrame, month: date) -> DataFrame:
    """Classify each buyer in ``month`` or the previous month as ``retained``, ``lost`` or ``gained``.

    Computes an INTERSECT and two EXCEPTs in one aggregation. As in those set operations, null IDs compare equal.
    """
    month_start = month.replace(day=1)
    prev_month_start = (month_start - timedelta(days=1)).replace(day=1)
    next_month_start = (month_start + timedelta(days=31)).replace(day=1)
    bought_prev_month = F.bool_or(in_time_range("order_ts", None, month_start))
    bought_this_month = F.bool_or(in_time_range("order_ts", month_start, None))
    membership = first_matching_label(
        {"retained": bought_prev_month & bought_this_month, "lost": bought_prev_month},
        "gained",
    )
    orders_in_range = clean_orders(orders).filter(
        in_time_range("order_ts", prev_month_start, next_month_start)
    )
    return orders_in_range.groupBy("customer_id").agg(membership.alias("membership"))


def customer_retention_sets(
    spark: SparkSession, data_dir: str, month: date = date(2026, 6, 1)
) -> DataFrame:
    """Compare the buyers in ``month`` with those in the previous month."""
    return classify_buyer_retention(read_table(spark, data_dir, "raw_orders"), month)


def global_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running revenue over all orders by order time, without shuffling them into a single partition."""
    orders = read_table(spark, data_dir, "raw_orders").select(
        "order_id", "order_ts", "amount"
    )
    totals = with_running_total(orders, [], "order_ts", "amount", "running_revenue")
    return totals.withColumn("running_revenue", F.col("running_revenue").cast(MONEY))


def product_ticket_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per product, estimating p95 order amount and distinct buyers with mergeable sketches."""
    orders = read_table(spark, data_dir, "raw_orders")
    return orders.groupBy(
        "product_sku", bucket_start("order_ts", "MONTH").alias("month_start")
    ).agg(
        *order_totals(),
        safe_divide(F.sum("amount"), F.count("amount")).alias("avg_ticket"),
        approximate_p95(F.col("amount").cast("double")).alias("p95_ticket"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id")).alias("approx_buyers"),
    )
