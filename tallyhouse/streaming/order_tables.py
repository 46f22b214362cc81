"""Mutable order tables, whose rows are updated or deleted as new orders arrive.

Late rows must not be dropped, so per-customer and per-order state would grow without bound in Spark's state store.
The stored table holds the state instead, and each micro-batch reads only the partitions that contain its keys.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import present, record
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.numbers import MONEY, null_safe_add, zero_if_null, sum_money
from tallyhouse.operators.joins import (
    key_join,
    lookup_join,
    semi_join_keys,
    prefilter_by_keys,
)
from tallyhouse.operators.merge import insert_new, upsert_newer
from tallyhouse.operators.ordered import with_running_total
from tallyhouse.plans.shop.orders import ORDER_COLUMNS, is_return, order_totals
from tallyhouse.session import run_together
from tallyhouse.sources.exports import export_file
from tallyhouse.sources.partitioning import by_id, by_month
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    StreamedTable,
    for_each_batch,
)


def maintain_daily_revenue(
    orders: DataFrame, output_dir: str, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``daily_revenue`` sorted by day, and export it to ``daily_revenue.parquet`` for external readers.

    With one row per day, the state is small enough for Spark's built-in streaming aggregation. Each micro-batch
    recomputes only the affected days and carries over the other rows unchanged.
    """

    def process_batch(changed_days: DataFrame, batch_id: int) -> None:
        table = StoredTable(
            changed_days.sparkSession, f"{output_dir}/daily_revenue", batch=batch_id
        )
        changed_days = materialize(changed_days)
        unchanged_days = key_join(
            table.read_or_empty(changed_days),
            changed_days,
            ["order_day"],
            "anti",
            null_safe=True,
        )
        all_days = table.overwrite(
            unchanged_days.union(changed_days)
            .coalesce(1)
            .sortWithinPartitions("order_day")
        )
        export_file(all_days, output_dir, "daily_revenue", "parquet")

    daily_totals = orders.groupBy(day_of("order_ts").alias("order_day")).agg(
        *order_totals()
    )
    # Each task partially aggregates its orders before the shuffle, so one state partition is enough.
    return for_each_batch(
        daily_totals,
        process_batch,
        output_dir,
        "daily_revenue",
        schedule,
        state_partitions=1,
    )


def maintain_latest_orders(
    orders: DataFrame, output_dir: str, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``latest_orders``: each customer's latest order, treating a null timestamp as the most recent."""
    ordering_key = record(
        untimed=F.col("order_ts").isNull(), time=F.col("order_ts"), seq=F.col("_seq")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = f"{output_dir}/latest_orders"
        key = ["customer_id"]
        table = StoredTable(
            batch_df.sparkSession,
            path,
            key,
            by_id("customer_id"),
            batch=batch_id,
            sort_by=key,
        )
        upsert_newer(table, batch_df, ordering_key)

    projected_orders = orders.select(
        "customer_id", "order_id", "order_ts", "amount", "_seq"
    )
    return for_each_batch(
        projected_orders, process_batch, output_dir, "latest_orders", schedule
    )


def maintain_running_totals(
    orders: DataFrame, output_dir: str, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``running_totals``: every order with the customer's cumulative spend as of its timestamp.

    Each customer in a micro-batch is recomputed from their earliest order day in that batch. Prior days contribute
    a single opening balance: the stored closing balance minus the stored orders being recomputed. The table is
    partitioned by customer and month, so a new order doesn't read or rewrite a high-volume customer's earlier months.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        customer_key = ["customer_id"]
        customer_day_key = ["customer_id", "order_day"]
        by_customer = by_id("customer_id")
        totals_table, balances_table = (
            StoredTable(
                spark,
                f"{output_dir}/{name}",
                key_columns,
                partition_by,
                batch=batch_id,
                sort_by=key_columns,
            )
            for name, key_columns, partition_by in (
                (
                    "running_totals",
                    customer_day_key,
                    by_customer | by_month("order_day"),
                ),
                ("closing_balances", customer_key, by_customer),
            )
        )
        affected_customers = materialize(
            batch_df.groupBy("customer_id").agg(F.min("order_day").alias("from_day"))
        )
        affected_orders = (
            materialize(_read_affected_orders(totals_table, affected_customers))
            if totals_table.exists
            else batch_df.limit(0)
        )
        closing_balances = semi_join_keys(
            balances_table.read_near(
                affected_customers, _aggregate_balances(_to_balance_deltas(batch_df))
            ),
            affected_customers.select(*customer_key),
        )
        opening_balances = _aggregate_balances(
            closing_balances.union(_to_balance_deltas(affected_orders, sign=-1))
        ).filter(F.col("amounts") > 0)

        orders_to_recompute = affected_orders.union(batch_df)
        totals = with_running_total(
            orders_to_recompute, customer_key, "order_ts", "amount", "since_opening"
        )
        totals = lookup_join(
            totals,
            opening_balances,
            customer_key,
            "left",
            null_safe=True,
            profile=orders_to_recompute,
        )
        running_total = (
            null_safe_add(F.col("balance"), F.col("since_opening"))
            .cast(MONEY)
            .alias("running_total")
        )
        run_together(
            spark,
            lambda: totals_table.replace(
                orders_to_recompute, totals.select(*batch_df.columns, running_total)
            ),
            lambda: balances_table.upsert(
                _aggregate_balances(
                    closing_balances.union(_to_balance_deltas(batch_df))
                )
            ),
        )

    orders_with_day = orders.select(
        *ORDER_COLUMNS,
        F.coalesce(day_of("order_ts"), F.lit(date.max)).alias("order_day"),
    )
    return for_each_batch(
        orders_with_day, process_batch, output_dir, "running_totals", schedule
    )


def _read_affected_orders(
    table: StoredTable, affected_customers: DataFrame
) -> DataFrame:
    """Read each affected customer's stored orders on or after their ``from_day``."""
    start_partitions = table.partitions_of(
        affected_customers.withColumnRenamed("from_day", "order_day")
    )
    first_month_by_bucket = dict(sorted(start_partitions, reverse=True))
    affected_partitions = {
        (bucket, month)
        for bucket, month in table.partitions
        if month >= first_month_by_bucket.get(bucket, math.inf)
    }
    candidate_orders = table.read(partitions=affected_partitions).drop("running_total")
    matched_orders = lookup_join(
        prefilter_by_keys(candidate_orders, affected_customers.select("customer_id")),
        affected_customers,
        ["customer_id"],
        null_safe=True,
    )
    return matched_orders.filter(F.col("order_day") >= F.col("from_day")).drop(
        "from_day"
    )


def _to_balance_deltas(orders: DataFrame, sign: int = 1) -> DataFrame:
    """Convert orders to balance deltas. Non-null amounts are counted because a total is null until it has one."""
    count_delta = (present("amount").cast("bigint") * sign).alias("amounts")
    return orders.select(
        "customer_id",
        (zero_if_null("amount") * sign).cast(MONEY).alias("balance"),
        count_delta,
    )


def _aggregate_balances(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("customer_id").agg(
        sum_money("balance").alias("balance"), F.sum("amounts").alias("amounts")
    )


def maintain_unrefunded_orders(
    orders: DataFrame, output_dir: str, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``unrefunded_orders``. A return deletes the order's existing rows and excludes any that arrive later."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        returned_table, unrefunded_table = (
            StoredTable(
                batch_df.sparkSession,
                f"{output_dir}/{name}",
                ["order_id"],
                by_id("order_id"),
                batch=batch_id,
            )
            for name in ("returned_orders", "unrefunded_orders")
        )
        new_returns = insert_new(
            returned_table,
            batch_df.filter(is_return() & present("order_id"))
            .select("order_id")
            .distinct(),
        )
        returned_ids = prefilter_by_keys(
            returned_table.read_near(batch_df), batch_df.select("order_id")
        )
        unrefunded_table.replace(
            new_returns,
            lookup_join(
                batch_df.drop("order_status"), returned_ids, ["order_id"], "anti"
            ),
        )

    projected_orders = orders.select(
        "order_id", "customer_id", "amount", "order_status"
    )
    return for_each_batch(
        projected_orders, process_batch, output_dir, "unrefunded_orders", schedule
    )


def daily_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a daily revenue aggregate from the order stream."""
    table = StreamedTable("daily_revenue", "raw_orders", maintain_daily_revenue)
    return table.run(spark, data_dir, output_dir, schedule).orderBy("order_day")


def latest_order_per_customer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's most recent order from the order stream."""
    table = StreamedTable("latest_orders", "raw_orders", maintain_latest_orders)
    return table.run(spark, data_dir, output_dir, schedule).drop("_seq")


def running_customer_total(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain cumulative spend per customer, recomputing subsequent totals when an order arrives late."""
    table = StreamedTable("running_totals", "raw_orders", maintain_running_totals)
    return table.run(spark, data_dir, output_dir, schedule).drop("amount", "order_day")


def orders_without_refunds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the table of unrefunded orders, deleting an order when its return arrives."""
    table = StreamedTable("unrefunded_orders", "raw_orders", maintain_unrefunded_orders)
    return table.run(spark, data_dir, output_dir, schedule)
