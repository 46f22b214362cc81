"""Order tables that freeze historical rows to preserve previously reported values."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.dates import floor_hour, timestamp_ntz_literal
from tallyhouse.operators.frozen import FreezeRule, backfill, refresh_live_rows
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.shop.orders import (
    ORDER_COLUMNS,
    clean_orders,
    get_current_customers,
    enrich_orders,
    order_totals,
)
from tallyhouse.sources.raw import (
    filter_by_ingestion_time,
    read_table,
    pair_with_ingestion_cutoffs,
)
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.sources.stored import StoredTable

HOURLY_REFRESH_TIMES = (datetime(2026, 6, 21), datetime(2026, 6, 26), AS_OF)
TAX_RATE = Decimal("0.1")


def refresh_hourly_revenue(
    orders: DataFrame,
    users: DataFrame,
    output_dir: str,
    now: datetime,
    freeze_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Refresh and return ``hourly_revenue`` by region, leaving frozen hours unchanged.

    Orders that were ingested since the last refresh but belong to a frozen hour are counted in ``late_orders``.
    A refresh earlier than the last one is a no-op, since it would unfreeze frozen hours.
    """
    spark = orders.sparkSession
    path = f"{output_dir}/hourly_revenue"
    rule = FreezeRule("order_hour", freeze_after)
    late_orders = StoredTable(spark, f"{output_dir}/late_orders", batch=now.isoformat())
    new_orders = orders.limit(0)
    if late_orders.exists:
        last_refresh = datetime.fromisoformat(late_orders.notes["refreshed_at"])
        if now < last_refresh:
            return (
                StoredTable(spark, path)
                .read()
                .withColumn("is_frozen", rule.is_frozen(last_refresh))
            )
        new_orders = filter_by_ingestion_time(orders, since=last_refresh)
        # The rule implies this filter, but applying it to the stored column lets predicate pushdown skip old files.
        orders = orders.filter(FreezeRule("order_ts", freeze_after).is_live(now))

    order_hour = floor_hour("order_ts").alias("order_hour")
    by_hour = enrich_orders(clean_orders(orders), get_current_customers(users)).groupBy(
        "sales_region", order_hour
    )
    mart = refresh_live_rows(path, by_hour.agg(*order_totals()), rule, now)
    late_totals = (
        clean_orders(new_orders)
        .groupBy(order_hour)
        .agg(*order_totals())
        .filter(rule.is_frozen(now))
    )
    late_orders.append(
        late_totals.withColumn("refreshed_at", timestamp_ntz_literal(now)),
        refreshed_at=now.isoformat(),
    )
    return mart


def hourly_revenue_frozen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_times: Sequence[datetime] = HOURLY_REFRESH_TIMES,
) -> DataFrame:
    """Compute hourly revenue by region, freezing each hour after seven days so late changes don't rewrite history."""
    target_dir = resolve_output_dir(spark, output_dir)
    orders = read_table(spark, data_dir, "raw_orders")
    users = read_table(spark, data_dir, "raw_users")
    for now, cutoff in pair_with_ingestion_cutoffs(refresh_times):
        mart = refresh_hourly_revenue(
            filter_by_ingestion_time(orders, before=cutoff),
            filter_by_ingestion_time(users, before=cutoff),
            target_dir,
            now,
        )
    return mart


def orders_backfill_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_until: datetime = datetime(2026, 6, 5),
    as_of: datetime = AS_OF,
    freeze_days: Sequence[int] = (30, 90),
) -> DataFrame:
    """Migrate the order history to a schema with ``est_tax``, without recomputing the frozen rows.

    The new table's frozen rows are backfilled from the history table. It is then refreshed once for each remaining
    freeze window. Returns the union of the table's snapshots after each step.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    orders = read_table(spark, data_dir, "raw_orders")
    history_table = StoredTable(spark, f"{target_dir}/order_history")
    history = history_table.overwrite(
        filter_by_ingestion_time(orders, before=history_until).select(*ORDER_COLUMNS)
    )
    orders_with_tax = orders.select(
        *ORDER_COLUMNS,
        (F.col("amount") * TAX_RATE).cast("decimal(13,3)").alias("est_tax"),
    )
    path = f"{target_dir}/orders_with_tax"
    first_rule, *later_rules = [
        FreezeRule("order_ts", timedelta(days=days)) for days in freeze_days
    ]
    snapshots = [backfill(path, orders_with_tax, first_rule, as_of, history)]
    snapshots += [
        refresh_live_rows(path, orders_with_tax, rule, as_of) for rule in later_rules
    ]
    labels = [F.lit(days).alias("freeze_days") for days in freeze_days]
    return union_all(
        snapshot.select(label, "*")
        for label, snapshot in zip(labels, snapshots, strict=True)
    )
