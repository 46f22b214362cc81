"""Batch refresh strategies for order tables: full refresh, versioned append, and incremental upsert."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.columns import present
from tallyhouse.functions.dates import day_of, timestamp_ntz_literal
from tallyhouse.operators.merge import upsert_newer
from tallyhouse.operators.ordered import exact_quantile
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.shop.orders import clean_orders, order_totals
from tallyhouse.sources.loads import plan_next_load
from tallyhouse.sources.partitioning import by_id
from tallyhouse.sources.raw import (
    filter_by_ingestion_time,
    read_table,
    pair_with_ingestion_cutoffs,
)
from tallyhouse.sources.refresh_log import RefreshLog
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.sources.stored import StoredTable, Version
from tallyhouse.sources.versions import DEFAULT_RETENTION, clone, version_as_of

ORDER_STATE_COLUMNS = ("order_id", "customer_id", "order_ts", "order_status", "amount")


def refresh_customer_medians(orders: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``customer_medians`` with each customer's exact median order amount, and return it."""
    spark = orders.sparkSession
    reason = "an exact median can't be updated from new rows alone"
    with RefreshLog(spark, output_dir).refreshing("customer_medians", "FULL", reason):
        medians = exact_quantile(orders, ["customer_id"], "amount", 0.5).toDF(
            "customer_id", "amounts", "median_amount"
        )
        return StoredTable(spark, f"{output_dir}/customer_medians").overwrite(medians)


def refresh_order_versions(
    orders: DataFrame, path: str, refresh_time: datetime
) -> StoredTable:
    """Append new clean orders and publish a version at ``refresh_time``, unless one exists at or after that time."""
    table = StoredTable(orders.sparkSession, path, draft=True)
    if not table.exists or table.version.published_at < refresh_time:
        new_orders, high_water_mark = _rows_after_high_water_mark(table, orders)
        table.append(clean_orders(new_orders), high_water_mark=high_water_mark)
        table.publish(refresh_time)
    return table


def load_order_state(
    orders: DataFrame,
    output_dir: str,
    cutoff: datetime | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert the rows between the high-water mark and ``cutoff`` into ``current_orders``, and return that table.

    The high-water mark tracks ingestion time, so late-arriving orders are still loaded. It is committed atomically
    with the rows, so a restart resumes exactly there. Rows with a null ID go to ``rejected_orders``. ``first_run``
    and ``last_run`` identify the runs that inserted an order and wrote its current row. Completed runs are skipped.
    """
    spark = orders.sparkSession
    table = StoredTable(
        spark, f"{output_dir}/current_orders", ["order_id"], by_id("order_id")
    )
    rejected_table = StoredTable(
        spark, f"{output_dir}/rejected_orders", batch=table.version.number + 1
    )
    if full_refresh:
        table.start_over()
        rejected_table.start_over()
    if load := plan_next_load(table, cutoff, orders):
        new_orders, high_water_mark = _rows_after_high_water_mark(
            table, filter_by_ingestion_time(orders, before=cutoff)
        )
        rejected_table.append(new_orders.filter(F.col("order_id").isNull()))
        run_columns = [
            F.lit(load.number).alias(name) for name in ("first_run", "last_run")
        ]
        updates = new_orders.filter(present("order_id")).select(
            *ORDER_STATE_COLUMNS, *run_columns, "_seq"
        )
        upsert_newer(
            table,
            updates,
            F.col("_seq"),
            keep=["first_run"],
            high_water_mark=high_water_mark,
            load=load,
        )
    return table.read().drop("_seq")


def _rows_after_high_water_mark(
    table: StoredTable, df: DataFrame
) -> tuple[DataFrame, str | None]:
    """Return the rows ingested after the table's high-water mark, and the updated high-water mark."""
    high_water_mark = table.notes.get("high_water_mark")
    new_rows = (
        df.filter(
            F.col("_ingested_at")
            > timestamp_ntz_literal(datetime.fromisoformat(high_water_mark))
        )
        if high_water_mark
        else df
    )
    max_ingested_at = new_rows.agg(F.max("_ingested_at")).first()[0]
    return new_rows, max_ingested_at.isoformat() if max_ingested_at else high_water_mark


def customer_median_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = (datetime(2026, 6, 1), None),
) -> DataFrame:
    """Compute the exact median order amount per customer, fully refreshing the table once per cutoff."""
    target_dir = resolve_output_dir(spark, output_dir)
    orders = read_table(spark, data_dir, "raw_orders")
    for cutoff in cutoffs:
        medians = refresh_customer_medians(
            filter_by_ingestion_time(orders, before=cutoff), target_dir
        )
    return medians


def orders_table_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_times: Sequence[datetime] = (
        datetime(2026, 6, 25),
        datetime(2026, 6, 28),
        AS_OF,
    ),
    clone_at: datetime = datetime(2026, 6, 28),
    look_back_to: datetime = datetime(2026, 6, 27, 12),
    retention: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Version the clean orders, and return daily totals for a past version, a clone and the current version."""
    if clone_at not in refresh_times:
        raise ValueError("clone_at must be one of the refresh times")
    target_dir = resolve_output_dir(spark, output_dir)
    orders = read_table(spark, data_dir, "raw_orders")
    cloned_table = StoredTable(spark, f"{target_dir}/versioned_orders_clone")
    for refresh_time, cutoff in pair_with_ingestion_cutoffs(refresh_times):
        table = refresh_order_versions(
            filter_by_ingestion_time(orders, before=cutoff),
            f"{target_dir}/versioned_orders",
            refresh_time,
        )
        if table.version.published_at == clone_at:
            cloned_table = clone(table, cloned_table.path)

    def read_snapshot(label: str, source: StoredTable, version: Version) -> DataFrame:
        group_columns = {
            "reading": F.lit(label),
            "order_day": day_of("order_ts"),
            "version_time": timestamp_ntz_literal(version.published_at),
        }
        return source.read(version).withColumns(group_columns)

    snapshots = [
        read_snapshot("past", table, version_as_of(table, look_back_to, retention)),
        read_snapshot("clone", cloned_table, cloned_table.version),
        read_snapshot("current", table, table.version),
    ]
    return (
        union_all(snapshots)
        .groupBy("reading", "order_day", "version_time")
        .agg(*order_totals())
    )


def orders_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = (
        datetime(2026, 4, 1),
        datetime(2026, 6, 1),
        None,
    ),
    full_refresh: bool = False,
) -> DataFrame:
    """Maintain the current state of each order, loading only the rows ingested since the last run."""
    target_dir = resolve_output_dir(spark, output_dir)
    orders = read_table(spark, data_dir, "raw_orders")
    for cutoff in cutoffs[-1:] if full_refresh else cutoffs:
        current_orders = load_order_state(orders, target_dir, cutoff, full_refresh)
    return current_orders
