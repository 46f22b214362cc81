"""A table of non-returned orders, with a change data capture (CDC) feed for downstream systems."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import holds
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.picking import get_latest_versions
from tallyhouse.operators.snapshots import apply_snapshot
from tallyhouse.plans.shop.orders import is_return
from tallyhouse.sources.loads import plan_next_load
from tallyhouse.sources.partitioning import by_id
from tallyhouse.sources.raw import filter_by_ingestion_time, read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir, scratch_scope
from tallyhouse.sources.stored import StoredTable

TABLE, FEED = "kept_orders", "kept_order_changes"


def sync_orders_snapshot(
    raw_orders: DataFrame, output_dir: str, cutoff: datetime | None = None
) -> None:
    """Sync the table to the orders snapshot at ``cutoff`` and append the resulting changes to the feed.

    Full snapshots are compared, so hard deletes and rows backfilled before an earlier cutoff are also detected.
    The table is published last, so a retry reprocesses an interrupted run and skips a completed one.
    """
    spark, key = raw_orders.sparkSession, ["order_id"]
    table = StoredTable(
        spark, f"{output_dir}/{TABLE}", key, by_id("order_id"), draft=True, sort_by=key
    )
    if load := plan_next_load(table, cutoff, raw_orders):
        latest_orders = get_latest_versions(
            filter_by_ingestion_time(raw_orders, before=cutoff), "order_id"
        ).drop("_ingested_at", "_seq")
        with scratch_scope(spark):
            changes = apply_snapshot(
                table,
                materialize(latest_orders.filter(~holds(is_return()))),
                trust_key=True,
            )
            feed = StoredTable(spark, f"{output_dir}/{FEED}", batch=load.number)
            feed.append(changes.select(F.lit(load.number).alias("run_no"), "*"))
        table.note(load=load)
        table.publish()


def orders_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = (datetime(2026, 6, 1), None),
) -> DataFrame:
    """Sync the non-returned orders by comparing snapshots, and return each run's inserts, updates and deletes."""
    target_dir = resolve_output_dir(spark, output_dir)
    raw_orders = read_table(spark, data_dir, "raw_orders")
    for cutoff in cutoffs:
        sync_orders_snapshot(raw_orders, target_dir, cutoff)
    amount_change = (
        (zero_if_null("after.amount") - zero_if_null("before.amount"))
        .cast("decimal(38,2)")
        .alias("amount_change")
    )
    feed = StoredTable(spark, f"{target_dir}/{FEED}").read()
    return feed.select(
        "run_no", "key.order_id", "change", "changed_columns", amount_change
    )
