"""Hourly revenue, finalised once the order stream's watermark passes the end of the hour.

Spark keeps running totals for open windows in the state store. The event-time watermark closes a window, emits it in
append mode and evicts its state, which keeps state size bounded. Spark would silently drop late rows for a closed
window, so the query also unions the input rows with the aggregated output and totals the late ones separately.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import integer_array, present
from tallyhouse.functions.dates import SECONDS_PER_UNIT, epoch_seconds, floor_hour
from tallyhouse.functions.numbers import zero_if_null, sum_money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.shop.orders import get_current_customers, is_return, order_totals
from tallyhouse.session import run_together, settings
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.feeds import DeliveryFeed
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    for_each_batch,
    is_committed,
)

CLOSE_AFTER = timedelta(days=7)

_HOUR = ["sales_region", "order_hour"]
_TOTALS = ["order_count", "revenue"]
# Orders are partially aggregated before the shuffle and few windows are open, so a few state partitions suffice.
_STATE_PARTITIONS = 4
# Filter late rows using the current batch's eviction watermark instead of the previous batch's.
_SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
# The watermark starts at the Unix epoch, so shift event times forward to avoid dropping rows from before 1970.
_EVENT_TIME_OFFSET_SECONDS = 800_000 * SECONDS_PER_UNIT["day"]


def _shifted_epoch_seconds(timestamp_col: str) -> Column:
    return epoch_seconds(timestamp_col) + _EVENT_TIME_OFFSET_SECONDS


def maintain_closed_hours(
    orders: DataFrame,
    output_dir: str,
    schedule: Schedule = AVAILABLE_NOW,
    close_after: timedelta = CLOSE_AFTER,
) -> StreamingQuery:
    """Append each hour's totals to ``closed_hours`` once the latest order is ``close_after`` past the end of the hour.

    ``orders`` is a stream with ``sales_region``, ``order_ts``, ``amount`` and a ``delivery`` number. Rows for an hour
    closed by an earlier batch are aggregated into ``late_hours``. In both tables, ``closed_by`` identifies the delivery
    that closed the hour. ``closings`` records how far each delivery advanced the watermark.
    """
    delay_seconds = int(close_after.total_seconds())
    events = orders.filter(present("order_ts")).select(
        "*",
        floor_hour("order_ts").alias("order_hour"),
        _shifted_epoch_seconds("order_ts").alias("clock"),
    )
    window_totals = (
        events.withColumn("event_time", F.timestamp_seconds("clock"))
        .withWatermark("event_time", f"{delay_seconds} seconds")
        .groupBy(F.window("event_time", "1 hour"), *_HOUR)
        .agg(*order_totals())
        .drop("window")
    )
    with_watermark = events.withColumn("mark", F.col("clock") - delay_seconds)
    passthrough = with_watermark.selectExpr(
        *_HOUR, "1L AS order_count", "amount AS revenue", "delivery", "mark"
    )
    combined = window_totals.unionByName(passthrough, allowMissingColumns=True)
    write_batch = partial(_record_batch, output_dir)
    with settings(orders.sparkSession, _SINGLE_WATERMARK_CONF):
        return for_each_batch(
            combined,
            write_batch,
            output_dir,
            "closed_hours",
            schedule,
            _STATE_PARTITIONS,
            "append",
        )


def _record_batch(output_dir: str, rows: DataFrame, batch: int) -> None:
    spark = rows.sparkSession
    closed_hours, late_hours, closings = (
        StoredTable(spark, f"{output_dir}/{name}", batch=batch)
        for name in ("closed_hours", "late_hours", "closings")
    )
    totals = materialize(
        rows.groupBy(*_HOUR, F.isnull("mark").alias("is_closing")).agg(
            F.sum("order_count").alias("order_count"),
            sum_money("revenue").alias("revenue"),
            F.max(F.struct("mark", "delivery")).alias("reach"),
        )
    )
    watermark, closed_by = closings.notes.get("reach", (0, 0))
    hour_end = _shifted_epoch_seconds("order_hour") + SECONDS_PER_UNIT["hour"]
    is_late = ~F.col("is_closing") & (hour_end <= watermark)
    progress, has_closed_hours, min_late_hour_end = totals.agg(
        F.max(F.when(~F.col("is_closing"), F.col("reach"))),
        F.bool_or("is_closing"),
        F.min(F.when(is_late, hour_end)),
    ).first()

    def append_closed_hours() -> None:
        if has_closed_hours or not closed_hours.exists:
            closed_hours.append(
                totals.filter("is_closing").select(
                    *_HOUR, F.lit(closed_by).alias("closed_by"), *_TOTALS
                )
            )

    def append_late_hours() -> None:
        if min_late_hour_end or not late_hours.exists:
            closing_delivery = _first_delivery_reaching(
                hour_end, closings, min_late_hour_end
            ).alias("closed_by")
            late_hours.append(
                totals.filter(is_late).select(*_HOUR, closing_delivery, *_TOTALS)
            )

    run_together(spark, append_closed_hours, append_late_hours)
    if progress and progress.mark > watermark:
        closings.append(
            spark.range(0, 1, 1, 1)
            .select(*map(F.lit, progress))
            .toDF("mark", "delivery"),
            reach=progress,
        )


def _first_delivery_reaching(
    event_time: Column, closings: StoredTable, min_event_time: int | None
) -> Column:
    """Return the first delivery whose watermark reached ``event_time``, which must be at least ``min_event_time``."""
    watermarks = (
        sorted(closings.read().filter(F.col("mark") >= min_event_time).collect())
        if min_event_time
        else []
    )
    index = F.size(
        F.filter(
            integer_array(watermark for watermark, _ in watermarks),
            lambda x: x < event_time,
        )
    )
    return F.get(integer_array(delivery for _, delivery in watermarks), index).cast(
        "int"
    )


def read_closed_hours_with_late_totals(
    spark: SparkSession, output_dir: str
) -> DataFrame:
    """Return the published and late-arriving totals for every closed hour that has orders."""
    closed, late = (
        StoredTable(spark, f"{output_dir}/{name}").read()
        for name in ("closed_hours", "late_hours")
    )
    late = late.withColumnsRenamed(
        {"order_count": "late_count", "revenue": "late_revenue"}
    )
    return (
        closed.unionByName(late, allowMissingColumns=True)
        .groupBy(*_HOUR, "closed_by")
        .agg(
            zero_if_null(F.sum("order_count")).alias("order_count"),
            sum_money("revenue").alias("revenue"),
            zero_if_null(F.sum("late_count")).alias("late_count"),
            sum_money("late_revenue").alias("late_revenue"),
        )
    )


def hourly_close_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[datetime] = (
        datetime(2026, 4, 1),
        datetime(2026, 5, 1),
        datetime(2026, 6, 1),
    ),
    close_after: timedelta = CLOSE_AFTER,
) -> DataFrame:
    """Finalise hourly revenue by region after a watermark delay (default: one week), tracking late rows separately."""
    base_dir = resolve_output_dir(spark, output_dir)
    raw_orders = read_table(spark, data_dir, "raw_orders")
    feed = DeliveryFeed(raw_orders, f"{base_dir}/inbox/order_deliveries")
    customers = get_current_customers(read_table(spark, data_dir, "raw_users")).select(
        "customer_id", "sales_region"
    )
    non_return_orders = feed.stream().filter(~is_return())
    orders = lookup_join(
        non_return_orders, materialize(customers), ["customer_id"], profile=raw_orders
    )
    for boundary in (*boundaries, None):
        feed.send(boundary)
        maintain_closed_hours(orders, base_dir, AVAILABLE_NOW, close_after)
    closings = StoredTable(spark, f"{base_dir}/closings")
    if not is_committed(
        spark,
        base_dir,
        "closed_hours",
        closings.version.batch + 1 if closings.exists else 0,
    ):
        # Windows close one micro-batch after their delivery, and a restarted query needs a new file to trigger it.
        feed.send_nothing()
        maintain_closed_hours(orders, base_dir, AVAILABLE_NOW, close_after)
    return read_closed_hours_with_late_totals(spark, base_dir)
