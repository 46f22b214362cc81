"""Append-only order tables. Spark's file sink writes them as plain directories that any engine can read."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.reshape import explode_by_conditions
from tallyhouse.plans.shop.orders import clean_orders, is_return
from tallyhouse.sources import files
from tallyhouse.sources.raw import filter_by_ingestion_time, read_table, get_table_path
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.streaming.feeds import (
    deliver,
    deliver_new_rows,
    open_feed,
    read_folder_stream,
)
from tallyhouse.streaming.runner import AVAILABLE_NOW, Schedule, start


def order_events(orders: DataFrame) -> DataFrame:
    """Emit an ``order`` event for every row and an additional ``refund`` event for every return."""
    events = explode_by_conditions(
        orders, "event_source", {"order": F.lit(True), "refund": is_return()}
    )
    return events.select(
        "order_id", "event_source", F.col("order_ts").alias("event_ts")
    )


def _start_file_sink(
    stream: DataFrame, output_dir: str, name: str, schedule: Schedule, file_format: str
) -> StreamingQuery:
    writer = stream.writeStream.format(file_format).option(
        "path", f"{output_dir}/{name}"
    )
    return start(stream.sparkSession, writer, output_dir, name, schedule)


def maintain_clean_orders(
    orders: DataFrame,
    output_dir: str,
    schedule: Schedule = AVAILABLE_NOW,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append orders to ``clean_orders``, excluding returns."""
    return _start_file_sink(
        clean_orders(orders), output_dir, "clean_orders", schedule, file_format
    )


def maintain_order_events(
    orders: DataFrame,
    output_dir: str,
    schedule: Schedule = AVAILABLE_NOW,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append order and refund events to ``order_events``."""
    return _start_file_sink(
        order_events(orders), output_dir, "order_events", schedule, file_format
    )


def clean_orders_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    pause_at: datetime = datetime(2026, 5, 1),
) -> DataFrame:
    """Ingest incoming order files into a cleaned table, with a default freshness target of one minute.

    A source directory is streamed in place. A single file is replayed as two batches split at ``pause_at``, which
    falls in the second: the stream stops after the first batch and resumes from its checkpoint for the second.
    """
    output_root = resolve_output_dir(spark, output_dir)
    orders = read_table(spark, data_dir, "raw_orders")
    source_path = get_table_path(data_dir, "raw_orders")
    if not files.is_folder(spark, source_path):
        source_path = f"{output_root}/inbox/order_deliveries"
        deliver(
            filter_by_ingestion_time(orders, before=pause_at),
            source_path,
            "first",
            pieces=2,
        )
        maintain_clean_orders(
            read_folder_stream(spark, source_path, "raw_orders"), output_root
        )
        deliver_new_rows(spark, data_dir, "raw_orders", source_path, pieces=2)
    maintain_clean_orders(
        read_folder_stream(spark, source_path, "raw_orders"), output_root, schedule
    ).awaitTermination()
    return spark.read.schema(clean_orders(orders).schema).parquet(
        f"{output_root}/clean_orders"
    )


def order_events_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an event table with the union of orders and refunds, tagged by source."""
    output_root = resolve_output_dir(spark, output_dir)
    orders = open_feed(spark, data_dir, "raw_orders", output_root, schedule.continuous)
    maintain_order_events(orders, output_root, schedule).awaitTermination()
    return spark.read.schema(order_events(orders).schema).parquet(
        f"{output_root}/order_events"
    )
