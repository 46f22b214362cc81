"""Test that the watermark closes each hourly window exactly once and evicts its state."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tallyhouse.catalog import SQL
from tallyhouse.session import settings
from tallyhouse.sources.raw import SourceError
from tallyhouse.streaming import hourly_close_stream
from tests.support import (
    assert_matches_sql,
    crash_on_publishing,
    append_raw_rows,
    records,
    stored,
    to_sorted_tuples,
)


def append_orders(data_dir, ingested_at, *orders):
    rows = [
        (1, "shipped", ingested_at, order_ts, amount) for order_ts, amount in orders
    ]
    append_raw_rows(
        data_dir,
        "raw_orders",
        records("customer_id order_status _ingested_at order_ts amount", *rows),
    )


def read_open_hours(spark, output_dir):
    state_df = spark.read.format("statestore").load(
        f"{output_dir}/checkpoints/closed_hours"
    )
    return [hour for (hour,) in to_sorted_tuples(state_df, "key.order_hour")]


def test_hourly_window_closes_exactly_one_week_after_end_and_never_reopens(
    spark, inbox, output
):
    # The first hour precedes the initial watermark, and the second falls in the session time zone's DST gap.
    pre_epoch_hour = datetime(1950, 1, 1)
    hour = datetime(2026, 3, 8, 2)
    empty_hour = datetime(2026, 3, 8, 1)
    close_time = hour + timedelta(days=7, hours=1)
    append_raw_rows(inbox, "raw_users", records("user_id sales_region", (1, None)))
    append_orders(
        inbox,
        "2026-03-31",
        (pre_epoch_hour, 9),
        (hour, 1),
        (close_time - datetime.resolution, 100),
        (None, 5),
    )
    append_orders(
        inbox, "2026-04-01", (hour + timedelta(minutes=59), 2), (close_time, 100)
    )
    append_orders(inbox, "2026-06-01", (hour, 4), (empty_hour, None))
    assert to_sorted_tuples(
        hourly_close_stream(spark, inbox, output).drop("sales_region")
    ) == [
        (pre_epoch_hour, 1, 1, 9, 0, None),
        (empty_hour, 1, 0, None, 1, None),
        (hour, 2, 2, 3, 1, 4),
    ]
    assert read_open_hours(spark, output) == [
        close_time - timedelta(hours=1),
        close_time,
    ]

    published_files = set(Path(output, "closed_hours").rglob("*.parquet"))
    append_orders(inbox, "2026-06-02", (hour, 8), (close_time, 1))
    assert to_sorted_tuples(hourly_close_stream(spark, inbox, output))[-1] == (
        None,
        hour,
        2,
        2,
        3,
        2,
        12,
    )
    assert set(Path(output, "closed_hours").rglob("*.parquet")) == published_files

    append_orders(inbox, "2026-01-01", (hour, 16))
    with pytest.raises(SourceError, match="no longer those that were delivered"):
        hourly_close_stream(spark, inbox, output, boundaries=[])


def test_restart_processes_rows_exactly_once_and_keeps_state_only_for_open_hours(
    spark, tiny_dir, output
):
    for table_name in ("closings", "closed_hours"):
        with crash_on_publishing(table_name, after=1):
            hourly_close_stream(spark, tiny_dir, output)
    # Disable no-data micro-batches to simulate the query stopping right after the last input batch.
    with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        assert_matches_sql(
            hourly_close_stream(spark, tiny_dir, output),
            SQL["hourly_close_stream"],
            tiny_dir,
        )
    closed_keys = to_sorted_tuples(
        stored(spark, output, "closed_hours"), "order_hour", "sales_region"
    )
    open_hours = read_open_hours(spark, output)
    assert len(set(closed_keys)) == len(closed_keys)
    assert closed_keys[-1][0] < open_hours[0] >= open_hours[-1] - timedelta(days=7)
