"""Streaming jobs resume after a restart and update only the rows affected by late-arriving data."""

import time
from datetime import date, datetime, timedelta

import pytest

from tallyhouse import streaming
from tallyhouse.catalog import JOBS, SQL
from tallyhouse.sources.refresh_log import RefreshLog
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming import marts
from tallyhouse.streaming.feeds import read_folder_stream
from tallyhouse.streaming.runner import Schedule
from tallyhouse.streaming.sql import HOURLY_REGION_REVENUE
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    crash_on_publishing,
    append_raw_rows,
    records,
    stored,
    to_sorted_tuples,
)

ORDER_COLUMNS = "order_id customer_id order_ts order_status amount"
USER_COLUMNS = "user_id user_name sales_region _seq"


def read_last_batch_rows(spark, output, table_name):
    """Read the rows written to a table by the last batch, excluding rows carried over from earlier batches."""
    table = StoredTable(spark, f"{output}/{table_name}")
    return spark.read.parquet(f"{table.path}/{list(table.version.writes)[-1]}")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("daily_revenue_stream", "daily_revenue"),
        ("latest_order_per_customer", "latest_orders"),
        ("running_customer_total", "running_totals"),
        ("orders_without_refunds", "unrefunded_orders"),
        ("budget_burn_alerts", "budget_alerts"),
        ("refresh_failure_alerts", "failure_alerts"),
        ("trade_ohlcv_bars", "daily_bars"),
        ("order_marts_refresh", "order_changes"),
        ("region_revenue_refresh", "enriched_orders"),
    ],
)
def test_mid_batch_crash_does_not_lose_or_duplicate_rows(
    spark, tiny_dir, output, job, table
):
    with crash_on_publishing(table, after=1):
        JOBS[job](spark, tiny_dir, output)
    assert_matches_sql(JOBS[job](spark, tiny_dir, output), SQL[job], tiny_dir)


def test_append_streams_process_only_new_files_and_write_plain_parquet(
    spark, inbox, output
):
    append_raw_rows(
        inbox,
        "raw_orders",
        records(ORDER_COLUMNS, (1, 1, None, "shipped", 5), (2, 1, None, "returned", 5)),
    )
    assert streaming.order_events_stream(spark, inbox, output).count() == 3
    append_raw_rows(
        inbox, "raw_orders", records(ORDER_COLUMNS, (3, 1, None, "RETURNED", 5))
    )
    for _ in range(2):
        assert streaming.order_events_stream(spark, inbox, output).count() == 4
        streaming.clean_orders_stream(spark, inbox, output)
    assert connect_duckdb(inbox).sql(
        f"SELECT order_id FROM '{output}/clean_orders/*.parquet' ORDER BY 1"
    ).fetchall() == [(1,), (3,)]


def test_schedule_rejects_target_lag_under_one_minute():
    assert Schedule() == Schedule(timedelta(seconds=60))
    with pytest.raises(ValueError, match="at least 60 seconds"):
        Schedule(timedelta(seconds=59))


def test_late_order_updates_only_its_day_and_subsequent_customer_totals(
    spark, inbox, output
):
    orders = [
        (n, customer_id, f"2026-03-0{n}", "shipped", 10)
        for n, customer_id in ((1, 7), (2, 8), (3, 7), (5, 7))
    ]
    for batch in (
        [*orders, (6, 7, None, "shipped", None)],
        [(4, 7, "2026-03-03", "shipped", 1)],
    ):
        append_raw_rows(inbox, "raw_orders", records(ORDER_COLUMNS, *batch))
        totals_df = streaming.running_customer_total(spark, inbox, output)
        streaming.daily_revenue_stream(spark, inbox, output)
        latest_df = streaming.latest_order_per_customer(spark, inbox, output)
    assert to_sorted_tuples(totals_df, "order_id", "running_total") == [
        (1, 10),
        (2, 10),
        (3, 21),
        (4, 21),
        (5, 31),
        (6, 31),
    ]
    assert to_sorted_tuples(
        read_last_batch_rows(spark, output, "running_totals"), "order_id"
    ) == [(3,), (4,), (5,), (6,)]
    expected_daily = [
        (None, 1, None),
        *[(date(2026, 3, n), 1 + (n == 3), 10 + (n == 3)) for n in (1, 2, 3, 5)],
    ]
    assert stored(spark, output, "daily_revenue").collect() == expected_daily
    assert (
        connect_duckdb(inbox).sql(f"FROM '{output}/daily_revenue.parquet'").fetchall()
        == expected_daily
    )
    assert to_sorted_tuples(latest_df, "customer_id", "order_id") == [(7, 6), (8, 2)]


def test_returned_orders_are_excluded_regardless_of_arrival_order(spark, inbox, output):
    batches = [
        (
            [
                (1, 1, None, "shipped", 1),
                (2, 1, None, "returned", 2),
                (None, 1, None, "returned", 3),
            ],
            [(None,), (1,)],
        ),
        (
            [
                (1, 1, None, "returned", 1),
                (2, 1, None, "shipped", 2),
                (3, 1, None, None, 4),
            ],
            [(None,), (3,)],
        ),
    ]
    for rows, expected in batches:
        append_raw_rows(inbox, "raw_orders", records(ORDER_COLUMNS, *rows))
        assert (
            to_sorted_tuples(
                streaming.orders_without_refunds(spark, inbox, output), "order_id"
            )
            == expected
        )


def test_correction_moves_trade_to_another_ohlcv_bar(spark, inbox, output):
    columns = "trade_id ticker trade_date price quantity _seq"
    append_raw_rows(
        inbox,
        "raw_trades",
        records(
            columns, (1, "a", "2026-01-05", 9, 1, 5), (2, "A", "2026-01-06", 7, 1, 6)
        ),
    )
    streaming.trade_ohlcv_bars(spark, inbox, output)
    append_raw_rows(
        inbox,
        "raw_trades",
        records(
            columns, (1, "A", "2026-01-06", 8, 2, 7), (2, "A", "2026-01-07", 1, 1, 1)
        ),
    )
    assert to_sorted_tuples(streaming.trade_ohlcv_bars(spark, inbox, output)) == [
        ("A", date(2026, 1, 6), 8, 8, 7, 7, 3, 2)
    ]


def test_new_duplicate_and_stale_trades_do_not_rewrite_stored_trades(
    spark, inbox, output
):
    def ingest_and_get_folders(*trades):
        append_raw_rows(
            inbox,
            "raw_trades",
            records("trade_id ticker trade_date price quantity _seq", *trades),
        )
        assert_matches_sql(
            streaming.trade_ohlcv_bars(spark, inbox, output),
            SQL["trade_ohlcv_bars"],
            inbox,
        )
        tables = [
            StoredTable(spark, f"{output}/{name}")
            for name in ("trades_by_id", "trades_by_bar")
        ]
        return {folder for table in tables for folder in table.version.folders}

    first = (1, "A", "2026-01-05", 9, 1, 5)
    second = (2, "A", "2026-01-05", 7, 1, 6)
    stale = (2, "A", "2026-01-05", 1, 1, 1)
    new = (3, "A", "2026-01-05", 8, 1, 7)
    assert ingest_and_get_folders(first, second) < ingest_and_get_folders(
        first, stale, new
    )


def test_corrections_to_and_from_null_are_applied_once(
    spark, inbox, output, as_if_large
):
    day = "2026-01-05"
    initial = [
        (1, None, day, 9, 1, 1),
        (2, "A", None, 7, 1, 2),
        (3, "B", day, 5, 1, 3),
        (None, "A", day, 1, 1, 4),
    ]
    corrections = [
        (1, "a", day, 9, 1, 5),
        (2, "C", day, 7, 1, 6),
        (2, "A", day, 6, 2, 7),
        (3, None, None, 5, 1, 8),
    ]
    for trades in (initial, corrections * 2, []):
        append_raw_rows(
            inbox,
            "raw_trades",
            records("trade_id ticker trade_date price quantity _seq", *trades),
        )
        bars_df = streaming.trade_ohlcv_bars(spark, inbox, output)
    assert to_sorted_tuples(bars_df) == [("A", date(2026, 1, 5), 9, 9, 6, 6, 3, 2)]
    by_id_df, by_bar_df = (
        stored(spark, output, name) for name in ("trades_by_id", "trades_by_bar")
    )
    assert to_sorted_tuples(by_id_df, "trade_id", "_seq") == [(1, 5), (2, 7), (3, 8)]
    assert to_sorted_tuples(by_bar_df) == to_sorted_tuples(by_id_df)


def test_late_credits_backdate_budget_threshold_crossing(spark, inbox, output):
    def ingest_and_get_alerts(day, credits):
        metering_row = ("WAREHOUSE_METERING", "W", datetime(2026, 1, day), credits)
        append_raw_rows(
            inbox,
            "metering_history",
            records("service_type entity_name start_time credits_used", metering_row),
        )
        return to_sorted_tuples(
            streaming.budget_burn_alerts(spark, inbox, output),
            "threshold_pct",
            "crossed_at",
            "credits_to_date",
        )

    assert ingest_and_get_alerts(20, 37.5) == [(75, datetime(2026, 1, 20), 37.5)]
    assert ingest_and_get_alerts(10, 45)[1:3] == [
        (90, datetime(2026, 1, 10), 45),
        (100, datetime(2026, 1, 20), 82.5),
    ]
    assert ingest_and_get_alerts(5, -80) == []


def test_region_revenue_reflects_late_customers_and_region_changes(
    spark, inbox, output
):
    def ingest_and_get_revenue(*users):
        append_raw_rows(inbox, "raw_users", records(USER_COLUMNS, *users))
        return to_sorted_tuples(
            streaming.region_revenue_refresh(spark, inbox, output),
            "sales_region",
            "order_count",
            "revenue",
        )

    amounts = {1: 120, 2: None, 3: 0}
    append_raw_rows(
        inbox,
        "raw_orders",
        records(
            ORDER_COLUMNS,
            *[(n, n, "2026-03-01", "shipped", amount) for n, amount in amounts.items()],
        ),
    )
    assert ingest_and_get_revenue((1, "a", "NORTH", 5), (2, "b", "NORTH", 6)) == [
        ("NORTH", 2, 120)
    ]
    assert ingest_and_get_revenue((1, "a", None, 7), (3, "c", "EAST", 8)) == [
        (None, 1, 120),
        ("EAST", 1, 0),
        ("NORTH", 1, None),
    ]
    assert ingest_and_get_revenue((2, "b", "EAST", 9), (1, "stale", "WEST", 1)) == [
        (None, 1, 120),
        ("EAST", 2, 0),
    ]


def test_full_refresh_matches_incremental_and_both_are_logged(spark, tiny_dir, output):
    for full_refresh in (False, True):
        lifetime_value_df = streaming.order_marts_refresh(
            spark, tiny_dir, output, full_refresh=full_refresh
        )
        assert_matches_sql(lifetime_value_df, SQL["order_marts_refresh"], tiny_dir)
        assert_matches_sql(
            stored(spark, output, "hourly_region_revenue").drop("amount_count"),
            HOURLY_REGION_REVENUE,
            tiny_dir,
        )
    log = RefreshLog(spark, output).read().orderBy("started_at").collect()
    assert [
        entry.refresh_action for entry in log if entry.table_name == "lifetime_value"
    ] == ["INCREMENTAL", "FULL"]
    assert {"staged_orders", "staged_customers"} == {
        entry.table_name for entry in log[:2]
    }
    assert all(
        entry.refresh_state == "SUCCEEDED" and entry.started_at <= entry.ended_at
        for entry in log
    )


def test_continuous_mode_propagates_changes_to_marts(spark, inbox, output):
    append_raw_rows(
        inbox,
        "raw_orders",
        records(
            ORDER_COLUMNS,
            (1, 1, "2026-03-01", "Shipped", 120),
            (2, 1, "2026-05-24", "processing", 45),
        ),
    )
    append_raw_rows(inbox, "raw_users", records(USER_COLUMNS, (1, "a", "NORTH", 1)))
    source_streams = [
        read_folder_stream(spark, f"{inbox}/{name}.parquet", name)
        for name in ("raw_orders", "raw_users")
    ]
    # The first micro-batch runs immediately, so starting the queries twice avoids waiting for the next trigger.
    for table in ("order_changes", "lifetime_value"):
        queries = marts.maintain_marts(
            *source_streams,
            output,
            {marts.LIFETIME_VALUE: timedelta(hours=1)},
            continuous=True,
        )
        deadline = time.monotonic() + 120
        while (
            not StoredTable(spark, f"{output}/{table}").exists
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert all(query.isActive for query in queries)
        for query in queries:
            query.stop()
    assert to_sorted_tuples(
        stored(spark, output, "lifetime_value"), "order_count", "revenue"
    ) == [(2, 165)]
    assert to_sorted_tuples(stored(spark, output, "staged_orders"), "order_status") == [
        ("processing",),
        ("shipped",),
    ]
