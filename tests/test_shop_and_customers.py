from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.catalog import JOBS, SQL
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.frozen import FreezeRule, backfill, refresh_live_rows
from tallyhouse.plans import shop
from tallyhouse.plans.customers.master import USER_HISTORY, upsert_users
from tallyhouse.plans.shop.sharing import register_share
from tallyhouse.sources.refresh_log import RefreshLog
from tests.support import (
    assert_matches_sql,
    crash_on_publishing,
    append_raw_rows,
    create_raw_df,
    records,
    stored,
    to_sorted_tuples,
)

ORDER_COLUMNS = "order_id customer_id order_ts order_status amount _ingested_at"


@pytest.mark.parametrize(
    ("job", "table", "publications"),
    [
        ("hourly_revenue_frozen", "late_orders", 2),
        ("orders_table_versions", "versioned_orders_clone", 0),
        ("orders_backfill_migration", "orders_with_tax", 1),
        ("user_history_scd2", "user_history", 1),
        ("user_delete_cascade", "raw_trades", 0),
    ],
)
def test_job_can_be_rerun_after_crash(
    spark, tiny_dir, output, job, table, publications
):
    with crash_on_publishing(table, after=publications):
        JOBS[job](spark, tiny_dir, output)
    assert_matches_sql(JOBS[job](spark, tiny_dir, output), SQL[job], tiny_dir)


def test_frozen_hours_ignore_late_orders_and_region_changes(spark, inbox, output):
    append_raw_rows(
        inbox,
        "raw_users",
        records(
            "user_id sales_region _ingested_at",
            (1, "NORTH", "2026-01-01"),
            (1, "WEST", "2026-06-30"),
        ),
    )
    orders = [
        (1, 1, "2026-06-01 09:30", "shipped", 10, "2026-06-01"),
        (2, 1, "2026-06-01 09:40", "shipped", 20, "2026-06-25"),
        (3, 1, "2026-06-24 00:00", "shipped", 30, "2026-06-25"),
        (4, 1, None, "shipped", None, "2026-06-01"),
    ]
    append_raw_rows(inbox, "raw_orders", records(ORDER_COLUMNS, *orders))
    for _ in range(2):
        assert to_sorted_tuples(shop.hourly_revenue_frozen(spark, inbox, output)) == [
            ("NORTH", datetime(2026, 6, 1, 9), 1, 10, True),
            ("WEST", None, 1, None, False),
            ("WEST", datetime(2026, 6, 24), 1, 30, False),
        ]
        assert to_sorted_tuples(stored(spark, output, "late_orders")) == [
            (datetime(2026, 6, 1, 9), 1, 20, datetime(2026, 6, 26))
        ]


def test_backfill_copies_frozen_history_unchanged(spark, output):
    source_df = create_raw_df(
        spark,
        "raw_orders",
        records("order_ts amount", ("2026-01-01", 1), ("2026-06-30", 2)),
    )
    history_df = create_raw_df(
        spark,
        "raw_orders",
        records("order_ts amount", ("2026-01-01", 99), ("2026-06-30", 99)),
    )
    definition_df = source_df.selectExpr("order_ts", "amount", "'new' AS added")
    now = datetime(2026, 7, 1)
    rule = FreezeRule("order_ts", timedelta(days=30))
    backfilled_df = backfill(
        output,
        definition_df,
        rule,
        now,
        history_df.select("order_ts", "amount", "order_id"),
    )
    assert to_sorted_tuples(backfilled_df, "amount", "added", "is_frozen") == [
        (2, "new", False),
        (99, None, True),
    ]
    with pytest.raises(ValueError, match="column of the table"):
        refresh_live_rows(
            output, definition_df, FreezeRule("_ingested_at", timedelta(days=30)), now
        )


def test_failed_full_refresh_is_logged_and_preserves_previous_medians(
    spark, inbox, output
):
    append_raw_rows(
        inbox,
        "raw_orders",
        records(
            "customer_id amount _ingested_at",
            (1, 1, "2026-01-01"),
            (1, 4, "2026-06-09"),
        ),
    )
    with crash_on_publishing("customer_medians", after=1):
        shop.customer_median_full_refresh(spark, inbox, output)
    assert to_sorted_tuples(stored(spark, output, "customer_medians")) == [(1, 1, 1.0)]
    log_df = RefreshLog(spark, output).read().filter("reason LIKE '%median%'")
    assert to_sorted_tuples(log_df, "refresh_action", "refresh_state") == [
        ("FULL", "FAILED"),
        ("FULL", "SUCCEEDED"),
    ]


def test_incremental_model_resumes_from_high_watermark(spark, inbox, output):
    def load_orders(*orders, full_refresh=False):
        append_raw_rows(
            inbox, "raw_orders", records("order_id amount _ingested_at _seq", *orders)
        )
        current_df = shop.orders_incremental_upsert(
            spark, inbox, output, [None], full_refresh
        )
        return to_sorted_tuples(
            current_df, "order_id", "amount", "first_run", "last_run"
        )

    assert (
        len(
            load_orders(
                (1, 10, "2026-01-01", 5),
                (2, 20, "2026-01-01", 6),
                (None, 0, "2026-01-01", 7),
            )
        )
        == 2
    )
    with crash_on_publishing("current_orders"):
        load_orders(
            (1, 11, "2026-02-01", 1),
            (2, None, "2026-02-01", 8),
            (None, 0, "2026-02-01", 9),
        )
    assert load_orders() == [(1, 10, 1, 1), (2, None, 1, 2)]
    assert to_sorted_tuples(stored(spark, output, "rejected_orders"), "_seq") == [
        (7,),
        (9,),
    ]
    assert [row[:2] for row in load_orders(full_refresh=True)] == [(1, 10), (2, None)]
    assert to_sorted_tuples(stored(spark, output, "rejected_orders"), "_seq") == [
        (7,),
        (9,),
    ]


def test_consumer_sees_only_entitled_regions_and_no_pii(spark, inbox):
    append_raw_rows(
        inbox,
        "raw_users",
        records("user_id user_name sales_region", (1, "a", "NORTH"), (2, "b", "EAST")),
    )
    append_raw_rows(
        inbox,
        "raw_orders",
        records(
            "order_id customer_id amount",
            (1, 1, 120),
            (2, 2, 89.99),
            (3, 1, 0),
            (4, 9, 5),
        ),
    )
    entitlements = {"one": ["NORTH", "NORTH"], "two": ["EAST"]}
    assert to_sorted_tuples(
        shop.entitled_orders_share(spark, inbox, entitlements, "one")
    ) == [("one", 1, "NORTH", None, 120)]
    assert to_sorted_tuples(
        shop.entitled_orders_share(spark, inbox, entitlements, "two"), "amount"
    ) == [(Decimal("89.99"),)]
    assert shop.entitled_orders_share(spark, inbox, entitlements, "stranger").isEmpty()
    register_share(shop.entitled_orders_share(spark, inbox, entitlements))
    assert to_sorted_tuples(spark.sql("SELECT order_id FROM orders_for('two')")) == [
        (2,)
    ]
    assert spark.sql("SELECT * FROM orders_for('stranger')").isEmpty()


def test_user_upsert_quarantines_incomplete_rows_and_fails_on_duplicate_key(
    spark, output
):
    users_df = create_raw_df(
        spark,
        "raw_users",
        records("user_id user_name", (1, "a"), (1, "b"), (1, None), (None, None)),
    )
    assert to_sorted_tuples(
        upsert_users(users_df, output).read(), "user_name", "_action"
    ) == [("b", "inserted")]
    assert to_sorted_tuples(
        stored(spark, output, "rejected_users"), "null_columns"
    ) == [("user_id,user_name",), ("user_name",)]
    table = upsert_users(users_df, output)
    assert to_sorted_tuples(table.read(), "user_name", "_action") == [("b", "updated")]
    table.append(table.read())
    table.publish()
    with pytest.raises(ConstraintViolation):
        upsert_users(
            create_raw_df(spark, "raw_users", [{"user_id": 2, "user_name": "c"}]),
            output,
        )
    assert to_sorted_tuples(stored(spark, output, "users"), "user_id") == [(1,), (1,)]


def test_scd2_version_keys_are_stable_across_loads(spark, output):
    changes = [
        ("retail", "a"),
        ("retail", "b"),
        (None, "c"),
        (None, "d"),
        ("retail", None),
    ]
    rows = [
        {"user_id": 1, "segment": segment, "user_name": name}
        for segment, name in changes
    ]
    columns = (
        "version_no",
        "version_key",
        "segment",
        "previous_segment",
        "user_name",
        "is_current",
    )
    initial_df = USER_HISTORY.load(output, create_raw_df(spark, "raw_users", rows[:3]))
    assert to_sorted_tuples(initial_df, *columns) == [
        (1, 1, "retail", None, "c", False),
        (2, 3, None, "retail", "c", True),
    ]
    for _ in range(2):
        assert to_sorted_tuples(
            USER_HISTORY.load(output, create_raw_df(spark, "raw_users", rows)), *columns
        ) == [
            (1, 1, "retail", None, None, False),
            (2, 3, None, "retail", None, False),
            (3, 5, "retail", None, None, True),
        ]
