"""Tests for cost, workload and refresh jobs against hand-computed results, with boundary values for each threshold."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from tallyhouse.plans import costs, quality, questions, refreshes, workload
from tallyhouse.plans.quality.audits import FRESHNESS_COLUMNS
from tests.support import append_raw_rows, records, to_sorted_tuples

GIB = 1024**3
WAREHOUSE_SERVICE_TYPE = "WAREHOUSE_METERING"
METERING_COLUMNS = "service_type entity_name start_time credits_used"


def append_log_records(inbox, record_type, struct_column, struct_fields, *rows):
    """Append rows to account_log, each given as (entity name, timestamp, *struct field values)."""
    log_rows = [
        (record_type, name, logged_at, *records(struct_fields, values))
        for name, logged_at, *values in rows
    ]
    return append_raw_rows(
        inbox,
        "account_log",
        records(f"record_type entity_name logged_at {struct_column}", *log_rows),
    )


@pytest.fixture
def catalog(inbox):
    """Create a catalog with a suspended source, a 40-table chain with inherited lag, two consumers and a cycle."""
    chained_tables = [
        (f"t{n:02}", "Downstream", "ACTIVE", [f"t{n - 1:02}"]) for n in range(1, 41)
    ]
    other_tables = [
        ("t00", "1 day", "SUSPENDED", ["unknown", None]),
        ("hourly", "1 Hour", "ACTIVE", ["t40", "t00"]),
        ("quick", "5 minutes", "SUSPENDED", ["t10", "t10"]),
        ("x", "DOWNSTREAM", "SUSPENDED", ["y"]),
        ("y", "soon", "ACTIVE", ["x"]),
    ]
    return append_raw_rows(
        inbox,
        "table_catalog",
        records(
            "qualified_name target_lag scheduling_state inputs",
            *chained_tables,
            *other_tables,
        ),
    )


def get_rows_by_name(df, *names):
    rows_by_name = {row[0]: row[1:] for row in df.collect()}
    return [rows_by_name[name] for name in names]


def test_target_lag_is_inherited_from_downstream(spark, catalog):
    lags = get_rows_by_name(
        refreshes.effective_target_lag(spark, catalog),
        "t00",
        "t01",
        "t10",
        "t11",
        "quick",
        "x",
        "y",
    )
    assert lags == [
        (86400, 86400),
        (None, 300),
        (None, 300),
        (None, 3600),
        (300, 300),
        (None, None),
        (None, None),
    ]


def test_refresh_levels_and_stalled_tables(spark, catalog):
    levels = get_rows_by_name(
        refreshes.refresh_levels(spark, catalog), "t00", "hourly", "quick", "x", "y"
    )
    assert levels == [
        (0, 0, True),
        (41, 1, True),
        (11, 1, True),
        (None, 0, True),
        (None, 1, True),
    ]


def test_downstream_impact_and_lineage_closure(spark, catalog):
    impact = get_rows_by_name(
        refreshes.downstream_impact(spark, catalog), "t00", "t11", "x"
    )
    assert impact == [(2, 42, 40, 300), (1, 30, 30, 3600), (1, 1, 1, None)]
    closure_df = refreshes.table_lineage_closure(spark, catalog).filter(
        "qualified_name IN ('t01', 'x')"
    )
    assert to_sorted_tuples(closure_df) == [
        ("t01", "t00", 1, True),
        ("t01", "unknown", 2, False),
        ("x", "x", 2, True),
        ("x", "y", 1, True),
    ]


def test_refresh_runs_are_compared_to_target_lag(spark, catalog):
    runs = [
        ("quick", "2026-06-23 23:59:59", "FAILED", "FULL", None),
        *[("quick", "2026-06-24 00:00", "SUCCEEDED", "FULL", "2026-06-24 00:05")] * 2,
        (
            "quick",
            "2026-06-24 00:19:59",
            "SUCCEEDED",
            "INCREMENTAL",
            "2026-06-24 00:25",
        ),
        ("quick", "2026-06-25", "FAILED", "FULL", None),
    ]
    append_log_records(
        catalog,
        "REFRESH",
        "refresh_run",
        "refresh_state refresh_action end_time",
        *runs,
    )
    assert get_rows_by_name(refreshes.refresh_health(spark, catalog), "quick") == [
        (None, None, 2, 1, 300.5, 301, 300, 0.25)
    ]
    assert to_sorted_tuples(
        refreshes.slowest_refreshes(spark, catalog), "duration_sec", "outlasted_goal"
    ) == [
        (300, False),
        (301, True),
    ]


def test_source_freshness_at_thresholds_and_with_future_timestamp(spark, inbox):
    lags = {
        "raw_trades": [10800],
        "raw_prices": [10801],
        "raw_users": [86400],
        "raw_orders": [86401, -5],
    }
    for table, timestamp_column in FRESHNESS_COLUMNS.items():
        append_raw_rows(
            inbox,
            table,
            [
                {timestamp_column: datetime(2026, 7, 1) - timedelta(seconds=lag)}
                for lag in lags.get(table, [])
            ],
        )
    statuses = get_rows_by_name(
        quality.source_freshness(spark, inbox).select("table_name", "status"),
        *lags,
        "account_log",
    )
    assert statuses == [("FRESH",), ("LATE",), ("LATE",), ("STALE",), ("EMPTY",)]


def test_credit_reports(spark, inbox):
    metering_rows = [
        ("W", "2026-05-31", 11, 10, 1),
        ("W", "2026-06-23", 11, 10, 1),
        ("W", "2026-06-24", 11.5, 10, 1.5),
    ]
    metering_rows = [
        (WAREHOUSE_SERVICE_TYPE, *row)
        for row in (
            *metering_rows,
            ("W", "2026-03-31", 10, 10, 0),
            ("tiny", "2026-04-01", 0.999999, 0, 0),
        )
    ]
    append_raw_rows(
        inbox,
        "metering_history",
        records(
            f"{METERING_COLUMNS} credits_used_compute credits_used_cloud_services",
            *metering_rows,
        ),
    )
    pipe_rows = [("PIPE", name, "2026-06-01", 0.5, 2**20) for name in ("p", "p", None)]
    append_raw_rows(
        inbox,
        "metering_history",
        records(f"{METERING_COLUMNS} bytes_processed", *pipe_rows),
    )
    storage_rows = [
        ("a", "2026-06-01", GIB),
        ("a", "2026-06-01", 2 * GIB),
        ("b", "2026-06-01", GIB),
        ("a", "2026-06-02", GIB),
    ]
    append_log_records(inbox, "STORAGE", "storage_use", "storage_bytes", *storage_rows)

    assert to_sorted_tuples(
        costs.cloud_services_alerts(spark, inbox),
        "scope",
        "cloud_pct",
        "above_threshold",
    ) == [
        ("ACCOUNT", 10, False),
        ("ACCOUNT", 15, True),
        ("WAREHOUSE", 15, True),
    ]
    assert [
        row[:7]
        for row in to_sorted_tuples(costs.warehouse_credit_summary(spark, inbox))
    ] == [("W", 22.5, 20, 2.5, 2, 11.25, 2)]
    assert to_sorted_tuples(costs.cost_summary_30d(spark, inbox)) == [
        (20, 2.5, 22.5, 2, None, None, None)
    ]
    comparison_df = costs.credit_period_comparison(spark, inbox)
    assert to_sorted_tuples(
        comparison_df, "subject", "credits_delta", "pct_change", "delta_rank"
    ) == [
        ("PIPE", 1.5, None, 2),
        ("W", 23.5, 235, 1),
        (WAREHOUSE_SERVICE_TYPE, Decimal("24.499999"), approx(244.99999), 1),
    ]
    ingest_df = costs.ingest_and_replication_daily(spark, inbox)
    assert to_sorted_tuples(
        ingest_df, "entity_name", "credits", "mb_processed", "cost_rank"
    ) == [(None, 0.5, 1, 2), ("p", 1, 2, 1)]


def test_credit_anomaly_flags_at_50_percent_threshold(spark, inbox):
    credits = [10] * 14 + [15, 10, 15.000001, 10, 10, 10, 100]
    metering_rows = [
        (WAREHOUSE_SERVICE_TYPE, "W", datetime(2026, 6, n + 1), value)
        for n, value in enumerate(credits)
    ]
    flags_df = quality.credit_anomaly_flags(
        spark,
        append_raw_rows(
            inbox, "metering_history", records(METERING_COLUMNS, *metering_rows)
        ),
    )
    assert [
        (row[1].day, *row[3:]) for row in to_sorted_tuples(flags_df) if any(row[3:])
    ] == [
        (15, False, True, False, False),
        (17, False, True, True, True),
        (21, True, True, True, True),
    ]


def test_warehouse_rules_fire_only_above_their_thresholds(spark, inbox):
    credits_by_warehouse = {"at": (30, 70), "over": (25, 58), "severe": (25.5, 0.5)}
    metering_rows = [
        (WAREHOUSE_SERVICE_TYPE, name, f"2026-05-0{day}", credits[day - 1])
        for name, credits in credits_by_warehouse.items()
        for day in (1, 2)
    ]
    append_raw_rows(
        inbox, "metering_history", records(METERING_COLUMNS, *metering_rows)
    )
    load_rows = [
        ("at", "2026-05-02", 0.05, 0.01),
        ("over", "2026-05-02", 1, 0.2001),
        ("severe", "2026-05-02", 1, 0),
    ]
    append_log_records(
        inbox, "LOAD", "wh_load", "avg_running avg_queued_load", *load_rows
    )
    event_counts = {
        ("at", "RESIZE"): 10,
        ("over", "RESIZE"): 11,
        ("at", "RESUME"): 910,
        ("over", "RESUME"): 911,
    }
    events = [
        (name, "2026-05-01", event)
        for (name, event), count in event_counts.items()
        for _ in range(count)
    ]
    append_log_records(inbox, "EVENT", "wh_event", "event_name", *events)
    assert to_sorted_tuples(
        costs.warehouse_recommendations(spark, inbox), "target", "area", "severity"
    ) == [
        ("over", "Frequent resizes", "Medium"),
        ("over", "Queuing / overload", "High"),
        ("over", "Suspend/resume churn", "Low"),
        ("over", "Warehouse idle", "Medium"),
        ("severe", "Warehouse idle", "High"),
    ]


def test_query_rules_fire_only_above_their_thresholds(spark, inbox):
    baseline_ts = "2026-05-15 23:59"
    recent_ts = "2026-05-16"
    timing_rows = [
        ("half", baseline_ts, 1000),
        ("half", recent_ts, 1500),
        ("slower", baseline_ts, 1000),
        ("slower", recent_ts, 1501),
    ] * 5
    timing_rows += [("few", baseline_ts, 1000), ("few", recent_ts, 9000)] * 4 + [
        ("new", recent_ts, 3_600_000),
        ("cheap", recent_ts, 3_599_999),
    ]
    metric_rows = [
        ("at", GIB, 50 * GIB, 16_000, 20_000),
        ("remote", GIB + 1, 60 * GIB, 10_000, 10_000),
        ("local", 0, 50 * GIB + 1, 8002, 10_001),
    ]
    metric_columns = "query_hash bytes_spilled_remote bytes_spilled_local partitions_scanned partitions_total"
    rows = records("query_hash start_time execution_time", *timing_rows) + records(
        metric_columns, *metric_rows
    )
    append_raw_rows(
        inbox,
        "query_history",
        [
            {
                "warehouse_size": "X-Small",
                "start_time": baseline_ts,
                "execution_time": 1,
            }
            | row
            for row in rows
        ],
    )
    assert to_sorted_tuples(
        costs.query_recommendations(spark, inbox), "target", "area"
    ) == [
        ("local", "Local spill"),
        ("local", "Poor pruning"),
        ("new", "New expensive query"),
        ("remote", "Remote spill"),
        ("slower", "Query regression"),
    ]


def test_step_change_rules_fire_only_above_their_thresholds(spark, inbox):
    credits_by_entity = {
        ("PIPE", "p"): (0.25, 0.375001),
        ("REPLICATION", "r"): (0.25, 0.375),
        ("SERVERLESS_TASK", "t"): (0.249, 9),
        (WAREHOUSE_SERVICE_TYPE, "w"): (1, 9),
        ("AUTO_CLUSTERING", "runaway"): (0.05, 1),
        ("AUTO_CLUSTERING", "cheap"): (0.05, 0.999),
    }
    start = datetime(2026, 3, 18)
    metering_rows = [
        (*key, start + timedelta(n), credits[n == 14])
        for key, credits in credits_by_entity.items()
        for n in range(15)
    ]
    recommendations_df = costs.step_change_recommendations(
        spark,
        append_raw_rows(
            inbox, "metering_history", records(METERING_COLUMNS, *metering_rows)
        ),
    )
    assert to_sorted_tuples(recommendations_df, "target", "severity", "observed") == [
        ("PIPE", "Medium", 0.375001),
        ("runaway", "High", 1),
    ]


def test_insight_reports(spark, inbox):
    insights = [
        (
            "W",
            "2026-06-24",
            "q1",
            "h",
            "AUTO_PRUNING",
            True,
            1000,
            '{"a": 1, "a": 2}',
            ["z", "b", None],
        ),
        (
            "W",
            "2026-06-25",
            "q2",
            "h",
            "AUTO_PRUNING",
            None,
            3000,
            "{} and more",
            ["b"],
        ),
        ("W", "2026-06-23", "q3", "h", "OTHER", True, 1, None, None),
    ]
    fields = "query_id query_hash insight_type is_opportunity total_elapsed_time message_json suggestions"
    append_log_records(inbox, "INSIGHT", "insight", fields, *insights)
    append_raw_rows(
        inbox,
        "query_history",
        records(
            "query_id partitions_scanned partitions_total", ("q1", 1, 16), ("q2", 0, 0)
        ),
    )
    assert to_sorted_tuples(workload.insight_landscape(spark, inbox)) == [
        (None, "AUTO_PRUNING", 2, 1, 1, ["b", "z"])
    ]
    details = to_sorted_tuples(
        workload.insight_details(spark, inbox),
        "warehouse_name",
        "query_id",
        "field_name",
        "field_value",
    )
    assert details == [("W", "q1", "a", "2"), ("W", "q2", None, None)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    adoption = to_sorted_tuples(
        workload.insight_adoption(spark, inbox), "subject", "runs", "avg_elapsed_s"
    )
    assert adoption == [("2026-06-24", 1, 1), ("2026-06-25", 1, 3), ("h", 2, 2)]
    pruning_rates = to_sorted_tuples(
        workload.insight_pruning_payoff(spark, inbox), "query_id", "pct_pruned"
    )
    assert pruning_rates == [("q1", Decimal("93.8")), ("q2", None)]


def test_query_history_reports_by_text_user_and_database(spark, inbox):
    runs = [("a", 3000), (" a ", 3000)] * 2 + [("b", 3000)] * 3 + [("b", 2000)]
    defaults = {
        "query_type": "SELECT",
        "execution_status": "SUCCESS",
        "start_time": "2026-06-30",
        "warehouse_size": "Large",
    }
    append_raw_rows(
        inbox,
        "query_history",
        [defaults | row for row in records("query_text execution_time", *runs)],
    )
    assert [
        row[:4] for row in to_sorted_tuples(workload.repeated_query_texts(spark, inbox))
    ] == [("a", 4, 12, 3)]
    assert to_sorted_tuples(workload.user_performance_summary(spark, inbox)) == [
        (None, 8, 2.875, 3, None, None, 0)
    ]
    expected_credits = approx(8 * 23 / 3600)
    assert to_sorted_tuples(costs.compute_by_database(spark, inbox)) == [
        ("(no database context)", 8, 23, expected_credits, 0, expected_credits, None)
    ]


def test_account_log_reports(spark, inbox):
    settings = [
        ("at", "2026-01-01", None, "Large", 300),
        *[(name, "2026-01-01", None, "Large", 301) for name in ("over", "gone")],
    ]
    drop_event = ("gone", "2026-01-01", "DROP_WAREHOUSE", None, None)
    append_log_records(
        inbox,
        "EVENT",
        "wh_event",
        "event_name warehouse_size auto_suspend",
        *settings,
        drop_event,
    )
    assert to_sorted_tuples(costs.idle_warehouse_settings(spark, inbox)) == [
        ("over", "Large", 301, 8)
    ]

    append_log_records(
        inbox,
        "LOAD",
        "wh_load",
        "avg_running",
        ("W", "2026-04-01", 1),
        ("W", "2026-04-01", 1),
        ("W", "2026-04-02", 4),
    )
    weekly_load_df = costs.warehouse_load_trend(spark, inbox).filter(
        "granularity = 'WEEK'"
    )
    assert to_sorted_tuples(
        weekly_load_df, "bucket_start", "avg_running", "peak_running"
    ) == [(date(2026, 3, 30), 2, 4)]

    transfer_fields = "transfer_type source_cloud source_region target_cloud target_region bytes_transferred"
    append_log_records(
        inbox,
        "TRANSFER",
        "transfer",
        transfer_fields,
        *[(None, f"2026-06-0{n}", *"tabcd", n * 1024 * GIB) for n in (1, 2)],
    )
    transfers = to_sorted_tuples(
        costs.transfer_by_route(spark, inbox), "route", "tb_transferred", "route_tb"
    )
    assert transfers == [("t: a/b → c/d", 1, 3), ("t: a/b → c/d", 2, 3)]

    login_attempts = [
        ("a", "2026-06-30 23:00", 1),
        *[("b", "2026-06-30 23:30", 1)] * 2,
        ("c", "2026-07-01", 1),
        ("d", "2026-06-30 23:40", None),
    ]
    append_log_records(inbox, "LOGIN", "login_try", "error_code", *login_attempts)
    assert to_sorted_tuples(
        workload.login_failure_audit(spark, inbox), "user_name", "recency"
    ) == [("a", 3), ("b", 1), ("b", 1)]


def test_table_storage_rankings(spark, inbox):
    tables = [("at", 10_000_000, 4 * GIB, 0), ("over", 10_000_001, 2 * GIB, GIB)]
    append_raw_rows(
        inbox,
        "table_catalog",
        records("qualified_name total_rows active_bytes retained_bytes", *tables),
    )
    rankings_df = costs.table_storage_review(spark, inbox)
    assert to_sorted_tuples(
        rankings_df, "list_name", "list_rank", "qualified_name", "retained_pct"
    ) == [
        ("largest", 1, "at", 0),
        ("largest", 2, "over", 50),
        ("retained", 1, "over", 50),
        ("unclustered", 1, "over", 50),
    ]


def test_join_key_skew_report(spark, inbox):
    append_raw_rows(append_raw_rows(inbox, "raw_trades", []), "query_history", [])
    append_raw_rows(
        inbox,
        "raw_orders",
        [{"customer_id": customer_id} for customer_id in [7] * 7 + [None] * 2 + [1]],
    )
    assert [
        row[1:] for row in to_sorted_tuples(quality.join_key_skew_report(spark, inbox))
    ] == [
        (1, "7", 7, 0.7, 2, approx(6.9), 3.5),
        (2, None, 2, 0.2, 2, approx(6.9), 1),
        (3, "1", 1, 0.1, 2, approx(6.9), 0.5),
    ]


def test_tags_count_once_for_each_active_question(spark, inbox):
    append_raw_rows(
        inbox,
        "question_bank",
        records(
            "tag_list is_active is_favourite",
            ("Luck, luck,,É", 1, 1),
            ("luck,old", 0, 1),
        ),
    )
    counts_df = questions.question_bank_stats(spark, inbox).filter(
        "dimension IN ('tag', 'total')"
    )
    assert to_sorted_tuples(counts_df) == [
        ("tag", "luck", 1, 1),
        ("tag", "old", 0, 0),
        ("tag", "é", 1, 1),
        ("total", "all", 1, 1),
    ]
