"""Rerunning a job, or restarting it after a failure, produces the same result as a single clean run."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import JOBS, SQL
from tallyhouse.sources.raw import SourceError
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_on_publishing,
    append_raw_rows,
    records,
    stored,
    to_sorted_tuples,
)


def publications(output):
    return sorted(Path(output).glob("*/versions/*.json"))


@pytest.mark.parametrize(
    ("job", "stop_at", "tables"),
    [
        (
            "star_schema_load",
            "fct_trades",
            ["dim_security", "dim_account", "dropped_trades"],
        ),
        ("dim_security_merge", "dim_security", []),
        ("dim_account_merge", "dim_account", ["unresolved_accounts"]),
        ("orders_incremental_upsert", "current_orders", ["rejected_orders"]),
        ("users_dedup_upsert", "users", ["rejected_users"]),
    ],
)
def test_restart_completes_load_and_rerun_publishes_nothing(
    spark, rough_dir, output, job, stop_at, tables
):
    def run_job(output_dir):
        return [
            to_sorted_tuples(JOBS[job](spark, rough_dir, output_dir)),
            *(to_sorted_tuples(stored(spark, output_dir, name)) for name in tables),
        ]

    expected = run_job(f"{output}-clean")
    with crash_on_publishing(stop_at, after=1):
        run_job(output)
    assert run_job(output) == expected
    published_versions = publications(output)
    assert run_job(output) == expected
    assert publications(output) == published_versions


def test_rerun_ingests_new_users(spark, inbox, output):
    columns = "user_id user_name _ingested_at _seq"
    append_raw_rows(
        inbox,
        "raw_users",
        records(columns, (1, "a", "2025-01-01", 1), (None, "b", "2026-02-01", 2)),
    )
    JOBS["users_dedup_upsert"](spark, inbox, output)
    append_raw_rows(inbox, "raw_users", records(columns, (3, "c", "2026-02-01", 3)))
    users = JOBS["users_dedup_upsert"](spark, inbox, output)
    assert to_sorted_tuples(users, "user_id", "last_action") == [
        (1, "untouched"),
        (3, "inserted"),
    ]
    assert to_sorted_tuples(stored(spark, output, "rejected_users"), "_seq") == [(2,)]


@pytest.mark.parametrize("job", ["daily_revenue_stream", "clean_orders_stream"])
def test_single_file_stream_reads_appended_rows_and_rejects_truncation(
    spark, tiny_dir, tmp_path, output, job
):
    orders = pq.read_table(f"{tiny_dir}/raw_orders.parquet")
    source_file = tmp_path / "raw_orders.parquet"
    for row_indices in (range(100), [*range(len(orders)), 0, 0]):
        pq.write_table(orders.take(list(row_indices)), source_file)
        assert_matches_sql(JOBS[job](spark, str(tmp_path), output), SQL[job], tmp_path)
    pq.write_table(orders, source_file)
    with pytest.raises(SourceError, match="has lost rows"):
        JOBS[job](spark, str(tmp_path), output)


def test_erasure_reports_old_versions_still_containing_closed_user(
    spark, inbox, output
):
    for table in ("raw_accounts", "raw_trades", "raw_orders"):
        append_raw_rows(inbox, table, [])
    # The email address is synthetic test data.
    append_raw_rows(
        inbox,
        "raw_users",
        records("user_id email segment _seq", (1, "someone@example.com", "retail", 1)),
    )
    JOBS["user_delete_cascade"](spark, inbox, output)
    assert stored(spark, output, "folders_to_purge").isEmpty()
    append_raw_rows(
        inbox, "raw_users", records("user_id segment _seq", (1, "closed", 2))
    )
    with pytest.warns(UserWarning, match="erasure is incomplete"):
        JOBS["user_delete_cascade"](spark, inbox, output)
    user_data_dirs = {
        (str(file.parent),)
        for file in Path(output).glob("raw_users/**/*.parquet")
        if len(pq.read_table(file))
    }
    assert len(user_data_dirs) == 1
    assert user_data_dirs <= set(
        to_sorted_tuples(stored(spark, output, "folders_to_purge"))
    )


@pytest.mark.parametrize(
    ("job", "table", "time"),
    [
        ("warehouse_daily_latency", "query_history", "start_time"),
        ("query_triage_lists", "query_history", "start_time"),
        ("cloud_services_alerts", "metering_history", "start_time"),
        ("insight_adoption", "account_log", "logged_at"),
        ("quote_snapshot", "raw_prices", "price_date"),
        ("source_freshness", "raw_orders", "_ingested_at"),
    ],
)
def test_rows_after_as_of_time_are_ignored(spark, tiny_dir, tmp_path, job, table, time):
    as_of = datetime(2026, 6, 26)
    all_rows = pq.read_table(f"{tiny_dir}/{table}.parquet")
    snapshot_rows = all_rows.filter(
        [bool(ts) and str(ts) <= str(as_of) for ts in all_rows[time].to_pylist()]
    )
    pq.write_table(snapshot_rows, tmp_path / f"{table}.parquet")
    for table_path in Path(tiny_dir).iterdir():
        if table_path.stem != table:
            (tmp_path / table_path.name).symlink_to(table_path)
    expected, actual = (
        JOBS[job](spark, input_dir, as_of=as_of).collect()
        for input_dir in (str(tmp_path), tiny_dir)
    )
    assert expected
    assert_same_rows(actual, expected)
