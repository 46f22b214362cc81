"""Test that incremental price fact loads match a full load and touch only the affected month partitions."""

from pathlib import Path

import duckdb

from tallyhouse.catalog import SQL
from tallyhouse.plans.star import price_fact_partition_reload
from tallyhouse.plans.star.monthly_prices import FACT
from tallyhouse.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql,
    crash_on_publishing,
    append_raw_rows,
    records,
    stored,
    to_sorted_tuples,
)

PRICE_BAR_COLUMNS = "ticker price_date close_price _seq _ingested_at"


def get_folders_by_month(spark, output):
    return {
        month: folder
        for folder, (month,) in StoredTable(
            spark, f"{output}/{FACT}"
        ).version.folders.items()
    }


def test_incremental_load_rewrites_only_affected_partitions(spark, inbox, output):
    history = [
        ("a", f"2026-0{month}-{day}", 10.0 * month, 10)
        for month in (1, 2, 4, 5)
        for day in (10, 20)
    ]
    batches = [
        (
            [*history, ("B", "2026-03-01", 0.0, 10)],
            [(1, 2, 0), (2, 2, 0), (3, 1, 0), (4, 2, 0), (5, 2, 0)],
        ),
        ([("A", "2026-02-10", 21.0, 11)], [(2, 0, 2)]),
        ([("A", "2026-02-20", 22.0, 12)], [(2, 0, 1), (4, 0, 1)]),
        (
            [
                ("A", "2026-04-10", 40.0, 30),
                ("A", "2026-05-10", float("nan"), 31),
                ("B", "2026-03-01", 0.0, 32),
            ],
            [],
        ),
        ([("A", "2026-04-10", 99.0, 20)], []),
        ([("A", "2026-03-15", 22.0, 33)], [(3, 1, 0)]),
        (
            [("A", "2026-01-02", 5.0, 34)],
            [(1, 1, 2), (2, 0, 2), (3, 0, 1), (4, 0, 2), (5, 0, 2)],
        ),
    ]
    for run_no, (bars, expected) in enumerate(batches, start=1):
        append_raw_rows(
            inbox,
            "raw_prices",
            records(PRICE_BAR_COLUMNS, *[(*bar, f"2026-06-0{run_no}") for bar in bars]),
        )
        folders_before = get_folders_by_month(spark, output)
        log_df = price_fact_partition_reload(spark, inbox, output, [None]).filter(
            f"run_no = {run_no}"
        )
        assert (
            to_sorted_tuples(
                log_df.selectExpr("month_key - 202600", "rows_added", "rows_changed")
            )
            == expected
        )
        rewritten = dict(
            get_folders_by_month(spark, output).items() - folders_before.items()
        )
        assert sorted(rewritten) == [202600 + month for month, *_ in expected]
        assert_matches_sql(
            stored(spark, output, FACT), SQL["fct_daily_prices_load"], inbox
        )


def test_incremental_load_does_not_read_earlier_partitions(spark, inbox, output):
    dates_by_close = {1: "2026-01-10", 2: "2026-02-10", 6: "2026-05-20"}
    append_raw_rows(
        inbox,
        "raw_prices",
        records(
            PRICE_BAR_COLUMNS,
            *[("A", day, close, close, day) for close, day in dates_by_close.items()],
        ),
    )
    price_fact_partition_reload(spark, inbox, output, [None])
    for table in (FACT, "price_bars"):
        for file in Path(output, table).rglob("month_key=20260[12]/*.parquet"):
            file.write_bytes(b"spoilt for the test")
    append_raw_rows(
        inbox,
        "raw_prices",
        records(PRICE_BAR_COLUMNS, ("A", "2026-05-10", 5, 7, "2026-05-21")),
    )
    price_fact_partition_reload(
        spark, inbox, output, [None], table_name="monthly_prices"
    )
    may_df = spark.sql(
        "SELECT prev_close, cumulative_return FROM monthly_prices WHERE month_key = 202605"
    )
    assert to_sorted_tuples(may_df) == [(2, 4), (5, 5)]


def test_restart_rerun_and_full_refresh_produce_same_table(spark, rough_dir, output):
    def load_and_verify(**options):
        log_df = price_fact_partition_reload(spark, rough_dir, output, **options)
        assert_matches_sql(
            stored(spark, output, FACT), SQL["fct_daily_prices_load"], rough_dir
        )
        return log_df

    with crash_on_publishing(FACT, after=1):
        load_and_verify()
    assert_matches_sql(load_and_verify(), SQL["price_fact_partition_reload"], rough_dir)
    paths_before_rerun = set(Path(output).rglob("*"))
    assert_matches_sql(load_and_verify(), SQL["price_fact_partition_reload"], rough_dir)
    assert set(Path(output).rglob("*")) == paths_before_rerun

    paths = [
        f"{output}/{FACT}/{folder}/*.parquet"
        for folder in get_folders_by_month(spark, output).values()
    ]
    fact_relation = duckdb.read_parquet(paths, hive_partitioning=True)
    row_counts_by_month = sorted(
        fact_relation.aggregate("month_key, count(*)").fetchall()
    )
    assert (
        to_sorted_tuples(load_and_verify(full_refresh=True), "month_key", "rows_added")
        == row_counts_by_month
    )
