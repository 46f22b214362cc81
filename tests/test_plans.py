"""Tests for physical plan properties that affect performance at scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.catalog import JOBS, SQL
from tallyhouse.operators import joins
from tallyhouse.operators.joins import lookup_join, semi_join_keys
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans import costs, portfolio, workload
from tallyhouse.plans.portfolio import revaluation
from tallyhouse.session import settings
from tallyhouse.sources.partitioning import IDS_PER_STRIPE
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.stored import StoredTable
from tests.support import assert_matches_sql, plan_of, count_rows_read


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(spark, sample_dir):
    plan = plan_of(costs.warehouse_health(spark, sample_dir))
    assert "EqualTo(record_type,LOAD), GreaterThanOrEqual(logged_at,2026-04-01" in plan
    assert "LessThan(start_time,2026-07-01" in plan
    assert not re.search("avg_blocked|wh_event|credits_used_compute", plan)


def test_trade_versions_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = plan_of(portfolio.settlement_netting(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(trade_id.*\n.*WindowGroupLimit .* 1, Partial", plan
    )
    assert plan.count("Exchange ") == 2


def test_five_triage_lists_use_one_scan_and_one_shuffle(spark, sample_dir):
    plan = plan_of(workload.query_triage_lists(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, 1)


def test_batch_key_range_is_pushed_down_to_large_table_scan(
    spark, sample_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "_LISTED_KEYS", 0)
    orders = read_table(spark, sample_dir, "raw_orders")
    batch_keys = spark.sql(
        "VALUES (TIMESTAMP_NTZ '2026-03-08 02:30:00.000001') AS batch(order_ts)"
    )
    assert "GreaterThanOrEqual(order_ts,2026-03-08T02:30:00.000001)" in plan_of(
        semi_join_keys(orders, batch_keys)
    )


def test_lookup_is_broadcast_based_on_actual_size(spark, sample_dir):
    trades = read_table(spark, sample_dir, "raw_trades").select("trade_id", "side")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        small_lookup_join, large_lookup_join = (
            lookup_join(trades, trades.groupBy(key).agg(F.count("*")), [key])
            for key in ("side", "trade_id")
        )
        assert "BroadcastHashJoin" in plan_of(small_lookup_join)
        assert "Broadcast" not in plan_of(large_lookup_join)


def test_hundreds_of_hot_keys_are_all_split_given_enough_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2000}):
        assert (
            len(
                HotKeys.of(
                    spark.range(50_000).selectExpr("id % 500 AS key"), ["key"]
                ).parts_by_hash
            )
            == 500
        )


@pytest.mark.parametrize("job", ["portfolio_value_at_risk", "daily_mark_to_market"])
def test_revaluation_never_joins_histories_to_positions(
    spark, tiny_dir, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(revaluation, "_VALUES_PER_TASK", 1000)
    result = JOBS[job](spark, tiny_dir)
    assert "Join" not in plan_of(result)
    assert_matches_sql(result, SQL[job], tiny_dir, 1e-6)


def write_synthetic_tables(ids_df, input_dir):
    df = ids_df.selectExpr(
        *[
            f"id % 200000 AS {key}"
            for key in ("order_id", "customer_id", "user_id", "trade_id")
        ],
        *[
            f"date_add('2026-01-01', int(id % 200000 / 2000)) AS {date_col}"
            for date_col in ("order_ts", "trade_date")
        ],
        *[
            "id AS _seq",
            "'shipped' AS order_status",
            "id % 50 AS ticker",
            "1 AS price",
            "1 AS quantity",
        ],
    )
    for table in ("raw_orders", "raw_users", "raw_trades"):
        common_fields = [
            field
            for field in StructType.fromDDL(SCHEMAS[table])
            if field.name in df.columns
        ]
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in common_fields]
        )
        typed_df.write.parquet(f"{input_dir}/{table}.parquet", "append")


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("order_marts_refresh", "enriched_orders"),
        ("running_customer_total", "running_totals"),
        ("latest_order_per_customer", "latest_orders"),
        ("trade_ohlcv_bars", "trades_by_id"),
    ],
)
def test_batch_reads_only_affected_partitions_of_large_stored_table(
    spark, inbox, output, job, name
):
    write_synthetic_tables(spark.range(0, 200_000, 1, 1), inbox)
    JOBS[job](spark, inbox, output)
    write_synthetic_tables(spark.range(323_456, 323_466, 1, 1), inbox)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert (
            0
            < count_rows_read(spark, lambda: JOBS[job](spark, inbox, output))
            < 100_000
        )

    # Use 5,000 keys from both ends of the ID range to defeat min/max pruning. Corrupt other stripes so reading them fails.
    write_synthetic_tables(spark.range(397_500, 402_500, 1, 1), inbox)
    affected_stripes = {0, 199_999 // IDS_PER_STRIPE}
    for stripe in set(range(max(affected_stripes))) - affected_stripes:
        for file in Path(output).glob(f"*/data/*/id_stripe={stripe}/**/*.parquet"):
            file.write_bytes(b"spoilt for the test")
    before = StoredTable(spark, f"{output}/{name}").version.folders
    JOBS[job](spark, inbox, output)
    after = StoredTable(spark, f"{output}/{name}").version.folders
    assert {
        partition[0] for _, partition in after.items() ^ before.items()
    } == affected_stripes
