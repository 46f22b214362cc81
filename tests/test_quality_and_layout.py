import math
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import ConstraintViolation, Unique
from tallyhouse.plans import layout, quality
from tallyhouse.plans.layout.blocks import assign_daily_blocks, assign_file_blocks
from tallyhouse.plans.layout.clustering import compute_clustering_depth, recluster
from tallyhouse.plans.layout.lookup_index import lookup_by_index, write_index
from tallyhouse.plans.layout.pruning import (
    TimeRangePredicate,
    EqualsPredicate,
    build_pruning_report,
)
from tallyhouse.plans.quality.join_health import COMMON_JOINS
from tallyhouse.sources.generated import generate_orders
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize
from tests.support import (
    connect_duckdb,
    append_raw_rows,
    records,
    stored,
    to_sorted_tuples,
)


def test_duplicate_dimension_key_inflates_row_counts_and_sums(spark, inbox, output):
    append_raw_rows(inbox, "raw_users", records("user_id", (1,), (2,), (2,)))
    append_raw_rows(
        inbox, "raw_orders", records("customer_id amount", (1, 100), (2, 200), (2, 300))
    )
    fanout = quality.join_fanout_check(spark, inbox, COMMON_JOINS[:1])
    assert to_sorted_tuples(
        fanout, "left_rows", "safe_sum", "joined_rows", "joined_sum", "multiplying_keys"
    ) == [(3, 600, 5, 1100, 1)]
    with pytest.raises(ConstraintViolation, match="2 rows break pk"):
        quality.key_constraint_audit(
            spark, inbox, output, [Unique("pk", "raw_users", ["user_id"])], strict=True
        )
    assert to_sorted_tuples(stored(spark, output, "violating_keys")) == [
        ("pk", '{"user_id":2}', 2)
    ]


def test_failure_counts_include_rules_with_no_violations(spark, inbox, output):
    # The email addresses are synthetic test data.
    append_raw_rows(
        inbox,
        "raw_users",
        records("email", ("a@b.example",), ("a@b.example\n",), ("a@b",), (None,)),
    )
    append_raw_rows(inbox, "raw_trades", [])
    append_raw_rows(inbox, "raw_orders", [])
    assert to_sorted_tuples(
        quality.rule_violations(spark, inbox, output), "row_seq"
    ) == [(2,), (3,)]
    counts = dict(stored(spark, output, "rule_failure_counts").collect())
    assert (counts.pop("user_email"), list(counts.values())) == (2, [0] * 6)


def test_reconciliation_totals(spark, inbox, output):
    quotes = [
        ("a", "2026-01-05", float("nan"), 5, "main_feed"),
        ("A", "2026-01-05", None, 5, "backup_feed"),
        ("A", "2026-01-06", 1.0, 7, "main_feed"),
        ("UNCOVERED", "2026-01-06", 1.0, 9, "main_feed"),
    ]
    append_raw_rows(
        inbox,
        "raw_prices",
        records("ticker price_date close_price volume _source", *quotes),
    )
    assert to_sorted_tuples(
        quality.price_feed_reconciliation(spark, inbox, output), "break_type"
    ) == [("missing_in_backup",)]
    assert to_sorted_tuples(stored(spark, output, "feed_totals")) == [
        ("backup_feed", 1, 5),
        ("main_feed", 2, 12),
    ]
    assert [
        count for _, count in to_sorted_tuples(stored(spark, output, "break_counts"))
    ] == [0, 1, 0, 0]


def test_sampled_estimates_are_deterministic_and_within_tolerance(spark, data_dir):
    counts_sql = """
        SELECT count(*), count_if(upper(side) = 'BUY'), count_if(strftime(trade_date, '%Y-%m') = '2026-06'),
               count_if(notional > 10000) FROM raw_trades"""
    rows = to_sorted_tuples(quality.sampled_row_estimates(spark, data_dir))
    assert rows == to_sorted_tuples(quality.sampled_row_estimates(spark, data_dir))
    assert [row[0] for row in rows] == ["all", "buys", "june", "large"]
    [expected_counts] = connect_duckdb(data_dir).sql(counts_sql).fetchall()
    for (_, sampled, estimated, actual), expected in zip(
        rows, expected_counts, strict=True
    ):
        assert (actual, estimated) == (expected or 0, sampled * 100)
        assert abs(sampled - actual / 100) <= 5 * math.sqrt(actual / 100) + 5


def test_reclustering_enables_file_pruning_for_range_predicates(spark, output):
    unclustered = materialize(generate_orders(spark, 8000).repartition(8))
    clustered, _ = recluster(unclustered, output, "order_ts")
    assert to_sorted_tuples(clustered) == to_sorted_tuples(unclustered)
    predicates = {
        "days": [
            TimeRangePredicate("order_ts", datetime(2026, 3, 1), datetime(2026, 3, 4))
        ]
    }
    for df, depth, max_scanned in ((unclustered, 8, 8), (clustered, 1, 2)):
        file_blocks = assign_file_blocks(df)
        assert to_sorted_tuples(
            compute_clustering_depth(file_blocks, ["order_ts"]), "blocks", "max_depth"
        ) == [(8, depth)]
        assert (
            depth
            <= build_pruning_report(file_blocks, predicates).first().blocks_scanned
            <= max_scanned
        )


def test_layout_reports_support_physical_raw_files(spark, inbox):
    for customer_ids in ((1, 5), (5, 9), (None, None)):
        append_raw_rows(
            inbox,
            "raw_orders",
            [{"customer_id": customer_id} for customer_id in customer_ids],
        )
    assert to_sorted_tuples(
        layout.clustering_depth_report(spark, inbox, real_files=True)
    ) == [
        ("files", "customer_id", 2, 1.0, 2.0, 2, False),
        ("files", "order_ts", 0, None, None, None, False),
    ]
    predicates = {"between": [EqualsPredicate("customer_id", 3)]}
    assert to_sorted_tuples(
        layout.block_pruning_report(spark, inbox, predicates, real_files=True)
    )[0][2:6] == (3, 1, 0, 0)


def test_recluster_splits_skewed_timestamp_across_sorted_files(spark, output):
    orders = generate_orders(spark, 8000).withColumn(
        "order_ts", F.when(F.col("order_id") % 2 == 0, F.col("order_ts"))
    )
    _, files_df = recluster(orders, output, "order_ts")
    file_stats = files_df.orderBy("file_no").collect()
    assert len(file_stats) == 8
    assert max(file.row_count for file in file_stats) < 2 * min(
        file.row_count for file in file_stats
    )
    timestamps = [
        row.order_ts
        for file in file_stats
        for row in spark.read.parquet(file.file_path).collect()
    ]
    assert all(
        earlier is None or earlier <= later for earlier, later in pairwise(timestamps)
    )


def test_index_lookup_matches_full_scan(spark, rough_dir, output):
    layout.lookup_index_build(spark, rough_dir, output)
    orders = read_table(spark, rough_dir, "raw_orders")
    daily_blocks = assign_daily_blocks(orders, {"clustered": "order_ts"})
    file_blocks = assign_file_blocks(materialize(orders.repartition(6)))
    indexes = [
        (daily_blocks, stored(spark, output, "order_lookup_index")),
        (
            file_blocks,
            write_index(
                file_blocks, ["customer_id", "product_sku"], f"{output}/file_index"
            ),
        ),
    ]
    null_ts_order = (
        orders.filter("order_ts IS NULL")
        .dropna(subset=["customer_id", "product_sku"])
        .first()
    )
    for blocks_df, index in indexes:
        for column, value in (
            ("customer_id", null_ts_order.customer_id),
            ("product_sku", null_ts_order.product_sku),
            ("customer_id", -5),
        ):
            assert to_sorted_tuples(
                lookup_by_index(blocks_df, index, column, value)
            ) == to_sorted_tuples(blocks_df.filter(F.col(column) == value))
