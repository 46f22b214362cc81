"""Tests for file skipping with multi-column Hilbert clustering and Bloom filters."""

from datetime import date, datetime
from itertools import product
from urllib.parse import urlparse

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.sizing import rows_scanned
from tallyhouse.plans.layout import (
    orders_multikey_cluster,
    orders_point_lookup,
    orders_range_scan,
)
from tallyhouse.plans.layout.hilbert import hilbert_index
from tallyhouse.plans.layout.multikey import cluster_by_hilbert_curve, read_between
from tallyhouse.plans.layout.range_scans import TABLE
from tallyhouse.plans.layout.searchable import (
    Lookup,
    run_lookups,
    write_searchable_table,
)
from tallyhouse.plans.layout.sql import ORDERS_PER_FILTER_VALUE, ORDERS_RANGE_SCAN
from tallyhouse.sources.raw import read_table
from tests.support import (
    assert_matches_sql,
    crash_on_publishing,
    append_raw_rows,
    records,
    stored,
    to_sorted_tuples,
)


def list_input_files(df):
    return [urlparse(path).path for path in df.inputFiles()]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    distances = hilbert_index(cells.T, bits)
    assert sorted(distances) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[distances.argsort()], axis=0)).sum(axis=1)) == {1}


def test_filter_on_either_clustering_column_skips_most_files(spark, data_dir, output):
    report_df = orders_multikey_cluster(spark, data_dir, output)
    assert_matches_sql(
        report_df.drop("files_in_range", "files_total"),
        ORDERS_PER_FILTER_VALUE,
        data_dir,
    )
    if report_df.isEmpty():
        return
    orders = duckdb.read_parquet(
        list_input_files(stored(spark, output, "orders_by_time_and_customer")),
        filename=True,
    )
    file_stats = orders.aggregate(
        "min(customer_id), max(customer_id), count(*)", "filename"
    ).fetchall()
    assert max(row_count for *_, row_count in file_stats) < 1.2 * min(
        row_count for *_, row_count in file_stats
    )
    for row in report_df.filter("column_name = 'customer_id'").collect():
        files_in_range = sum(
            low is not None and low <= int(row.filter_value) <= high
            for low, high, _ in file_stats
        )
        assert (row.files_in_range, row.files_total) == (files_in_range, 64)
    week_bounds = [timestamp_ntz_literal(date(2026, 3, day)) for day in (2, 9)]
    week_df = read_between(
        spark, f"{output}/orders_by_time_and_customer", "order_ts", *week_bounds
    )
    assert (
        week_df.count()
        == read_table(spark, data_dir, "raw_orders")
        .filter(F.col("order_ts").between(*week_bounds))
        .count()
    )
    assert 0 < len(week_df.inputFiles()) < 24
    skip_ratios = {
        (name, layout): ratio
        for name, layout, ratio in to_sorted_tuples(
            stored(spark, output, "skipped_shares")
        )
    }
    assert (
        min(skip_ratios["customer_id", "curve"], skip_ratios["order_day", "curve"])
        > 0.75
    )
    assert (
        skip_ratios["customer_id", "time_only"]
        < 0.3
        < 0.9
        < skip_ratios["order_day", "time_only"]
    )


def test_file_skipping_on_three_clustering_columns_of_mixed_types(spark, output):
    source_df = spark.range(20_000).selectExpr(
        "id",
        "md5(string(id)) AS name",
        "decimal(pmod(hash(id), 999)) AS price",
        "timestamp_seconds(id) AS time",
    )
    clustered_df, _ = cluster_by_hilbert_curve(
        source_df, f"{output}/table", ["name", "price", "time"]
    )
    assert clustered_df.exceptAll(source_df).isEmpty()
    for condition in (
        "name = md5('5')",
        "price = 400",
        "time = timestamp_seconds(7000)",
    ):
        assert 0 < rows_scanned(clustered_df.filter(condition)) < 0.45 * 20_000
    with pytest.raises(ValueError, match="two or more"):
        cluster_by_hilbert_curve(source_df, output, ["name"])


def test_bloom_filters_skip_data_that_min_max_stats_cannot(spark, output):
    source_df = spark.range(40_000).selectExpr("id", "md5(string(id)) AS token")
    searchable_df = write_searchable_table(
        source_df, f"{output}/table", "id", ["token"], file_count=20
    )
    lookups = {
        "rare": F.expr("token = md5('123')"),
        "absent": F.expr("token = md5('none')"),
    }
    scans = {
        name: searchable_df.filter(condition) for name, condition in lookups.items()
    }
    assert to_sorted_tuples(
        run_lookups(searchable_df, scans, output), "probe", "id"
    ) == [("rare", 123)]
    absent_cost, rare_cost = to_sorted_tuples(stored(spark, output, "lookup_costs"))
    assert absent_cost == ("absent", 0, 40_000)
    assert 0 < rare_cost[1] < 3000
    bloom_disabled_df = spark.read.option(
        "parquet.filter.bloom.enabled", False
    ).parquet(*searchable_df.inputFiles())
    assert rows_scanned(bloom_disabled_df.filter(lookups["absent"])) > 39_000

    sizes = duckdb.sql(
        f"SELECT sum(bloom_filter_length) FROM parquet_metadata({list_input_files(searchable_df)})"
    )
    [(filter_bytes,)] = sizes.fetchall()
    assert (
        filter_bytes
        < stored(spark, output, "table_storage").first().index_bytes
        < 1.1 * filter_bytes
    )


def test_lookups_reuse_searchable_copy_without_reading_source(spark, inbox, output):
    append_raw_rows(
        inbox,
        "raw_orders",
        records(
            "order_status _seq",
            ("new", 1),
            ("new", 1),
            ("New", 2),
            ("new ", 3),
            (None, 4),
        ),
    )
    orders_point_lookup(spark, inbox, output)
    lookups = {
        "new": Lookup({"order_status": "new"}),
        "null": Lookup({"order_status": None}),
    }
    result_df = orders_point_lookup(spark, "nowhere", output, lookups, reuse_copy=True)
    assert to_sorted_tuples(result_df, "probe", "row_seq", "copies") == [("new", 1, 2)]


def test_clustered_append_recovers_from_crash_and_preserves_existing_files(
    spark, tiny_dir, output
):
    orders_range_scan(spark, tiny_dir, output, cutoffs=[datetime(2026, 5, 1)])
    initial_files = set(stored(spark, output, TABLE).inputFiles())
    with crash_on_publishing(f"{TABLE}_files", after=1):
        orders_range_scan(spark, tiny_dir, output, cutoffs=[None, datetime(2026, 6, 1)])
    assert_matches_sql(
        orders_range_scan(spark, tiny_dir, output), ORDERS_RANGE_SCAN, tiny_dir
    )
    assert to_sorted_tuples(stored(spark, output, TABLE)) == to_sorted_tuples(
        read_table(spark, tiny_dir, "raw_orders")
    )
    assert initial_files < set(stored(spark, output, TABLE).inputFiles())
    scan_ratios = {
        name: scanned / total
        for name, scanned, total in to_sorted_tuples(
            stored(spark, output, "lookup_costs")
        )
    }
    assert max(scan_ratios["week"], scan_ratios["customers_june"]) < 0.4


def test_searchable_table_batch_append_is_idempotent(spark, output):
    source_df = spark.range(4000).selectExpr("id", "md5(string(id)) AS token")
    path = f"{output}/table"
    write_searchable_table(
        source_df.filter("id < 3000"), path, "id", ["token"], file_count=2
    )
    for _ in range(2):
        searchable_df = write_searchable_table(
            source_df.filter("id >= 3000"), path, "id", ["token"], batch="second"
        )
    assert to_sorted_tuples(
        Lookup({"token": source_df.tail(1)[0].token}).rows(spark, path, "id"), "id"
    ) == [(3999,)]
    assert (
        searchable_df.count(),
        rows_scanned(searchable_df.filter("token = md5('none')")),
    ) == (4000, 0)
    assert to_sorted_tuples(stored(spark, output, "table_files"), "file_no") == [
        (1,),
        (2,),
        (3,),
    ]
    assert to_sorted_tuples(stored(spark, output, "table_storage"), "files") == [
        (1,),
        (2,),
    ]
    with pytest.raises(ValueError, match="clustered by the same"):
        write_searchable_table(source_df, path, "token", ["id"], batch="third")
