"""Incremental clustering of orders by time and customer, with range scans on either or both columns.

Each batch is clustered independently and appended as new files, so its cost depends only on its own size. Many small
batches widen the per-file customer ranges; a full refresh narrows them again.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_money
from tallyhouse.plans.layout.multikey import (
    cluster_by_hilbert_curve,
    read_within_ranges,
)
from tallyhouse.plans.layout.searchable import run_lookups
from tallyhouse.sources.raw import filter_by_ingestion_time, read_table
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.sources.stored import StoredTable

TABLE = "growing_orders"
COLUMNS = ("order_ts", "customer_id")

# Each filter maps one or more clustering columns to inclusive lower and upper bounds, given as strings.
ORDER_RANGES = {
    "week": {"order_ts": ("2026-03-02", "2026-03-09")},
    "customers": {"customer_id": ("1000", "1050")},
    "customers_june": {
        "order_ts": ("2026-06-01", "2026-07-01"),
        "customer_id": ("1000", "1050"),
    },
}


def load_clustered_orders(
    orders_df: DataFrame,
    path: str,
    cutoff: datetime | None = None,
    full_refresh: bool = False,
) -> None:
    """Append orders ingested between the watermark and ``cutoff``. ``full_refresh`` first reclusters earlier orders.

    A load without a cutoff is provisional, as more rows may arrive with its latest timestamp. The next load replaces it.
    """
    watermark = StoredTable(orders_df.sparkSession, f"{path}_files").notes.get(
        "through", ""
    )
    since = datetime.fromisoformat(watermark) if watermark else None
    if full_refresh and since:
        cluster_by_hilbert_curve(
            filter_by_ingestion_time(orders_df, before=since),
            path,
            COLUMNS,
            through=watermark,
        )
    if cutoff is None or cutoff.isoformat() > watermark:
        batch_df = filter_by_ingestion_time(orders_df, since=since, before=cutoff)
        new_watermark = cutoff.isoformat() if cutoff else watermark
        cluster_by_hilbert_curve(
            batch_df, path, COLUMNS, batch=f"since {watermark}", through=new_watermark
        )


def orders_range_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: Mapping[str, Mapping[str, Sequence[str]]] = ORDER_RANGES,
    cutoffs: Sequence[datetime | None] = (datetime(2026, 6, 1), None),
    full_refresh: bool = False,
) -> DataFrame:
    """Append new orders to a table clustered by time and customer, then aggregate each range using file pruning.

    ``lookup_costs`` records the rows read by each filter. ``full_refresh`` reclusters earlier loads as a single batch.
    """
    output_root = resolve_output_dir(spark, output_dir)
    orders_df = read_table(spark, data_dir, "raw_orders")
    if unknown_columns := {
        name for column_bounds in ranges.values() for name in column_bounds
    } - set(COLUMNS):
        raise ValueError(
            f"ranges can be given for {' and '.join(COLUMNS)}, not for {', '.join(sorted(unknown_columns))}"
        )
    path = f"{output_root}/{TABLE}"
    for batch_index, cutoff in enumerate(cutoffs):
        load_clustered_orders(
            orders_df, path, cutoff, full_refresh and batch_index == 0
        )

    def scan_ranges(column_bounds: Mapping[str, Sequence[str]]) -> DataFrame:
        typed_bounds = {
            name: [
                F.lit(bound).cast(orders_df.schema[name].dataType) for bound in bounds
            ]
            for name, bounds in column_bounds.items()
        }
        return read_within_ranges(spark, path, typed_bounds)

    scans = {
        probe: scan_ranges(column_bounds) for probe, column_bounds in ranges.items()
    }
    by_status = run_lookups(
        StoredTable(spark, path).read(), scans, output_root
    ).groupBy("probe", "order_status")
    return by_status.agg(
        F.count("*").alias("row_count"), sum_money("amount").alias("amount_total")
    )
