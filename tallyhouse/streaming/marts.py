"""The shop's staging, enriched and mart tables, maintained incrementally from the order and user streams::

    raw_orders -> staged_orders ----+                                    +-> hourly_region_revenue
                                    +-> enriched_orders -> order_changes +-> daily_region_revenue
    raw_users --> staged_customers -+                                    +-> lifetime_value

When a customer changes, their enriched orders are retracted and reinserted. The ``order_changes`` changelog records
both as signed deltas, so each mart can apply unprocessed changes to its totals on its own schedule.
The tables are partitioned by customer, and the revenue marts by month; a batch reads only the affected partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import present
from tallyhouse.functions.dates import day_of, floor_hour
from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.joins import semi_join_keys, prefilter_by_keys
from tallyhouse.operators.merge import upsert_newer
from tallyhouse.plans.shop.orders import (
    get_customer_versions,
    enrich_orders,
    staged_orders,
)
from tallyhouse.session import run_together
from tallyhouse.sources import files
from tallyhouse.sources.partitioning import Partitioning, by_id, by_month
from tallyhouse.sources.refresh_log import RefreshLog
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.feeds import open_feed
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    await_all,
    for_each_batch,
)


@dataclass(frozen=True, eq=False)
class Mart:
    """Order totals per ``key``. ``details`` returns extra aggregates, which must support re-aggregation."""

    name: str
    key: Sequence[str]
    partition_by: Partitioning
    details: Callable[[], list[Column]] = list

    def table(self, spark: SparkSession, output_dir: str) -> StoredTable:
        """Open the mart's table under ``output_dir``."""
        return StoredTable(
            spark,
            f"{output_dir}/{self.name}",
            self.key,
            self.partition_by,
            sort_by=self.key,
        )

    def summarise(self, rows: DataFrame) -> DataFrame:
        """Aggregate change rows or mart rows by key. Non-null amounts are counted so revenue can revert to null."""
        amount_count = F.sum("amount_count")
        revenue = sum_money("revenue")
        return rows.groupBy(*self.key).agg(
            F.sum("order_count").alias("order_count"),
            amount_count.alias("amount_count"),
            F.when((amount_count != 0) | (revenue != 0), revenue).alias("revenue"),
            *self.details(),
        )


def _customer_detail_aggregates() -> list[Column]:
    recency_key = F.struct("batch", "order_count")
    return [
        F.max_by("user_name", recency_key).alias("user_name"),
        F.max_by("sales_region", recency_key).alias("sales_region"),
        F.max("last_order_ts").alias("last_order_ts"),
        F.max("batch").alias("batch"),
    ]


HOURLY_REVENUE = Mart(
    "hourly_region_revenue", ("sales_region", "order_hour"), by_month("order_hour")
)
DAILY_REVENUE = Mart(
    "daily_region_revenue", ("sales_region", "order_day"), by_month("order_day")
)
LIFETIME_VALUE = Mart(
    "lifetime_value",
    ("customer_id",),
    by_id("customer_id"),
    _customer_detail_aggregates,
)


def _to_change_rows(enriched_orders: DataFrame, sign: int, batch: int) -> DataFrame:
    return enriched_orders.select(
        "customer_id",
        "user_name",
        "sales_region",
        floor_hour("order_ts").alias("order_hour"),
        day_of("order_ts").alias("order_day"),
        F.col("order_ts").alias("last_order_ts"),
        F.lit(sign).alias("order_count"),
        F.when(present("amount"), sign).otherwise(0).alias("amount_count"),
        (F.col("amount") * sign).alias("revenue"),
        F.lit(batch).cast("bigint").alias("batch"),
    )


def _open_upstream_tables(
    spark: SparkSession, output_dir: str, batch: int | None = None
) -> list[StoredTable]:
    key = ["customer_id"]
    return [
        StoredTable(
            spark,
            f"{output_dir}/{name}",
            key,
            by_id("customer_id"),
            batch=batch,
            sort_by=key,
        )
        for name in ("staged_orders", "staged_customers", "enriched_orders")
    ]


def _refresh_upstream(output_dir: str, rows: DataFrame, batch: int) -> None:
    """Stage and enrich one micro-batch of orders and customer versions."""
    spark = rows.sparkSession
    log = RefreshLog(rows.sparkSession, output_dir)
    orders, customers, enriched = _open_upstream_tables(spark, output_dir, batch)
    changes = StoredTable(spark, f"{output_dir}/order_changes", batch=batch)
    incoming_orders, incoming_customers = (
        rows.filter(present(name)).select(f"{name}.*") for name in rows.columns
    )
    orders_snapshot = copy(orders)

    def stage_orders() -> DataFrame:
        with log.refreshing("staged_orders", "INCREMENTAL"):
            return orders.append(incoming_orders)

    def stage_customers() -> tuple[DataFrame, DataFrame]:
        with log.refreshing("staged_customers", "INCREMENTAL"):
            changed_ids = upsert_newer(
                customers, incoming_customers, F.col("_seq")
            ).select("customer_id")
        return changed_ids, orders_snapshot.read_near(changed_ids, incoming_orders)

    new_orders, (changed_ids, existing_orders) = run_together(
        spark, stage_orders, stage_customers
    )
    with log.refreshing("enriched_orders", "INCREMENTAL"):
        affected_orders = new_orders.union(semi_join_keys(existing_orders, changed_ids))
        affected_ids = new_orders.select("customer_id").union(changed_ids)
        updates = enrich_orders(
            affected_orders,
            prefilter_by_keys(customers.read_near(affected_ids), affected_ids),
        )
        retracted = semi_join_keys(
            enriched.read_near(changed_ids, updates), changed_ids
        )
        inserted = enriched.replace(changed_ids, updates)
        changes.append(
            _to_change_rows(inserted, 1, batch).union(
                _to_change_rows(retracted, -1, batch)
            )
        )


def refresh_mart(spark: SparkSession, output_dir: str, mart: Mart) -> None:
    """Apply unprocessed changes to a mart, deleting groups that no longer have any orders."""
    changes = StoredTable(spark, f"{output_dir}/order_changes")
    table = mart.table(spark, output_dir)
    last_version, last_batch = table.notes.get("seen", (0, -1))
    has_new_changes = changes.exists and changes.version.batch > last_batch
    with RefreshLog(spark, output_dir).refreshing(
        mart.name, "INCREMENTAL" if has_new_changes else "NO_DATA"
    ):
        if not has_new_changes:
            return
        # Newer files may contain a replayed batch, so also filter by batch ID.
        deltas = mart.summarise(
            changes.read_appended(last_version).filter(F.col("batch") > last_batch)
        )
        totals = deltas
        if table.exists:
            deltas = materialize(deltas)
            totals = mart.summarise(
                semi_join_keys(table.read_near(deltas), deltas.select(*mart.key)).union(
                    deltas
                )
            )
        table.replace(
            deltas,
            totals.filter(F.col("order_count") > 0),
            seen=_get_change_offset(changes),
        )


def rebuild_from_staging(
    spark: SparkSession, output_dir: str, marts: Sequence[Mart]
) -> None:
    """Run a full refresh of the enriched orders and the marts. The streaming queries must not be running."""
    log = RefreshLog(spark, output_dir)
    changes = StoredTable(spark, f"{output_dir}/order_changes")
    orders, customers, enriched = _open_upstream_tables(spark, output_dir)
    with log.refreshing("enriched_orders", "FULL", "requested"):
        change_rows = _to_change_rows(
            enriched.overwrite(enrich_orders(orders.read(), customers.read())),
            1,
            changes.version.batch,
        )
    for mart in marts:
        with log.refreshing(mart.name, "FULL", "requested"):
            mart.table(spark, output_dir).overwrite(
                mart.summarise(change_rows), seen=_get_change_offset(changes)
            )


def _get_change_offset(changes: StoredTable) -> tuple[int, int]:
    return changes.version.number, changes.version.batch


def maintain_enrichment(
    orders: DataFrame, users: DataFrame, output_dir: str, schedule: Schedule
) -> StreamingQuery:
    """Incrementally maintain the staging tables, the enriched orders and their changelog."""
    combined = (
        staged_orders(orders)
        .select(F.struct("*").alias("order"))
        .unionByName(
            get_customer_versions(users).select(F.struct("*").alias("customer")),
            allowMissingColumns=True,
        )
    )
    return for_each_batch(
        combined,
        partial(_refresh_upstream, output_dir),
        output_dir,
        "enriched_orders",
        schedule,
    )


def maintain_marts(
    orders: DataFrame,
    users: DataFrame,
    output_dir: str,
    target_lags: Mapping[Mart, timedelta],
    continuous: bool = False,
) -> list[StreamingQuery]:
    """Refresh the given marts after their upstream tables, and return the streaming queries.

    In continuous mode, each mart is refreshed according to its own target lag, and the upstream tables
    according to the shortest one.
    """
    spark = orders.sparkSession
    schedules = {
        mart: Schedule(target_lag, continuous)
        for mart, target_lag in target_lags.items()
    }
    upstream = maintain_enrichment(
        orders, users, output_dir, Schedule(min(target_lags.values()), continuous)
    )
    if continuous:
        return [
            upstream,
            *(
                _start_mart_refresh_stream(spark, output_dir, mart, schedule)
                for mart, schedule in schedules.items()
            ),
        ]
    run_together(
        spark, *[partial(refresh_mart, spark, output_dir, mart) for mart in target_lags]
    )
    return [upstream]


def _start_mart_refresh_stream(
    spark: SparkSession, output_dir: str, mart: Mart, schedule: Schedule
) -> StreamingQuery:
    """Start a query that refreshes a mart on each trigger if a new changelog version has been published."""
    versions_dir = StoredTable(spark, f"{output_dir}/order_changes").versions_folder
    files.make_folder(spark, versions_dir)
    commit_stream = spark.readStream.text(versions_dir)
    refresh = partial(refresh_mart, spark, output_dir, mart)
    return for_each_batch(
        commit_stream, lambda rows, batch: refresh(), output_dir, mart.name, schedule
    )


def _run_on_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    target_lags: Mapping[Mart, timedelta],
    continuous: bool,
    full_refresh: bool,
) -> None:
    if continuous and full_refresh:
        raise ValueError("a full refresh can't run beside continuous streams")
    readers = [
        partial(open_feed, spark, data_dir, name, output_dir, continuous)
        for name in ("raw_orders", "raw_users")
    ]
    if full_refresh:
        maintain_enrichment(*run_together(spark, *readers), output_dir, AVAILABLE_NOW)
        rebuild_from_staging(spark, output_dir, list(target_lags))
    else:
        await_all(
            maintain_marts(
                *run_together(spark, *readers), output_dir, target_lags, continuous
            )
        )


def order_marts_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    revenue_freshness: timedelta = timedelta(minutes=5),
    lifetime_freshness: timedelta = timedelta(hours=1),
    continuous: bool = False,
    full_refresh: bool = False,
) -> DataFrame:
    """Refresh staging, enrichment and the hourly revenue and lifetime value marts; return the lifetime value mart."""
    base_dir = resolve_output_dir(spark, output_dir)
    target_lags = {
        HOURLY_REVENUE: revenue_freshness,
        LIFETIME_VALUE: lifetime_freshness,
    }
    _run_on_feeds(spark, data_dir, base_dir, target_lags, continuous, full_refresh)
    df = (
        StoredTable(spark, f"{base_dir}/{LIFETIME_VALUE.name}")
        .read()
        .withColumnRenamed("revenue", "lifetime_value")
    )
    return df.select(
        "customer_id",
        "user_name",
        "sales_region",
        "order_count",
        "lifetime_value",
        "last_order_ts",
    )


def region_revenue_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    full_refresh: bool = False,
) -> DataFrame:
    """Maintain daily revenue by region, reattributing a customer's historical revenue when their region changes."""
    base_dir = resolve_output_dir(spark, output_dir)
    _run_on_feeds(
        spark,
        data_dir,
        base_dir,
        {DAILY_REVENUE: schedule.freshness},
        schedule.continuous,
        full_refresh,
    )
    return (
        StoredTable(spark, f"{base_dir}/{DAILY_REVENUE.name}")
        .read()
        .drop("amount_count")
    )
