"""Streaming alerts for budget thresholds and refresh failures. Late-arriving rows update existing alerts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.billing import is_warehouse_metering
from tallyhouse.functions.columns import present, record
from tallyhouse.functions.dates import bucket_start, floor_minutes
from tallyhouse.functions.numbers import sum_credits
from tallyhouse.operators.joins import semi_join_keys
from tallyhouse.operators.merge import insert_new
from tallyhouse.sources.partitioning import by_month
from tallyhouse.sources.raw import extract_log_records
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    StreamedTable,
    for_each_batch,
)

MONTHLY_QUOTA = Decimal(50)

# Alert action for each threshold, given as a percentage of the warehouse's quota.
BUDGET_ACTIONS = {75: "NOTIFY", 90: "NOTIFY", 100: "SUSPEND", 110: "SUSPEND_IMMEDIATE"}
FAILURE_PERIOD_MINUTES = 10

_BUDGET_KEY = ("warehouse_name", "month_start")


def find_threshold_crossings(spend: DataFrame, quota: Decimal) -> DataFrame:
    """Return the first ``start_time`` at which each warehouse's month-to-date ``credits`` reached each threshold."""
    thresholds = [
        record(threshold_pct=F.lit(pct), alert_action=F.lit(action))
        for pct, action in BUDGET_ACTIONS.items()
    ]
    credits_to_date = F.sum("credits").over(
        Window.partitionBy(*_BUDGET_KEY).orderBy("start_time")
    )
    return (
        spend.withColumn("to_date", credits_to_date)
        .select("*", F.inline(F.array(*thresholds)))
        .filter(F.col("to_date") * 100 >= F.col("threshold_pct") * F.lit(quota))
        .groupBy(*_BUDGET_KEY, "threshold_pct")
        .agg(
            F.min("start_time").alias("crossed_at"),
            F.min_by("to_date", "start_time").alias("credits_to_date"),
            F.min("alert_action").alias("alert_action"),
        )
    )


def maintain_budget_alerts(
    metering: DataFrame,
    output_dir: str,
    schedule: Schedule = AVAILABLE_NOW,
    quota: Decimal = MONTHLY_QUOTA,
) -> StreamingQuery:
    """Maintain ``budget_alerts``, recomputing each (warehouse, month) that a micro-batch adds credits to.

    Each micro-batch is pre-aggregated to one row per warehouse and hour to keep the monthly window partitions small.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spend_table, alerts_table = (
            StoredTable(
                batch_df.sparkSession,
                f"{output_dir}/{name}",
                _BUDGET_KEY,
                by_month("month_start"),
                batch=batch_id,
            )
            for name in ("hourly_spend", "budget_alerts")
        )
        new_spend = spend_table.append(
            batch_df.groupBy(*_BUDGET_KEY, "start_time").agg(
                sum_credits("credits_used").alias("credits")
            )
        )
        affected_keys = new_spend.select(*_BUDGET_KEY).distinct()
        alerts_table.replace(
            affected_keys,
            find_threshold_crossings(
                semi_join_keys(spend_table.read_near(affected_keys), affected_keys),
                quota,
            ),
        )

    warehouse_usage = metering.filter(
        is_warehouse_metering() & present("entity_name")
    ).select(
        F.col("entity_name").alias("warehouse_name"),
        bucket_start("start_time", "MONTH").alias("month_start"),
        "start_time",
        "credits_used",
    )
    return for_each_batch(
        warehouse_usage, process_batch, output_dir, "budget_alerts", schedule
    )


def maintain_failure_alerts(
    account_log: DataFrame, output_dir: str, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``failure_alerts``: one row per ten-minute window in which a table's own refresh failed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        partition_by = by_month("window_start")
        failures_table = StoredTable(
            spark,
            f"{output_dir}/refresh_failures",
            batch_df.columns,
            partition_by,
            batch=batch_id,
        )
        affected_windows = (
            insert_new(failures_table, batch_df.distinct())
            .select("window_start")
            .distinct()
        )
        failures_by_window = semi_join_keys(
            failures_table.read_near(affected_windows), affected_windows
        ).groupBy("window_start")
        StoredTable(
            spark,
            f"{output_dir}/failure_alerts",
            ["window_start"],
            partition_by,
            batch=batch_id,
        ).upsert(
            failures_by_window.agg(
                F.count("*").alias("failures"),
                F.count_distinct("entity_name").alias("failed_tables"),
                F.min(F.struct("logged_at", "entity_name")).entity_name.alias(
                    "first_table"
                ),
            )
        )

    failures = (
        extract_log_records(account_log, "REFRESH", "refresh_run")
        .filter((F.col("refresh_state") == "FAILED") & present("entity_name"))
        .select(
            "entity_name",
            "logged_at",
            floor_minutes("logged_at", FAILURE_PERIOD_MINUTES).alias("window_start"),
        )
    )
    return for_each_batch(
        failures, process_batch, output_dir, "failure_alerts", schedule
    )


def budget_burn_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor the metering stream and report the hour in which each warehouse reaches each monthly quota threshold."""
    table = StreamedTable("budget_alerts", "metering_history", maintain_budget_alerts)
    return table.run(spark, data_dir, output_dir, schedule)


def refresh_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert for every ten-minute window in which a table refresh failed."""
    table = StreamedTable("failure_alerts", "account_log", maintain_failure_alerts)
    return table.run(spark, data_dir, output_dir, schedule)
