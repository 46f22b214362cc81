"""Warehouse cost and utilization reports."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.billing import hourly_rate, is_warehouse_metering
from tallyhouse.functions.columns import holds, present
from tallyhouse.functions.dates import (
    GRANULARITIES,
    day_of,
    floor_hour,
    in_lookback_window,
)
from tallyhouse.functions.numbers import (
    CREDITS,
    zero_if_null,
    percent,
    safe_divide,
    sum_credits,
    sum_if,
)
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.operators.reshape import explode_by_conditions
from tallyhouse.plans.costs.investigation import (
    DEFAULT_ANALYSIS_CONFIG,
    CostAnalysisConfig,
)
from tallyhouse.plans.costs.spend import buckets
from tallyhouse.sources.exports import export_csv
from tallyhouse.sources.raw import extract_log_records, read_table
from tallyhouse.sources.scratch import resolve_output_dir

# An hour is idle if its average running load is below this threshold.
IDLE_LOAD_THRESHOLD = Decimal("0.05")
CLOUD_SERVICES_LIMIT_PCT = 10
MAX_AUTO_SUSPEND_SECONDS = 300
MAX_EXPORTED_EVENTS = 500

# Maps each count column to the keyword to match in the event name.
_EVENT_KEYWORDS = {"resizes": "RESIZE", "suspends": "SUSPEND", "resumes": "RESUME"}
_CREDIT_COLUMNS = {
    "total_credits": "credits_used",
    "compute_credits": "credits_used_compute",
    "cloud_credits": "credits_used_cloud_services",
}


def _filter_to_analysis_scope(
    df: DataFrame, timestamp_col: str, investigation: CostAnalysisConfig
) -> DataFrame:
    filtered_df = df.filter(
        investigation.covers(timestamp_col)
        & investigation.includes_warehouse("entity_name")
    )
    return filtered_df.withColumnRenamed("entity_name", "warehouse_name")


def _get_load_samples(
    account_log: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    return _filter_to_analysis_scope(
        extract_log_records(account_log, "LOAD", "wh_load"), "logged_at", investigation
    )


def health(
    metering: DataFrame, account_log: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    """Compute idle credits and the ratio of queued to running load for each warehouse.

    Each metering row is assigned the average load of its clock hour, or 0 if there are no samples. Both tables are
    aggregated to one row per warehouse and hour before the join.
    """
    hourly_credits = (
        _filter_to_analysis_scope(
            metering.filter(is_warehouse_metering()), "start_time", investigation
        )
        .groupBy("warehouse_name", floor_hour("start_time").alias("hour"))
        .agg(F.sum("credits_used").alias("credits"), F.count("*").alias("billed_rows"))
    )
    hourly_load = (
        _get_load_samples(account_log, investigation)
        .groupBy("warehouse_name", floor_hour("logged_at").alias("hour"))
        .agg(
            safe_divide(F.sum("avg_running"), F.count("avg_running")).alias("running"),
            safe_divide(F.sum("avg_queued_load"), F.count("avg_queued_load")).alias(
                "queued"
            ),
            (
                F.sum("avg_running")
                >= F.count("avg_running") * F.lit(IDLE_LOAD_THRESHOLD)
            ).alias("is_busy"),
        )
    )

    def weighted_avg(name: str) -> Column:
        return F.sum(zero_if_null(name) * F.col("billed_rows")) / F.sum("billed_rows")

    return (
        hourly_credits.join(hourly_load, ["warehouse_name", "hour"], "left")
        .groupBy("warehouse_name")
        .agg(
            sum_credits("credits").alias("total_credits"),
            sum_if(~holds(F.col("is_busy")), "credits")
            .cast(CREDITS)
            .alias("idle_credits"),
            weighted_avg("running").alias("avg_running_load"),
            weighted_avg("queued").alias("avg_queued_load"),
            F.max(zero_if_null("running")).alias("peak_running_load"),
        )
        .withColumn("idle_pct", zero_if_null(percent("idle_credits", "total_credits")))
        .withColumn(
            "queue_pct", zero_if_null(percent("avg_queued_load", "avg_running_load"))
        )
    )


def get_completed_events(
    account_log: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    """Return the warehouse events in scope, excluding STARTED records, which are logged again on completion."""
    events = _filter_to_analysis_scope(
        extract_log_records(account_log, "EVENT", "wh_event"),
        "logged_at",
        investigation,
    )
    return events.filter(~F.upper("event_state").eqNullSafe("STARTED"))


def compute_event_churn(
    events: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    """Count resize, suspend and resume events per warehouse."""
    counts = [
        F.count_if(F.upper("event_name").contains(keyword)).alias(name)
        for name, keyword in _EVENT_KEYWORDS.items()
    ]
    churn = events.groupBy("warehouse_name").agg(*counts)
    return churn.withColumn("resumes_per_day", F.col("resumes") / investigation.days)


def load_trend(
    account_log: DataFrame,
    investigation: CostAnalysisConfig,
    granularities: Sequence[str],
) -> DataFrame:
    """Compute average and peak load per warehouse and time bucket.

    Averages are rolled up from daily sums and counts, so every sample has equal weight.
    """
    metrics = {
        "avg_running": "avg_running",
        "avg_queued": "avg_queued_load",
        "avg_blocked": "avg_blocked",
    }
    daily_df = (
        _get_load_samples(account_log, investigation)
        .groupBy("warehouse_name", day_of("logged_at").alias("day"))
        .agg(
            F.max("avg_running").cast("double").alias("peak_running"),
            *[
                F.sum(source_col).alias(f"{name}_sum")
                for name, source_col in metrics.items()
            ],
            *[
                F.count(source_col).alias(f"{name}_count")
                for name, source_col in metrics.items()
            ],
        )
    )
    running, queued, blocked = [
        safe_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
        for name in metrics
    ]
    by_bucket = daily_df.select("*", buckets(granularities)).groupBy(
        "warehouse_name", "granularity", "bucket_start"
    )
    return by_bucket.agg(
        running, F.max("peak_running").alias("peak_running"), queued, blocked
    )


def warehouse_health(
    spark: SparkSession,
    data_dir: str,
    investigation: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
) -> DataFrame:
    """Report idle credits and the ratio of queued to running load for each warehouse."""
    metering = read_table(spark, data_dir, "metering_history")
    return health(metering, read_table(spark, data_dir, "account_log"), investigation)


def warehouse_event_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    investigation: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
) -> DataFrame:
    """Count resizes, suspends and resumes per warehouse, and export each warehouse's latest events as CSV."""
    events = get_completed_events(
        read_table(spark, data_dir, "account_log"), investigation
    )
    detail_cols = ("event_name", "event_reason", "event_state", "cluster_number")
    details_df = events.select("warehouse_name", "logged_at", *detail_cols)
    latest_df = top_n_per_group(
        details_df,
        ["warehouse_name"],
        [F.desc("logged_at"), *detail_cols],
        MAX_EXPORTED_EVENTS,
        "recency",
    )
    sorted_df = latest_df.orderBy("warehouse_name", "recency")
    export_csv(
        f"{resolve_output_dir(spark, output_dir)}/event_log",
        {"warehouse_events": sorted_df},
    )
    return compute_event_churn(events, investigation)


def warehouse_load_trend(
    spark: SparkSession,
    data_dir: str,
    investigation: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
) -> DataFrame:
    """Report each warehouse's running, queued and blocked load by day, week and month."""
    return load_trend(
        read_table(spark, data_dir, "account_log"), investigation, GRANULARITIES
    )


def _read_recent_warehouse_metering(
    spark: SparkSession, data_dir: str, as_of: datetime | None
) -> DataFrame:
    metering = read_table(spark, data_dir, "metering_history")
    return metering.filter(
        is_warehouse_metering() & in_lookback_window("start_time", as_of, 30)
    )


def _credit_totals() -> list[Column]:
    return [
        sum_credits(source_col).alias(name)
        for name, source_col in _CREDIT_COLUMNS.items()
    ]


def cloud_services_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Flag days on which cloud services credits exceed the billing threshold of 10% of compute credits.

    Covers 30 days at ACCOUNT scope and 7 days at WAREHOUSE scope.
    """
    scopes = {
        "ACCOUNT": F.lit(True),
        "WAREHOUSE": in_lookback_window("start_time", as_of, 7),
    }
    warehouse = F.when(F.col("scope") == "WAREHOUSE", F.col("entity_name"))
    cloud_credits = F.col("cloud_credits")
    compute_credits = F.col("compute_credits")
    excess = cloud_credits * 100 - compute_credits * CLOUD_SERVICES_LIMIT_PCT
    return (
        explode_by_conditions(
            _read_recent_warehouse_metering(spark, data_dir, as_of), "scope", scopes
        )
        .groupBy(
            "scope",
            day_of("start_time").alias("usage_date"),
            warehouse.alias("warehouse_name"),
        )
        .agg(*_credit_totals())
        .withColumn("cloud_pct", percent(cloud_credits, compute_credits))
        .withColumn("above_threshold", holds(safe_divide(excess, compute_credits) > 0))
    )


def warehouse_credit_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Summarize each warehouse's credits and activity over the last 30 days."""
    metering = _read_recent_warehouse_metering(spark, data_dir, as_of)
    return metering.groupBy(F.col("entity_name").alias("warehouse_name")).agg(
        *_credit_totals(),
        F.count("*").alias("hours_active"),
        safe_divide(F.sum("credits_used"), F.count("*")).alias("avg_credits_per_hour"),
        F.count_distinct(day_of("start_time")).alias("active_days"),
        F.min("start_time").alias("first_active"),
        F.max("start_time").alias("last_active"),
    )


def idle_warehouse_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List warehouses with an auto-suspend timeout over five minutes, and their cost per idle hour.

    Settings come from the latest event that includes them. Warehouses dropped at or after that event are excluded.
    """
    events = extract_log_records(
        read_table(spark, data_dir, "account_log"), "EVENT", "wh_event"
    )
    settings = F.when(
        present("auto_suspend"), F.struct("logged_at", "auto_suspend", "warehouse_size")
    )
    dropped_at = F.when(F.col("event_name") == "DROP_WAREHOUSE", F.col("logged_at"))
    return (
        events.filter(present("entity_name"))
        .groupBy(F.col("entity_name").alias("warehouse_name"))
        .agg(F.max(settings).alias("settings"), F.max(dropped_at).alias("dropped_at"))
        .filter(~holds(F.col("dropped_at") >= F.col("settings.logged_at")))
        .select("warehouse_name", "settings.warehouse_size", "settings.auto_suspend")
        .filter(F.col("auto_suspend") > MAX_AUTO_SUSPEND_SECONDS)
        .withColumn(
            "credits_per_idle_hour", hourly_rate(largest="2X-Large", otherwise=0)
        )
    )
