"""Recent load and latency by user and by warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.billing import MS_PER_HOUR, sum_estimated_credits, hourly_rate
from tallyhouse.functions.columns import present
from tallyhouse.functions.dates import day_of, in_lookback_window
from tallyhouse.functions.numbers import percent, sum_gib
from tallyhouse.plans.workload.triage import is_successful_read, succeeded
from tallyhouse.sources.raw import read_table


def _read_recent_queries(
    spark: SparkSession, data_dir: str, as_of: datetime | None, days: int
) -> DataFrame:
    return read_table(spark, data_dir, "query_history").filter(
        in_lookback_window("start_time", as_of, days)
    )


def user_credit_attribution(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, count: int = 30
) -> DataFrame:
    """Return the top (user, warehouse) pairs by estimated credits for successful queries in the last 30 days."""
    return (
        _read_recent_queries(spark, data_dir, as_of, 30)
        .filter(succeeded())
        .groupBy("user_name", "warehouse_name")
        .agg(
            F.count("*").alias("query_count"),
            (F.sum("execution_time") / MS_PER_HOUR).alias("compute_hours"),
            sum_estimated_credits(hourly_rate(largest="4X-Large", otherwise=0)).alias(
                "est_credits"
            ),
        )
        .orderBy(
            F.desc("est_credits"),
            F.asc_nulls_last("user_name"),
            F.asc_nulls_last("warehouse_name"),
        )
        .limit(count)
    )


def user_performance_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, count: int = 20
) -> DataFrame:
    """Return the users with the highest average execution time for successful SELECT queries in the last 7 days."""
    return (
        _read_recent_queries(spark, data_dir, as_of, 7)
        .filter(is_successful_read())
        .groupBy("user_name")
        .agg(
            F.count("*").alias("queries"),
            (F.avg("execution_time") / 1000).alias("avg_exec_s"),
            (F.max("execution_time") / 1000).alias("max_exec_s"),
            sum_gib("bytes_scanned").alias("gb_scanned"),
            F.avg("partitions_scanned").alias("avg_partitions"),
            F.count_if(F.col("bytes_spilled_local") > 0).alias("spilling_queries"),
        )
        .orderBy(F.desc("avg_exec_s"), F.asc_nulls_last("user_name"))
        .limit(count)
    )


def warehouse_daily_latency(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return daily latency and queuing metrics per warehouse for the last 7 days.

    ``avg_pct_queued`` is the unweighted mean of each queued query's percentage of time in the queue, so short and
    long queries count equally.
    """
    queued_ms = F.when(F.col("queued_overload_time") > 0, F.col("queued_overload_time"))
    return (
        _read_recent_queries(spark, data_dir, as_of, 7)
        .filter(present("warehouse_name"))
        .groupBy("warehouse_name", day_of("end_time").alias("end_day"))
        .agg(
            F.count("*").alias("queries"),
            F.avg("total_elapsed_time").alias("avg_elapsed_ms"),
            F.avg("execution_time").alias("avg_exec_ms"),
            F.avg("queued_overload_time").alias("avg_overload_ms"),
            F.avg("queued_provisioning_time").alias("avg_provisioning_ms"),
            F.count(queued_ms).alias("queued_queries"),
            (F.max(queued_ms) / 1000).alias("max_queue_s"),
            F.avg(percent(queued_ms, F.col("execution_time") + queued_ms)).alias(
                "avg_pct_queued"
            ),
        )
    )
