"""Refresh health metrics over a seven-day lookback window."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present
from tallyhouse.functions.dates import (
    duration_seconds,
    epoch_seconds,
    in_lookback_window,
)
from tallyhouse.functions.numbers import zero_if_null, safe_divide, sum_if
from tallyhouse.plans.refreshes.lineage import read_live_tables
from tallyhouse.sources.raw import extract_log_records, read_table


def get_recent_runs(account_log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return deduplicated refresh runs from the last seven days.

    ``duration`` (seconds) and ``finished`` (epoch seconds) are set only for successful runs.
    """
    runs = extract_log_records(
        account_log.filter(in_lookback_window("logged_at", as_of, 7)),
        "REFRESH",
        "refresh_run",
    ).distinct()
    finished_at = F.when(
        F.col("refresh_state") == "SUCCEEDED", epoch_seconds("end_time")
    )
    return runs.withColumnRenamed("entity_name", "qualified_name").withColumns(
        {"finished": finished_at, "duration": finished_at - epoch_seconds("logged_at")}
    )


def compute_table_health(tables: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute run counts, durations and the fraction of time within target lag for each auto-refreshing table.

    A table stays fresh for its target lag after each successful run, so each gap between successful runs
    contributes at most the target lag to the numerator of ``within_lag_ratio``.
    """
    state = F.col("refresh_state")
    # Pre-aggregate by finish second so each window partition is bounded by the number of seconds in a week.
    by_second = runs.groupBy("qualified_name", "finished").agg(
        F.count_if(state == "SUCCEEDED").alias("succeeded"),
        F.count_if(state == "FAILED").alias("failed"),
        F.count("duration").alias("timed"),
        F.sum("duration").alias("total_sec"),
        F.max("duration").alias("max_sec"),
        sum_if(F.col("refresh_action") == "FULL", "duration").alias("full_sec"),
    )
    prev_finished_at = F.lag("finished").over(
        Window.partitionBy("qualified_name").orderBy("finished")
    )
    target, gap = F.col("target"), F.col("gap")
    return (
        tables.filter(present("target_lag"))
        .withColumn("target", duration_seconds("target_lag"))
        .join(
            by_second.withColumn("gap", F.col("finished") - prev_finished_at),
            "qualified_name",
            "left",
        )
        .groupBy("qualified_name", "refresh_mode", "refresh_mode_reason")
        .agg(
            zero_if_null(F.sum("succeeded")).alias("succeeded"),
            zero_if_null(F.sum("failed")).alias("failed"),
            safe_divide(F.sum("total_sec"), F.sum("timed")).alias("avg_sec"),
            F.max("max_sec").alias("max_sec"),
            zero_if_null(F.sum("full_sec")).alias("full_sec"),
            safe_divide(
                F.sum(F.when(present(target, gap), F.least(target, gap))), F.sum(gap)
            ).alias("within_lag_ratio"),
        )
    )


def refresh_health(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report seven-day health for each auto-refreshing table: failures, durations, full refreshes and freshness."""
    runs = get_recent_runs(read_table(spark, data_dir, "account_log"), as_of)
    return compute_table_health(read_live_tables(spark, data_dir), runs)


def slowest_refreshes(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, count: int = 20
) -> DataFrame:
    """Return the slowest successful refreshes of the last seven days, flagging those that exceeded the target lag."""
    run_columns = ("qualified_name", "logged_at", "refresh_action", "refresh_trigger")
    runs = get_recent_runs(read_table(spark, data_dir, "account_log"), as_of).filter(
        present("qualified_name", "duration")
    )
    slowest_runs = runs.orderBy(F.desc("duration"), *run_columns).limit(count)
    return slowest_runs.join(
        read_live_tables(spark, data_dir), "qualified_name", "left"
    ).select(
        *run_columns,
        F.col("duration").alias("duration_sec"),
        "refresh_mode",
        (F.col("duration") > duration_seconds("target_lag")).alias("outlasted_goal"),
    )
