"""Attribute warehouse time to query fingerprints and databases.

A fingerprint groups statements that differ only in their literals. Credits are estimated from execution time and
warehouse size: they are suitable for ranking, but ignore concurrency and idle time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.billing import sum_estimated_credits, hourly_rate
from tallyhouse.functions.columns import optional_isin, present
from tallyhouse.functions.dates import bucket_start, timestamp_ntz_literal
from tallyhouse.functions.numbers import (
    approximate_p95,
    growth_percent,
    safe_divide,
    sum_gib,
)
from tallyhouse.plans.costs.investigation import (
    DEFAULT_ANALYSIS_CONFIG,
    CostAnalysisConfig,
)
from tallyhouse.sources.raw import read_table

SAMPLE_TEXT_LENGTH = 140


def _filter_query_history(history: DataFrame, config: CostAnalysisConfig) -> DataFrame:
    return history.filter(
        config.covers("start_time") & optional_isin("warehouse_name", config.warehouses)
    )


def _get_billable_queries(history: DataFrame, config: CostAnalysisConfig) -> DataFrame:
    """Return in-range queries that used a warehouse, adding its hourly ``rate`` and an ``is_early`` first-half flag."""
    billable_df = _filter_query_history(history, config).filter(
        present("warehouse_size") & (F.col("execution_time") > 0)
    )
    return billable_df.withColumns(
        {
            "rate": hourly_rate(largest="6X-Large", otherwise=1),
            "is_early": F.col("start_time") < timestamp_ntz_literal(config.midpoint),
        }
    )


def _avg_execution_seconds(condition: Column) -> Column:
    return F.avg(F.when(condition, F.col("execution_time"))) / 1000


def compute_fingerprint_metrics(
    history: DataFrame, config: CostAnalysisConfig
) -> DataFrame:
    """Aggregate metrics per fingerprint, including estimated credits and timings for each half of the date range."""
    is_early = F.col("is_early")
    return (
        _get_billable_queries(history, config)
        .filter(present("query_hash"))
        .withColumn("sample_text", F.substring("query_text", 1, SAMPLE_TEXT_LENGTH))
        .groupBy("query_hash")
        .agg(
            F.min("sample_text").alias("sample_text"),
            F.mode("warehouse_name", deterministic=True).alias("warehouse_name"),
            F.mode("warehouse_size", deterministic=True).alias("warehouse_size"),
            F.count_if(is_early).alias("runs_early"),
            F.count_if(~is_early).alias("runs_late"),
            _avg_execution_seconds(is_early).alias("avg_early_s"),
            _avg_execution_seconds(~is_early).alias("avg_late_s"),
            (approximate_p95("execution_time") / 1000).alias("p95_exec_s"),
            (F.sum("queued_overload_time") / 1000).alias("queued_s"),
            sum_gib("bytes_scanned").alias("gb_scanned"),
            sum_gib("bytes_spilled_local").alias("gb_spill_local"),
            sum_gib("bytes_spilled_remote").alias("gb_spill_remote"),
            F.sum("partitions_total").alias("partitions_total"),
            safe_divide(F.sum("partitions_scanned"), F.sum("partitions_total")).alias(
                "scan_ratio"
            ),
            sum_estimated_credits(F.col("rate")).alias("est_credits"),
        )
    )


def top_fingerprints_by_cost(fingerprints: DataFrame, limit: int = 200) -> DataFrame:
    """Return the top fingerprints by estimated credits."""
    return fingerprints.orderBy(F.desc("est_credits"), "query_hash").limit(limit)


def compute_fingerprint_trend(
    history: DataFrame, config: CostAnalysisConfig, granularity: str
) -> DataFrame:
    """Aggregate duration, scan, spill and pruning per fingerprint and time bucket, including failed and cached runs."""
    partitions_scanned = F.sum("partitions_scanned")
    partitions_total = F.sum("partitions_total")
    return (
        _filter_query_history(history, config)
        .filter(present("query_hash"))
        .groupBy("query_hash", bucket_start("start_time", granularity).alias("run_day"))
        .agg(
            F.count("*").alias("runs"),
            (F.avg("execution_time") / 1000).alias("avg_exec_s"),
            (approximate_p95("execution_time") / 1000).alias("p95_exec_s"),
            sum_gib("bytes_scanned").alias("gb_scanned"),
            sum_gib(F.col("bytes_spilled_local") + F.col("bytes_spilled_remote")).alias(
                "gb_spilled"
            ),
            F.when(
                partitions_total > 0,
                (1 - safe_divide(partitions_scanned, partitions_total)) * 100,
            ).alias("pct_pruned"),
        )
    )


def top_databases_by_cost(
    history: DataFrame, config: CostAnalysisConfig, limit: int = 100
) -> DataFrame:
    """Return the top databases by estimated credits, with growth from the first to the second half of the range."""
    rate, is_early = F.col("rate"), F.col("is_early")
    return (
        _get_billable_queries(history, config)
        .fillna({"database_name": "(no database context)"})
        .groupBy("database_name")
        .agg(
            F.count("*").alias("runs"),
            (F.sum("execution_time") / 1000).alias("total_exec_s"),
            sum_estimated_credits(rate).alias("est_credits"),
            sum_estimated_credits(rate, is_early).alias("credits_early"),
            sum_estimated_credits(rate, ~is_early).alias("credits_late"),
        )
        .withColumn("delta_pct", growth_percent("credits_late", "credits_early"))
        .orderBy(F.desc("est_credits"), "database_name")
        .limit(limit)
    )


def query_fingerprints(
    spark: SparkSession,
    data_dir: str,
    config: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
    limit: int = 200,
) -> DataFrame:
    """Return the costliest fingerprints, with first- and second-half timings, approximate p95, spill and pruning."""
    return top_fingerprints_by_cost(
        compute_fingerprint_metrics(
            read_table(spark, data_dir, "query_history"), config
        ),
        limit,
    )


def fingerprint_trend(
    spark: SparkSession,
    data_dir: str,
    config: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
    granularity: str | None = None,
) -> DataFrame:
    """Return each query fingerprint's trend by day, week or month, defaulting to ``config.granularity``."""
    history = read_table(spark, data_dir, "query_history")
    return compute_fingerprint_trend(history, config, granularity or config.granularity)


def compute_by_database(
    spark: SparkSession,
    data_dir: str,
    config: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
    limit: int = 100,
) -> DataFrame:
    """Return estimated credits and credit growth for the costliest databases."""
    return top_databases_by_cost(
        read_table(spark, data_dir, "query_history"), config, limit
    )
