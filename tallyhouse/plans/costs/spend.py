"""Credit spend trends, period comparisons and changepoints at account, service and warehouse level."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.billing import is_warehouse_metering
from tallyhouse.functions.columns import optional_isin, present, record
from tallyhouse.functions.dates import GRANULARITIES, bucket_start, day_of
from tallyhouse.functions.numbers import CREDITS, growth_percent, sum_credits, sum_if
from tallyhouse.operators.changepoints import find_first_breaches
from tallyhouse.operators.ordered import with_window_measures, position
from tallyhouse.plans.costs.investigation import (
    DEFAULT_ANALYSIS_CONFIG,
    CostAnalysisConfig,
)
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize

# Minimum baseline for changepoint detection; increases from a lower baseline are not worth reporting.
MIN_DAILY_CREDITS = Decimal("0.25")


def aggregate_daily_usage(
    metering: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    """Aggregate metering by service, entity and day over the date range and its lookback period.

    This is the only input data the spend analyses need.
    """
    volume_cols = ("bytes_processed", "rows_processed", "files_processed")
    return (
        metering.filter(investigation.covers_with_history("start_time"))
        .groupBy("service_type", "entity_name", day_of("start_time").alias("day"))
        .agg(
            F.sum("credits_used").alias("credits"),
            *[F.sum(col_name).alias(col_name) for col_name in volume_cols]
        )
    )


def credits_by_scope(usage: DataFrame, investigation: CostAnalysisConfig) -> DataFrame:
    """Aggregate daily credits per ``subject`` in three scopes: TOTAL (account), SERVICE and WAREHOUSE."""
    is_selected_service = optional_isin("service_type", investigation.services)
    is_selected_warehouse = is_warehouse_metering() & investigation.includes_warehouse(
        "entity_name"
    )
    scope_keys = F.array(
        record(
            scope=F.lit("TOTAL"), subject=F.when(is_selected_service, "TOTAL ACCOUNT")
        ),
        record(
            scope=F.lit("SERVICE"),
            subject=F.when(is_selected_service, F.col("service_type")),
        ),
        record(
            scope=F.lit("WAREHOUSE"),
            subject=F.when(is_selected_warehouse, F.col("entity_name")),
        ),
    )
    exploded_usage = usage.select(F.inline(scope_keys), "day", "credits").filter(
        present("subject")
    )
    return exploded_usage.groupBy("scope", "subject", "day").agg(
        sum_credits("credits").alias("credits")
    )


def compare_periods(
    daily_credits: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    """Compare each subject's credits in the current and prior periods.

    Subjects below the noise floor in both periods are dropped, except for the account total.
    """
    is_current = F.col("day") >= investigation.start
    current = F.col("credits_current")
    prior = F.col("credits_prior")
    return (
        daily_credits.filter(F.col("day") >= investigation.prior_start)
        .groupBy("scope", "subject")
        .agg(
            sum_if(is_current, "credits").cast(CREDITS).alias("credits_current"),
            sum_if(~is_current, "credits").cast(CREDITS).alias("credits_prior"),
        )
        .filter(
            (F.col("scope") == "TOTAL")
            | (F.greatest(current, prior) >= investigation.noise_floor)
        )
        .withColumns(
            {
                "credits_delta": current - prior,
                "pct_change": growth_percent(current, prior),
            }
        )
    )


def rank_changes(comparison: DataFrame) -> DataFrame:
    """Rank services and warehouses separately by ``credits_delta``, descending."""
    breakdown = comparison.filter(F.col("scope") != "TOTAL")
    ranked = with_window_measures(
        breakdown,
        ["scope"],
        [F.desc("credits_delta"), "subject"],
        delta_rank=position(),
    )
    return ranked.withColumn("delta_rank", F.col("delta_rank").cast("int"))


def buckets(granularities: Sequence[str]) -> Column:
    """Explode ``day`` into one (``granularity``, ``bucket_start``) row per requested granularity."""
    bucket_structs = [
        record(
            granularity=F.lit(granularity.upper()),
            bucket_start=bucket_start("day", granularity),
        )
        for granularity in granularities
    ]
    return F.inline(F.array(*bucket_structs))


def trend(
    daily_credits: DataFrame,
    investigation: CostAnalysisConfig,
    granularities: Sequence[str],
) -> DataFrame:
    """Sum credits per time bucket. A week or month may start before the date range, but only in-range days count."""
    return (
        daily_credits.filter(F.col("day") >= investigation.start)
        .select(buckets(granularities), "scope", "subject", "credits")
        .groupBy("granularity", "bucket_start", "scope", "subject")
        .agg(sum_credits("credits").alias("credits"))
    )


def changepoints(
    daily_credits: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    """Find the first day in the date range on which each subject's spend spiked above its baseline."""
    return find_first_breaches(
        daily_credits,
        "scope",
        "subject",
        "credits",
        investigation.start,
        MIN_DAILY_CREDITS,
    )


def _read_credits_by_scope(
    spark: SparkSession, data_dir: str, investigation: CostAnalysisConfig
) -> DataFrame:
    usage = aggregate_daily_usage(
        read_table(spark, data_dir, "metering_history"), investigation
    )
    return credits_by_scope(usage, investigation)


def credit_period_comparison(
    spark: SparkSession,
    data_dir: str,
    investigation: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
) -> DataFrame:
    """Rank services and warehouses by period-over-period change in credits."""
    return rank_changes(
        compare_periods(
            _read_credits_by_scope(spark, data_dir, investigation), investigation
        )
    )


def credit_trend(
    spark: SparkSession,
    data_dir: str,
    investigation: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
) -> DataFrame:
    """Return daily, weekly and monthly credits for the account, each service and each warehouse."""
    return trend(
        _read_credits_by_scope(spark, data_dir, investigation),
        investigation,
        GRANULARITIES,
    )


def cost_changepoints(
    spark: SparkSession,
    data_dir: str,
    investigation: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
) -> DataFrame:
    """Find the first day on which total, service or warehouse spend spiked above its trailing baseline."""
    return changepoints(
        materialize(_read_credits_by_scope(spark, data_dir, investigation)),
        investigation,
    )
