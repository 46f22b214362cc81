"""Changepoint detection for daily time series that rise above their trailing baseline."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.functions.numbers import percent, safe_divide

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 14

_MILLION = 1_000_000


def _to_millionths(amount: Column) -> Column:
    return (amount * _MILLION).cast("double")


def find_first_breaches(
    daily: DataFrame,
    group_col: str,
    entity_col: str,
    value_col: str,
    since: date,
    min_baseline: Decimal | Column,
    max_zscore: float = 2.0,
    max_jump_pct: int = 50,
) -> DataFrame:
    """Return the first ``change_date`` on or after ``since`` when each series breached its trailing baseline.

    ``daily`` must have at most one row per group, entity and ``day``. It is read three times, so it should be
    materialized. Each series covers its group's full date range, with missing days filled with 0. The baseline is
    the trailing median, which is robust to a single earlier spike. A day is a breach if the baseline is at least
    ``min_baseline`` and the value exceeds it by more than ``max_zscore`` standard deviations or by more than
    ``max_jump_pct`` percent.
    """
    keys = [group_col, entity_col]
    lookback_start = since - timedelta(days=BASELINE_DAYS)
    date_ranges = daily.groupBy(group_col).agg(
        F.greatest(F.min("day"), F.lit(lookback_start)).alias("first_day"),
        F.max("day").alias("last_day"),
    )
    date_spine = (
        daily.select(*keys)
        .distinct()
        .join(date_ranges.filter(F.col("last_day") >= since), group_col)
        .select(
            *keys,
            F.explode(F.sequence("first_day", "last_day")).alias("day"),
            F.lit(0.0),
        )
    )
    # Scaled to whole millionths, values and medians are exact as doubles, so rounding cannot cause a false breach.
    series = (
        daily.filter(F.col("day") >= lookback_start)
        .select(*keys, "day", _to_millionths(F.col(value_col)).alias("observed"))
        .union(date_spine)
        .repartition(*keys)
        .groupBy(*keys, "day")
        .agg(F.sum("observed").alias("observed"))
    )
    baseline_window = (
        Window.partitionBy(*keys).orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    )
    n_prior_days = F.size("past")
    middle_values = [
        F.get("past", F.floor(n / 2).cast("int"))
        for n in (n_prior_days - 1, n_prior_days)
    ]
    with_baseline = series.withColumns(
        {
            "past": F.sort_array(F.collect_list("observed").over(baseline_window)),
            "deviation": F.stddev_samp("observed").over(baseline_window),
        }
    ).withColumn("baseline", (middle_values[0] + middle_values[1]) / 2)

    baseline = F.col("baseline")
    excess = F.col("observed") - F.col("baseline")
    zscore = safe_divide(excess, "deviation")
    has_baseline = (n_prior_days >= MIN_BASELINE_DAYS) & (
        baseline >= _to_millionths(F.lit(min_baseline))
    )
    exceeds_threshold = (zscore > max_zscore) | (excess * 100 > baseline * max_jump_pct)
    is_breach = (F.col("day") >= since) & has_baseline & exceeds_threshold
    breach_details = record(
        change_date="day",
        baseline=baseline / _MILLION,
        observed=F.col("observed") / _MILLION,
        pct_jump=percent(excess, baseline),
        zscore=zscore,
    )
    first_breaches = with_baseline.groupBy(*keys).agg(
        F.min(F.when(is_breach, breach_details)).alias("breach")
    )
    return first_breaches.filter(F.col("breach").isNotNull()).select(*keys, "breach.*")
