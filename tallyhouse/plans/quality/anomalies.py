"""Anomaly detection for daily time series."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.billing import is_warehouse_metering
from tallyhouse.functions.columns import holds, present
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.numbers import sum_credits
from tallyhouse.sources.raw import read_table

# Thresholds for the z-score, interquartile range (IQR) and percent change checks.
MAX_Z_SCORE = 3
IQR_MULTIPLIER = 1.5
MAX_CHANGE_PCT = 50


def flag_anomalies(
    daily_df: DataFrame, group_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Add four anomaly flags to a DataFrame with one decimal ``value_col`` per group and date.

    ``by_stddev`` and ``by_iqr`` compare each value with the group's whole series, ``by_change`` with the previous
    calendar day, and ``by_weekday`` with the median for the same weekday. A flag is false if it has no baseline.
    """
    # Scale to whole units so that the value, its quartiles and the thresholds are exact as doubles.
    scaled_value = (
        F.col(value_col)
        * F.lit(Decimal(10) ** daily_df.schema[value_col].dataType.scale)
    ).cast("double")
    units = F.col("_units")
    group_window = Window.partitionBy(group_col)
    q1 = F.col("_quartiles")[0]
    q3 = F.col("_quartiles")[1]
    iqr_margin = (q3 - q1) * IQR_MULTIPLIER

    def exceeds_change_threshold(baseline: Column) -> Column:
        return (baseline > 0) & (
            F.abs(units - baseline) * 100 > baseline * MAX_CHANGE_PCT
        )

    statistics = {
        "_mean": F.avg(units).over(group_window),
        "_deviation": F.stddev_samp(units).over(group_window),
        "_quartiles": F.percentile(units, [0.25, 0.75]).over(group_window),
        "_yesterday": F.max(units).over(
            group_window.orderBy(F.unix_date(date_col)).rangeBetween(-1, -1)
        ),
        "_weekday_median": F.percentile(units, 0.5).over(
            Window.partitionBy(group_col, F.weekday(date_col))
        ),
    }
    stddev = F.col("_deviation")
    flags = {
        "by_stddev": (stddev > 0)
        & (F.abs(units - F.col("_mean")) > stddev * MAX_Z_SCORE),
        "by_iqr": (units < q1 - iqr_margin) | (units > q3 + iqr_margin),
        "by_change": exceeds_change_threshold(F.col("_yesterday")),
        "by_weekday": exceeds_change_threshold(F.col("_weekday_median")),
    }
    stats_df = (
        daily_df.withColumn("_units", scaled_value)
        .repartition(group_col)
        .withColumns(statistics)
    )
    return stats_df.select(
        *daily_df.columns, *[holds(flag).alias(name) for name, flag in flags.items()]
    )


def credit_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in each warehouse's daily credit usage."""
    daily_df = (
        read_table(spark, data_dir, "metering_history")
        .filter(is_warehouse_metering() & present("entity_name"))
        .groupBy(
            F.col("entity_name").alias("warehouse_name"),
            day_of("start_time").alias("usage_date"),
        )
        .agg(sum_credits("credits_used").alias("credits"))
    )
    return flag_anomalies(daily_df, "warehouse_name", "usage_date", "credits")
