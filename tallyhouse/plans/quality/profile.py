"""Column profiling for completeness, uniqueness and range, in two table scans regardless of column count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.columns import present, record
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.numbers import is_finite, zero_if_null, percent
from tallyhouse.operators.reshape import union_all, with_placeholder_rows
from tallyhouse.sources.raw import read_table

LANDING_TABLES = ("raw_trades", "raw_prices", "raw_users", "raw_accounts", "raw_orders")


def _normalise_value(field: StructField) -> Column:
    value = F.col("row")[field.name]
    # Adding zero turns -0.0 into 0.0.
    return (
        F.when(is_finite(value), value + 0)
        if isinstance(field.dataType, FloatType | DoubleType)
        else value
    )


def _equality_key(field: StructField) -> Column:
    """Return a binary key for exact equality. Zoned timestamps use epoch micros, as their strings repeat at DST end."""
    value = (
        F.unix_micros(_normalise_value(field))
        if isinstance(field.dataType, TimestampType)
        else _normalise_value(field)
    )
    return value.cast("string").cast("binary")


def _daily_column_stats(field: StructField) -> Column:
    value = _normalise_value(field)
    numeric_value = F.lit(None)
    time_value = F.lit(None)
    match field.dataType:
        case NumericType():
            numeric_value = value
        case StringType():
            numeric_value = F.length(value)
        case DateType() | TimestampType() | TimestampNTZType():
            time_value = value
    return record(
        column_name=F.lit(field.name),
        rows=F.count("*"),
        nulls=F.count("*") - F.count(value),
        min_number=F.min(numeric_value).cast("double"),
        max_number=F.max(numeric_value).cast("double"),
        min_time=F.min(time_value).cast("timestamp_ntz"),
        max_time=F.max(time_value).cast("timestamp_ntz"),
    )


def profile_columns(df: DataFrame, loaded_at_col: str | None = None) -> DataFrame:
    """Return one row of statistics per column of a flat DataFrame, even if it is empty. All counts are exact.

    NaN and infinities count as null. String columns report their min and max length. ``worst_day`` is the earliest
    ``loaded_at_col`` date with the highest null rate; rows without a load date are grouped under a null date.
    """
    load_date = day_of(loaded_at_col) if loaded_at_col else F.lit(None).cast("date")
    struct_df = df.select(F.struct("*").alias("row"), load_date.alias("day"))
    daily_df = struct_df.groupBy("day").agg(
        F.array(*map(_daily_column_stats, df.schema)).alias("columns")
    )
    column_values = F.array(
        *[
            record(column_name=F.lit(field.name), value=_equality_key(field))
            for field in df.schema
        ]
    )
    frequencies_df = (
        struct_df.select(F.inline(column_values))
        .filter(present("value"))
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(F.count("*").alias("distinct_count"), F.max("count").alias("top_count"))
    )
    stats_df = daily_df.select("day", F.inline("columns")).unionByName(
        frequencies_df, allowMissingColumns=True
    )
    null_peak = F.min(
        F.when(
            F.col("nulls") > 0,
            record(negated=-percent("nulls", "rows"), day=F.col("day")),
        )
    )
    return (
        with_placeholder_rows(stats_df, column_name=df.columns)
        .groupBy("column_name")
        .agg(
            zero_if_null(F.sum("rows")).alias("row_count"),
            zero_if_null(F.sum("nulls")).alias("null_count"),
            *[
                zero_if_null(F.max(name)).alias(name)
                for name in ("distinct_count", "top_count")
            ],
            F.min("min_number").alias("min_number"),
            F.max("max_number").alias("max_number"),
            F.min("min_time").alias("min_time"),
            F.max("max_time").alias("max_time"),
            null_peak.day.alias("worst_day"),
            (-null_peak.negated).alias("worst_null_pct"),
        )
    )


def landing_column_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = LANDING_TABLES
) -> DataFrame:
    """Profile every column of the landing tables, including the load date with the highest null rate."""
    return union_all(
        profile_columns(read_table(spark, data_dir, name), "_ingested_at").select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
