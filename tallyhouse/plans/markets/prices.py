"""Cleaned price series, the input to all market and portfolio metrics.

Each series is deduplicated to one row per date, so a ticker's window partition or array of closes is bounded by the
number of dates, however many duplicates the feed contains.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.picking import get_latest_versions
from tallyhouse.sources.raw import read_table


def filter_valid_quotes(prices_df: DataFrame) -> DataFrame:
    """Keep rows with a ticker, a date and a positive finite close, and uppercase the ticker. Does not deduplicate."""
    is_valid = (
        present("ticker", "price_date")
        & (F.col("close_price") > 0)
        & is_finite("close_price")
    )
    return prices_df.filter(is_valid).withColumn("ticker", F.upper("ticker"))


def get_daily_closes(prices_df: DataFrame) -> DataFrame:
    """Return the ``close_price`` and ``volume`` of the latest valid record for each ticker and date."""
    latest_df = get_latest_versions(
        filter_valid_quotes(prices_df), "ticker", "price_date"
    )
    return latest_df.select("ticker", "price_date", "close_price", "volume")


def get_latest_closes(prices_df: DataFrame) -> DataFrame:
    """Return each ticker's ``last_close`` without building its full daily series."""
    latest_close = F.max_by("close_price", F.struct("price_date", "_seq"))
    return (
        filter_valid_quotes(prices_df)
        .groupBy("ticker")
        .agg(latest_close.alias("last_close"))
    )


def read_prices(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Read the raw price table, up to and including the ``as_of`` date if one is given."""
    prices_df = read_table(spark, data_dir, "raw_prices")
    return prices_df.filter(F.col("price_date") <= as_of.date()) if as_of else prices_df


def read_closes(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Read the raw price table and return validated, deduplicated daily closes."""
    return get_daily_closes(read_prices(spark, data_dir, as_of))


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("price_date")


def with_returns(closes_df: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the previous close, regardless of date gaps. Null on each ticker's first row."""
    previous_close = F.lag("close_price").over(ticker_window())
    return closes_df.withColumn(
        "daily_return", F.col("close_price") / previous_close - 1
    )


def collect_in_date_order(*columns: str) -> Column:
    """Aggregate a ticker's rows into an array of structs, sorted by ascending date."""
    return F.sort_array(F.collect_list(F.struct("price_date", *columns)))


def corporate_actions(action_type: str) -> Column:
    """Return a listing's distinct corporate actions of the given type that have an ex-date and a positive amount."""
    return F.filter(
        F.array_distinct("corporate_actions"),
        lambda action: (action.action_type == action_type)
        & (action.amount > 0)
        & action.ex_date.isNotNull(),
    )
