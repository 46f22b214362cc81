"""Trading activity: most-traded securities and trading streaks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_weekday, weekday_number
from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import get_latest_versions, top_n_with_ties
from tallyhouse.plans.portfolio.trades import current_trades
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize

KEY_SEGMENTS = ("premium", "institution")


def most_traded_by_country(
    raw_trades: DataFrame,
    accounts: DataFrame,
    users: DataFrame,
    segments: Sequence[str] = KEY_SEGMENTS,
    count: int = 5,
) -> DataFrame:
    """Return the top tickers by trade count in each country for the given customer segments, including ties.

    The two dimensions are filtered and joined first, so the trades are joined to only one small lookup table.
    """
    customers = get_latest_versions(users, "user_id").filter(
        F.col("segment").isin(*segments)
    )
    account_owners = get_latest_versions(accounts, "account_id").select(
        "account_id", "user_id"
    )
    account_countries = lookup_join(
        account_owners,
        customers.select("user_id", "country"),
        ["user_id"],
        profile=accounts,
    )
    trades = current_trades(raw_trades).select("account_id", "ticker", "notional")
    totals = (
        lookup_join(
            trades,
            account_countries.drop("user_id"),
            ["account_id"],
            profile=raw_trades,
        )
        .groupBy("country", "ticker")
        .agg(
            F.count("*").alias("trades"), sum_money("notional").alias("traded_notional")
        )
    )
    top_tickers = top_n_with_ties(materialize(totals), ["country"], "trades", count)
    return top_tickers.withColumnsRenamed(
        {"rank": "trade_rank", "dense_rank": "dense_trade_rank"}
    )


def find_weekday_streaks(raw_trades: DataFrame) -> DataFrame:
    """Find each account's streaks of consecutive weekdays with trades, and the gap in weekdays before each streak."""
    daily_counts = (
        current_trades(raw_trades)
        .filter(is_weekday("trade_date"))
        .groupBy("account_id", "trade_date")
        .agg(F.count("*").alias("trades"))
    )
    # Gaps and islands: weekday number minus row number is constant within a streak, so it serves as the group key.
    active_day_number = F.row_number().over(
        Window.partitionBy("account_id").orderBy("trade_date")
    )
    streaks = (
        daily_counts.withColumn(
            "idle_days", weekday_number("trade_date") - active_day_number
        )
        .groupBy("account_id", "idle_days")
        .agg(
            F.min("trade_date").alias("first_day"),
            F.max("trade_date").alias("last_day"),
            F.count("*").cast("int").alias("active_days"),
            F.sum("trades").alias("trades"),
        )
    )
    previous_idle_days = F.lag("idle_days").over(
        Window.partitionBy("account_id").orderBy("idle_days")
    )
    return streaks.withColumn(
        "gap_before", F.col("idle_days") - previous_idle_days
    ).drop("idle_days")


def top_securities_per_country(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank the securities that premium and institutional customers trade most in each country."""
    table_names = ("raw_trades", "raw_accounts", "raw_users")
    return most_traded_by_country(
        *[read_table(spark, data_dir, name) for name in table_names], count=count
    )


def trading_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's streaks of consecutive trading days and the gaps between them."""
    return find_weekday_streaks(read_table(spark, data_dir, "raw_trades"))
