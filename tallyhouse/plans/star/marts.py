"""The position mart and analytical reports for the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present
from tallyhouse.functions.numbers import MONEY, as_price, is_finite, percent, sum_money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.star.dimensions import (
    get_resolved_accounts,
    get_distinct_tickers,
    with_listing,
)
from tallyhouse.plans.star.facts import build_signed_trades
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.sources.stored import StoredTable


def open_positions(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate signed trades into net positions by ``keys``, excluding closed positions."""
    return (
        trades.groupBy(*keys)
        .agg(
            F.sum("signed_quantity").alias("net_quantity"),
            sum_money("signed_cashflow").alias("net_cashflow"),
            sum_money("commission").alias("total_commission"),
            F.count("*").alias("trade_count"),
        )
        .filter(F.col("net_quantity") != 0)
    )


def with_valuation(positions: DataFrame) -> DataFrame:
    """Add ``market_value`` at ``last_price``, and ``unrealized_pnl``.

    ``unrealized_pnl`` is net cash flow plus market value, so it includes realized P&L from partial sales
    and excludes commission.
    """
    market_value = (F.col("net_quantity") * F.col("last_price")).cast(MONEY)
    return positions.withColumns(
        {
            "market_value": market_value,
            "unrealized_pnl": (F.col("net_cashflow") + market_value).cast(MONEY),
        }
    )


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return each upper-cased ticker in the price feed with its latest finite close, or null if it has none."""
    ordering_key = F.when(
        is_finite("close_price") & present("price_date"), F.struct("price_date", "_seq")
    )
    by_ticker = prices.filter(present("ticker")).groupBy(
        F.upper("ticker").alias("ticker")
    )
    return by_ticker.agg(
        as_price(F.max_by("close_price", ordering_key)).alias("last_price")
    )


def build_portfolio_pnl(
    trades: DataFrame, prices: DataFrame, users: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build the position mart directly from the raw tables, using business keys.

    Trades are aggregated into positions before the dimension joins to reduce the number of rows joined.
    """
    key_profile = trades.select(F.upper("ticker").alias("ticker"), "account_id")
    positions = open_positions(
        build_signed_trades(trades).filter(present("trade_date")),
        ["account_id", "ticker"],
    )
    positions_with_owner = lookup_join(
        positions,
        get_resolved_accounts(accounts, users),
        ["account_id"],
        profile=key_profile,
    )
    priced_positions = lookup_join(
        positions_with_owner, get_latest_prices(prices), ["ticker"], profile=key_profile
    )
    return with_valuation(
        priced_positions.select(
            "account_id", "ticker", "user_id", *positions.columns[2:], "last_price"
        )
    )


def _read_brokerage_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("raw_trades", "raw_prices", "raw_users", "raw_accounts")
    return [read_table(spark, data_dir, name) for name in table_names]


def portfolio_pnl_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of open positions with their market value and P&L at the latest close."""
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/mart_portfolio_pnl"
    )
    return table.overwrite(
        build_portfolio_pnl(*_read_brokerage_tables(spark, data_dir))
    )


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the market value and P&L of all customers' open positions by sector."""
    by_ticker = (
        build_portfolio_pnl(*_read_brokerage_tables(spark, data_dir))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("positions"),
            sum_money("market_value").alias("market_value"),
            sum_money("unrealized_pnl").alias("pnl"),
        )
    )
    by_sector = with_listing(
        by_ticker, read_table(spark, data_dir, "security_ref")
    ).groupBy("sector")
    return by_sector.agg(
        *[F.sum(name).alias(name) for name in ("positions", "market_value", "pnl")]
    )


def monthly_notional_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traded notional per customer segment and calendar month, with the month-over-month percent change."""
    trades, prices, users, accounts = _read_brokerage_tables(spark, data_dir)
    dated_trades = (
        build_signed_trades(trades)
        .filter(present("trade_date"))
        .select(
            "account_id",
            "ticker",
            F.trunc("trade_date", "month").alias("month_start"),
            "notional",
        )
    )
    key_profile = trades.select(F.upper("ticker").alias("ticker"))
    by_account = (
        lookup_join(
            dated_trades,
            get_distinct_tickers(prices),
            ["ticker"],
            "semi",
            profile=key_profile,
        )
        .groupBy("account_id", "month_start")
        .agg(F.count("*").alias("trades"), F.sum("notional").alias("notional"))
    )
    by_segment = (
        by_account.join(get_resolved_accounts(accounts, users, "segment"), "account_id")
        .groupBy(
            "segment",
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
        )
        .agg(
            F.sum("trades").alias("trades"),
            sum_money("notional").alias("traded_notional"),
        )
    )
    prev_month_window = (
        Window.partitionBy("segment")
        .orderBy(F.col("year") * 12 + F.col("month"))
        .rangeBetween(-1, -1)
    )
    prev_notional = F.max("traded_notional").over(prev_month_window)
    return by_segment.withColumn(
        "change_pct", percent(F.col("traded_notional") - prev_notional, prev_notional)
    )
