"""Deduplicated, cleaned trades used as the input to all portfolio metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import holds, present
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.trading import signed_cashflow, signed_quantity
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import get_latest_versions


def current_trades(raw_trades: DataFrame) -> DataFrame:
    """Return the latest version of each trade, dropping it if its account, ticker, date or quantity is null.

    Adds ``shares``, positive for a buy, and ``cash``, the notional received (negative if paid). A null notional
    gives zero cash, and a null commission becomes 0. Accounts and tickers are not checked against reference data.
    """
    latest = get_latest_versions(raw_trades, "trade_id")
    return latest.filter(
        present("account_id", "ticker", "trade_date", "quantity")
    ).withColumns(
        {
            "ticker": F.upper("ticker"),
            "commission": zero_if_null("commission"),
            "shares": signed_quantity(),
            "cash": zero_if_null(signed_cashflow()),
        }
    )


def join_on_ticker(
    df: DataFrame, lookup_df: DataFrame, raw_trades: DataFrame, how: str = "left"
) -> DataFrame:
    """Join trade-derived rows to a lookup table on ticker, splitting the hot keys detected in ``raw_trades``."""
    traded_tickers = raw_trades.select(F.upper("ticker").alias("ticker"))
    return lookup_join(df, lookup_df, ["ticker"], how, profile=traded_tickers)


def aggregate_daily_flows(trades: DataFrame, security_col: str) -> DataFrame:
    """Return one row per account and security, with a ``flows`` array of net ``shares`` per ``trade_date``.

    Trades are pre-aggregated by day, so the array size is bounded by the number of dates regardless of trade count.
    """
    daily = trades.groupBy("account_id", security_col, "trade_date").agg(
        F.sum("shares").alias("shares")
    )
    return daily.groupBy("account_id", security_col).agg(
        F.collect_list(F.struct("trade_date", "shares")).alias("flows")
    )


def net_flow(since: Column | None = None, before: Column | None = None) -> Column:
    """Sum a position's ``flows`` over ``[since, before)``. An omitted or null bound leaves that side unbounded."""

    def add_flow(total: Column, flow: Column) -> Column:
        is_out_of_range = holds(flow.trade_date < since) | holds(
            flow.trade_date >= before
        )
        return F.when(is_out_of_range, total).otherwise(total + flow.shares)

    return F.aggregate("flows", F.lit(0).cast("bigint"), add_flow)
