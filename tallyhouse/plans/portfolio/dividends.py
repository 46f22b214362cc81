"""Dividend entitlements per account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import PRICE, VALUATION, percent
from tallyhouse.operators.joins import as_of_join
from tallyhouse.plans.markets.prices import corporate_actions, get_daily_closes
from tallyhouse.plans.portfolio.trades import current_trades, join_on_ticker
from tallyhouse.sources.raw import read_table


def build_dividend_schedule(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the dividend ``per_share`` and its yield on the prior close, per ticker and past or future ex-date."""
    dividends = (
        listings.select("ticker", F.inline(corporate_actions("DIVIDEND")))
        .groupBy("ticker", "ex_date")
        .agg(F.sum("amount").cast(PRICE).alias("per_share"))
    )
    closes = get_daily_closes(prices).drop("volume")
    priced = as_of_join(
        dividends, closes, ["ticker"], "ex_date", "price_date", strict=True
    )
    return priced.select(
        "ticker",
        "ex_date",
        "per_share",
        percent("per_share", "close_price").alias("yield_pct"),
    )


def compute_entitlements(raw_trades: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute dividend payouts for accounts that are long before the ex-date. Trades on the ex-date are excluded."""
    trades = current_trades(raw_trades).select(
        "account_id", "ticker", "trade_date", "shares"
    )
    return (
        join_on_ticker(trades, schedule, raw_trades, "inner")
        .filter(F.col("trade_date") < F.col("ex_date"))
        .groupBy("account_id", "ticker", "ex_date", "per_share", "yield_pct")
        .agg(F.sum("shares").alias("shares"))
        .filter(F.col("shares") > 0)
        .select(
            "account_id",
            "ticker",
            "ex_date",
            "shares",
            "per_share",
            (F.col("shares") * F.col("per_share")).cast(VALUATION).alias("payout"),
            "yield_pct",
        )
    )


def dividend_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's dividend entitlements from its holdings just before each ex-date."""
    listings = read_table(spark, data_dir, "security_ref")
    prices = read_table(spark, data_dir, "raw_prices")
    return compute_entitlements(
        read_table(spark, data_dir, "raw_trades"),
        build_dividend_schedule(listings, prices),
    )
