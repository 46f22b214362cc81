"""Valuation of fund and margin accounts at the latest closing prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.picking import get_latest_versions
from tallyhouse.plans.markets.prices import get_latest_closes
from tallyhouse.plans.portfolio.trades import current_trades, join_on_ticker
from tallyhouse.sources.raw import read_table

UNIT_ISSUE_PRICE = 100


def compute_account_balances(
    raw_trades: DataFrame, prices: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute position counts, exposure and equity for every current account, including those without trades.

    ``equity`` is the opening balance, plus trading cash net of commission, plus the signed market value of the
    positions. Positions without a price are valued at zero.
    """
    positions = (
        current_trades(raw_trades)
        .groupBy("account_id", "ticker")
        .agg(
            F.sum("shares").alias("shares"),
            F.sum(F.col("cash") - F.col("commission")).alias("cash"),
        )
    )
    shares = F.col("shares")
    market_value = shares * F.col("last_close")
    account_totals = (
        join_on_ticker(positions, get_latest_closes(prices), raw_trades)
        .groupBy("account_id")
        .agg(
            F.count_if(shares > 0).alias("long_positions"),
            F.count_if(shares < 0).alias("short_positions"),
            F.count_if(shares == 0).alias("flat_positions"),
            F.sum(F.abs(market_value)).alias("gross_exposure"),
            F.sum(market_value).alias("net_exposure"),
            F.sum("cash").alias("cash"),
        )
    )
    cash = (zero_if_null("opening_balance") + zero_if_null("cash")).cast("double")
    zero_fill_columns = (
        "long_positions",
        "short_positions",
        "flat_positions",
        "gross_exposure",
    )
    return (
        get_latest_versions(accounts, "account_id")
        .join(account_totals, "account_id", "left")
        .select(
            "account_id",
            "account_type",
            "opening_balance",
            *[zero_if_null(name).alias(name) for name in zero_fill_columns],
            (cash + zero_if_null("net_exposure")).alias("equity"),
        )
    )


def compute_fund_nav_and_fees(
    balances: DataFrame, management_rate: float = 0.02, performance_rate: float = 0.2
) -> DataFrame:
    """Compute NAV per unit and annual management and performance fees for funds with a positive opening balance."""
    fund_value = F.col("equity")
    opening_balance = F.col("opening_balance").cast("double")
    units = opening_balance / UNIT_ISSUE_PRICE
    return balances.filter(
        (F.col("account_type") == "fund") & (F.col("opening_balance") > 0)
    ).select(
        "account_id",
        units.alias("units"),
        fund_value.alias("fund_value"),
        (fund_value / units).alias("nav_per_unit"),
        F.greatest(fund_value * management_rate, F.lit(0.0)).alias("management_fee"),
        F.greatest((fund_value - opening_balance) * performance_rate, F.lit(0.0)).alias(
            "performance_fee"
        ),
    )


def compute_margin_calls(
    balances: DataFrame, maintenance_rate: float = 0.25
) -> DataFrame:
    """Compute each margin account's leverage and flag those with equity below the maintenance margin."""
    equity = F.col("equity")
    exposure = F.col("gross_exposure")
    margin_accounts = balances.filter(F.col("account_type") == "margin").drop(
        "account_type", "opening_balance"
    )
    return margin_accounts.withColumns(
        {
            "leverage": F.when(equity > 0, exposure / equity),
            "margin_call": equity < exposure * maintenance_rate,
        }
    )


def _read_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("raw_trades", "raw_prices", "raw_accounts")
    return compute_account_balances(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def fund_nav_and_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net asset value per unit, 2% management fee and 20% performance fee for every fund account."""
    return compute_fund_nav_and_fees(_read_balances(spark, data_dir))


def margin_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position counts, gross exposure, leverage and a margin call flag for every margin account."""
    return compute_margin_calls(_read_balances(spark, data_dir))
