"""Convert trades to USD. Exchange rates are stored as regular price series, with tickers like EURUSD."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.trading import pips, register_sql_functions
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.markets.prices import get_daily_closes
from tallyhouse.plans.portfolio.trades import current_trades, join_on_ticker
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize

BASE_CURRENCY = "USD"


def forward_fill_daily_rates(prices: DataFrame, currencies: DataFrame) -> DataFrame:
    """Forward-fill ``rate`` and ``rate_date`` for every ``day`` from a currency's first quote to its last."""
    pairs = currencies.select(
        "currency", F.concat("currency", F.lit(BASE_CURRENCY)).alias("ticker")
    ).distinct()
    quotes = get_daily_closes(
        prices.filter(F.upper("ticker").endswith(BASE_CURRENCY))
    ).join(pairs, "ticker")
    next_quote_date = F.lead("price_date").over(
        Window.partitionBy("ticker").orderBy("price_date")
    )
    return quotes.withColumn(
        "last_day", F.coalesce(F.date_sub(next_quote_date, 1), "price_date")
    ).select(
        "currency",
        F.explode(F.sequence("price_date", "last_day")).alias("day"),
        F.col("price_date").alias("rate_date"),
        F.col("close_price").alias("rate"),
    )


def convert_trades(
    raw_trades: DataFrame, prices: DataFrame, listings: DataFrame
) -> DataFrame:
    """Convert each notional at the latest rate on or before its trade date, and report the move since in pips.

    Trades before their currency's first quote get a null rate. Rates are forward-filled daily, so the
    trades need only equi-joins and are never sorted by time.
    """
    register_sql_functions(raw_trades.sparkSession, "fx_to_usd")
    foreign_listings = listings.filter(F.col("currency") != BASE_CURRENCY).select(
        "ticker", "currency"
    )
    rates = materialize(forward_fill_daily_rates(prices, foreign_listings))
    latest = rates.groupBy("currency").agg(
        F.max("day").alias("last_day"), F.max_by("rate", "day").alias("last_rate")
    )

    trades = current_trades(raw_trades).select(
        "trade_id", "ticker", "trade_date", "notional"
    )
    trades = join_on_ticker(trades, foreign_listings, raw_trades).fillna(
        {"currency": BASE_CURRENCY}
    )
    trades = lookup_join(trades, latest, ["currency"], "left").withColumn(
        "day", F.least("trade_date", "last_day")
    )
    is_base = F.col("currency") == BASE_CURRENCY
    rate = F.when(is_base, 1.0).otherwise(F.col("rate"))
    return (
        lookup_join(trades, rates, ["currency", "day"], "left")
        .withColumn("rate", rate)
        .select(
            "trade_id",
            "currency",
            "rate_date",
            "rate",
            F.expr("fx_to_usd(notional, rate)").alias("notional_usd"),
            F.when(is_base, 0.0)
            .otherwise(pips("last_rate", "rate"))
            .alias("pips_since"),
        )
    )


def trades_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every trade to USD at the exchange rate as of its trade date."""
    table_names = ("raw_trades", "raw_prices", "security_ref")
    return convert_trades(*[read_table(spark, data_dir, name) for name in table_names])
