"""Current quotes and option moneyness."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.columns import first_matching_label, present
from tallyhouse.functions.numbers import (
    PRICE,
    as_price,
    format_dollars,
    zero_if_null,
    percent,
)
from tallyhouse.operators.joins import key_join
from tallyhouse.plans.markets.prices import (
    get_latest_closes,
    read_closes,
    read_prices,
    ticker_window,
)
from tallyhouse.sources.raw import read_table

AT_THE_MONEY_PCT = 1


def get_current_quotes(
    closes: DataFrame, listings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each ticker's latest close, daily change, 52-week range, spread and market capitalisation.

    The denominator of the daily change is floored at one dollar to avoid extreme percentages for penny stocks.
    """
    close_within_52w = F.when(
        F.col("price_date") >= (as_of or AS_OF).date() - timedelta(days=365),
        F.col("close_price"),
    )
    quotes = (
        closes.withColumn("previous_close", F.lag("close_price").over(ticker_window()))
        .groupBy("ticker")
        .agg(
            F.max_by("close_price", "price_date").alias("current_price"),
            F.max_by("previous_close", "price_date").alias("previous_close"),
            F.max(close_within_52w).alias("high_52w"),
            F.min(close_within_52w).alias("low_52w"),
        )
    )
    price = F.col("current_price")
    previous_close = F.col("previous_close")
    shares = F.col("shares_outstanding")
    return key_join(quotes, listings, ["ticker"], "left").select(
        "ticker",
        "current_price",
        "previous_close",
        zero_if_null(
            percent(price - previous_close, F.greatest(previous_close, F.lit(1.0)))
        ).alias("day_change_pct"),
        "high_52w",
        "low_52w",
        as_price(F.col("ask") - F.col("bid")).alias("spread"),
        (price * shares).alias("market_cap"),
        format_dollars(F.try_multiply(price.try_cast("decimal(38,18)"), shares)).alias(
            "market_cap_label"
        ),
    )


def classify_options(
    listings: DataFrame, latest_closes: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the distinct unexpired calls and puts with their intrinsic value and moneyness (ITM, ATM or OTM)."""
    chains = key_join(
        listings.select("ticker", "option_chain"), latest_closes, ["ticker"], "left"
    )
    is_unexpired = F.col("expiry") >= (as_of or AS_OF).date()
    options = chains.select(
        "ticker",
        F.inline(F.array_distinct("option_chain")),
        as_price("last_close").alias("spot"),
    ).filter(
        F.col("option_type").isin("CALL", "PUT") & present("strike") & is_unexpired
    )
    spot_minus_strike = F.col("spot") - F.col("strike")
    payoff = F.when(F.col("option_type") == "CALL", spot_minus_strike).otherwise(
        -spot_minus_strike
    )
    moneyness = first_matching_label(
        {
            "ATM": F.abs(payoff) * 100 <= F.col("spot") * AT_THE_MONEY_PCT,
            "ITM": payoff > 0,
            "OTM": payoff <= 0,
        }
    )
    intrinsic_value = F.when(payoff < 0, 0).otherwise(payoff).try_cast(PRICE)
    return options.withColumns(
        {"intrinsic_value": intrinsic_value, "moneyness": moneyness}
    )


def quote_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the current quote and fundamentals for every ticker."""
    return get_current_quotes(
        read_closes(spark, data_dir, as_of),
        read_table(spark, data_dir, "security_ref"),
        as_of,
    )


def option_moneyness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Classify every unexpired option as in, at or out of the money."""
    latest_closes = get_latest_closes(read_prices(spark, data_dir, as_of))
    return classify_options(
        read_table(spark, data_dir, "security_ref"), latest_closes, as_of
    )
