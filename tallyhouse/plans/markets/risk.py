"""Risk metrics per security. All figures are daily fractions, neither annualised nor split-adjusted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.plans.markets.prices import read_closes, ticker_window, with_returns
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable


def _drawdown() -> Column:
    return 1 - F.col("close_price") / F.max("close_price").over(ticker_window())


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute the daily return of an equal-weighted index of all tickers."""
    by_date = returns.filter(present("daily_return")).groupBy("price_date")
    return by_date.agg(
        F.avg("daily_return").alias("market_return"), F.count("*").alias("tickers")
    )


def compute_risk_metrics(
    returns: DataFrame, market: DataFrame, risk_free_return: float = 0.0
) -> DataFrame:
    """Compute each ticker's volatility, Sharpe ratio, beta and alpha over its return dates, and its max drawdown."""
    daily_return = F.col("daily_return")
    market_return = F.when(daily_return.isNotNull(), F.col("market_return"))
    # Market returns have only one row per date, so they are small enough to broadcast.
    joined = returns.join(
        F.broadcast(market.select("price_date", "market_return")), "price_date", "left"
    )
    return joined.groupBy("ticker").agg(
        F.count(daily_return).alias("return_days"),
        F.stddev_samp(daily_return).alias("volatility"),
        safe_divide(
            F.avg(daily_return) - risk_free_return, F.stddev_samp(daily_return)
        ).alias("sharpe"),
        safe_divide(
            F.covar_samp(daily_return, market_return), F.var_samp(market_return)
        ).alias("beta"),
        F.avg(daily_return - market_return).alias("alpha"),
        F.max("drawdown").alias("max_drawdown"),
    )


def compute_rolling_statistics(closes: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the rolling mean, range and volatility over ``window_size`` rows, and the drawdown, for every close.

    Each rolling statistic is null until its window is full.
    """
    if window_size < 2:
        raise ValueError("a rolling window needs at least two rows")
    rolling_window = ticker_window().rowsBetween(1 - window_size, 0)

    def over_full_window(statistic: Column, column_name: str) -> Column:
        return F.when(
            F.count(column_name).over(rolling_window) == window_size,
            statistic.over(rolling_window),
        )

    return with_returns(closes).select(
        "ticker",
        "price_date",
        "close_price",
        "daily_return",
        over_full_window(F.avg("close_price"), "close_price").alias("moving_average"),
        over_full_window(F.min("close_price"), "close_price").alias("support_level"),
        over_full_window(F.max("close_price"), "close_price").alias("resistance_level"),
        over_full_window(F.stddev_samp("daily_return"), "daily_return").alias(
            "volatility"
        ),
        _drawdown().alias("drawdown"),
    )


def security_risk_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    risk_free_return: float = 0.0,
) -> DataFrame:
    """Compute each ticker's risk metrics against an equal-weighted index, which is written to ``market_returns``."""
    price_history = with_returns(read_closes(spark, data_dir))
    returns = materialize(
        price_history.select(
            "ticker", "price_date", "daily_return", _drawdown().alias("drawdown")
        )
    )
    market_table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/market_returns"
    )
    return compute_risk_metrics(
        returns, market_table.overwrite(market_returns(returns)), risk_free_return
    )


def rolling_price_statistics(
    spark: SparkSession, data_dir: str, window_size: int = 20
) -> DataFrame:
    """Return the daily history of every ticker's moving average, support, resistance, volatility and drawdown."""
    return compute_rolling_statistics(read_closes(spark, data_dir), window_size)
