"""Technical indicators computed for all tickers at once."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label, record
from tallyhouse.plans.markets.prices import collect_in_date_order, read_closes

# Spans, in rows, of the MACD's fast, slow and signal EMAs, and the corresponding smoothing factors.
MACD_SPANS = (12, 26, 9)
_MACD_WEIGHTS = tuple(2 / (span + 1) for span in MACD_SPANS)

# Standard RSI period and thresholds, volume thresholds as a percentage of the mean, and trading days per month.
RSI_ROWS, OVERBOUGHT, OVERSOLD = 14, 70, 30
HIGH_VOLUME_PCT, LOW_VOLUME_PCT = 120, 80
ROWS_PER_MONTH = 21

# Differences smaller than this are floating-point noise, not signals.
EPSILON = 1e-9


def _classify_crossover(histogram: Column) -> Column:
    return first_matching_label({"BULLISH": histogram > EPSILON}, "BEARISH")


def _macd_history(closes: Column) -> Column:
    """Compute the fast, slow and signal EMAs at every element of an array of closing prices.

    EMAs are recursive, so they can't be expressed as window functions. The UDF iterates over days in NumPy,
    vectorizing each step across all tickers in the batch.
    """
    fast_alpha, slow_alpha, signal_alpha = _MACD_WEIGHTS

    @F.arrow_udf("array<struct<fast double, slow double, signal double>>")
    def compute_emas(series: pa.Array) -> pa.Array:
        lengths = series.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        values = series.flatten().to_numpy()
        fast = values.copy()
        slow = values.copy()
        signal = np.zeros_like(values)
        for day in range(1, lengths.max(initial=0)):
            idx = offsets[:-1][lengths > day] + day
            fast[idx] = fast[idx - 1] + fast_alpha * (values[idx] - fast[idx - 1])
            slow[idx] = slow[idx - 1] + slow_alpha * (values[idx] - slow[idx - 1])
            signal[idx] = signal[idx - 1] + signal_alpha * (
                fast[idx] - slow[idx] - signal[idx - 1]
            )
        ema_structs = pa.StructArray.from_arrays(
            [fast, slow, signal], ["fast", "slow", "signal"]
        )
        return pa.ListArray.from_arrays(offsets.astype("int32"), ema_structs)

    return compute_emas(closes)


def _latest_macd(closes: Column) -> Column:
    """Compute only the final fast, slow and signal EMAs, using an array fold that stays in the JVM."""
    fast_alpha, slow_alpha, signal_alpha = _MACD_WEIGHTS

    def update_emas(state: Column, close: Column) -> Column:
        fast = state.fast + fast_alpha * (close - state.fast)
        slow = state.slow + slow_alpha * (close - state.slow)
        return record(
            fast=fast,
            slow=slow,
            signal=state.signal + signal_alpha * (fast - slow - state.signal),
        )

    return F.aggregate(
        closes, record(fast=closes[0], slow=closes[0], signal=F.lit(0.0)), update_emas
    )


def compute_macd_series(closes_df: DataFrame) -> DataFrame:
    """Compute the MACD for every row of each ticker. EMAs are seeded with the first close and ignore date gaps."""
    series_df = closes_df.groupBy("ticker").agg(
        collect_in_date_order("close_price").alias("bars")
    )
    emas_df = series_df.select(
        "ticker",
        "bars.price_date",
        _macd_history(F.col("bars.close_price")).alias("macd"),
    )
    daily_df = emas_df.select("ticker", F.inline(F.arrays_zip("price_date", "macd")))
    macd_line = F.col("macd.fast") - F.col("macd.slow")
    histogram = macd_line - F.col("macd.signal")
    return daily_df.select(
        "ticker",
        "price_date",
        F.col("macd.fast").alias("ema_12"),
        F.col("macd.slow").alias("ema_26"),
        macd_line.alias("macd_line"),
        F.col("macd.signal").alias("signal_line"),
        histogram.alias("histogram"),
        _classify_crossover(histogram).alias("crossover"),
    )


def _last_n(values: Column, count: int) -> Column:
    """Return the last ``count`` elements of an array, or null if it has fewer."""
    return F.when(F.size(values) >= count, F.slice(values, -count, count))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _rsi(closes: Column) -> Column:
    """Compute the relative strength index (RSI) from simple averages of the most recent gains and losses."""
    lookback = _last_n(closes, RSI_ROWS + 1)
    changes = F.zip_with(
        F.slice(lookback, 2, RSI_ROWS),
        F.slice(lookback, 1, RSI_ROWS),
        lambda curr, prev: curr - prev,
    )
    avg_gain = _total(F.filter(changes, lambda change: change > 0)) / RSI_ROWS
    avg_loss = -_total(F.filter(changes, lambda change: change < 0)) / RSI_ROWS
    return 100 - 100 / (
        1 + avg_gain / F.when(avg_loss == 0, EPSILON).otherwise(avg_loss)
    )


def _classify_volume(volumes: Column) -> Column:
    """Classify the latest volume against its 20-row mean, using whole numbers so exact thresholds stay NORMAL."""
    total = _total(_last_n(volumes, 20))
    scaled_latest = F.element_at(volumes, -1) * 20 * 100
    return first_matching_label(
        {
            "HIGH": scaled_latest > total * HIGH_VOLUME_PCT,
            "LOW": scaled_latest < total * LOW_VOLUME_PCT,
        },
        "NORMAL",
    )


def compute_indicator_snapshot(closes_df: DataFrame) -> DataFrame:
    """Compute each ticker's indicators as of its latest close. Indicators with insufficient history are null."""
    by_ticker = closes_df.withColumn("volume", F.col("volume").cast("double")).groupBy(
        "ticker"
    )
    prices = F.col("bars.close_price")
    volumes = F.col("bars.volume")
    indicators_df = by_ticker.agg(
        collect_in_date_order("close_price", "volume").alias("bars")
    ).select(
        "ticker",
        F.element_at(prices, -1).alias("current_price"),
        (_total(_last_n(prices, 20)) / 20).alias("sma_20"),
        (_total(_last_n(prices, 50)) / 50).alias("sma_50"),
        _rsi(prices).alias("rsi_14"),
        _latest_macd(prices).alias("macd"),
        F.array_min(_last_n(prices, 20)).alias("support_level"),
        F.array_max(_last_n(prices, 20)).alias("resistance_level"),
        _classify_volume(volumes).alias("volume_vs_avg"),
        F.coalesce(
            F.try_element_at(prices, F.lit(-ROWS_PER_MONTH - 1)), prices[0]
        ).alias("month_ago"),
    )
    price = F.col("current_price")
    rsi = F.col("rsi_14")
    macd_line = F.col("macd.fast") - F.col("macd.slow")
    histogram = macd_line - F.col("macd.signal")
    return indicators_df.select(
        "ticker",
        "current_price",
        "sma_20",
        "sma_50",
        first_matching_label(
            {"ABOVE": price - F.col("sma_20") > EPSILON}, "BELOW"
        ).alias("price_vs_sma20"),
        first_matching_label(
            {"ABOVE": price - F.col("sma_50") > EPSILON}, "BELOW"
        ).alias("price_vs_sma50"),
        "rsi_14",
        first_matching_label(
            {"OVERBOUGHT": rsi > OVERBOUGHT, "OVERSOLD": rsi < OVERSOLD}, "NEUTRAL"
        ).alias("rsi_signal"),
        macd_line.alias("macd_line"),
        F.col("macd.signal").alias("macd_signal_line"),
        histogram.alias("macd_histogram"),
        _classify_crossover(histogram).alias("macd_crossover"),
        "support_level",
        "resistance_level",
        "volume_vs_avg",
        ((price / F.col("month_ago") - 1) * 100).alias("monthly_change_pct"),
    )


def technical_indicator_snapshot(
    spark: SparkSession, data_dir: str, since: date = date(2026, 1, 1)
) -> DataFrame:
    """Return the latest moving averages, RSI, MACD, support, resistance and volume signal for each ticker."""
    return compute_indicator_snapshot(
        read_closes(spark, data_dir).filter(F.col("price_date") >= since)
    )


def macd_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full daily history of the MACD and its crossovers for each ticker."""
    return compute_macd_series(read_closes(spark, data_dir))
