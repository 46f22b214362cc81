"""Revalue accounts on every market day, using historical positions (mark to market) or current ones (value at risk).

Both multiply each position by its ticker's full history. Joining positions to daily rows would shuffle one row
per position per day. Instead, each task receives the history arrays for a bucket of tickers and the matching
positions for a shard of accounts. NumPy pre-aggregates them per account, so only partial sums are shuffled downstream.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import integer_array, present, record
from tallyhouse.functions.numbers import MONEY, VALUATION, as_price, zero_if_null
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.markets.prices import (
    get_daily_closes,
    filter_valid_quotes,
    with_returns,
)
from tallyhouse.plans.portfolio.kernels import (
    compute_daily_marks,
    partial_marks,
    partial_profits,
    quantile_of_sum,
)
from tallyhouse.plans.portfolio.trades import current_trades
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize

# Target maximum number of daily values per task, for histories and for partial sums: 32 MB each.
_VALUES_PER_TASK = 4_000_000

_LEDGER = "account_id bigint, since int, low array<bigint>, high array<bigint>"
_PROFITS = (
    "account_id bigint, positions bigint, market_value double, profits array<double>"
)
_MARKS = f"""
    account_id bigint, mark_date date, market_value {VALUATION}, net_cashflow {MONEY}, pnl {VALUATION},
    drawdown {VALUATION}"""


@dataclass(frozen=True)
class MarketCalendar:
    """Sorted market dates. A date's ``slot`` is its index in every array of daily values."""

    epoch_days: list[int]

    @classmethod
    def of(cls, prices: DataFrame) -> "MarketCalendar":
        """Collect the distinct price dates into a calendar. Its size depends on the date range, not the row count."""
        dates = prices.select(F.unix_date("price_date")).distinct()
        return cls(sorted(day for (day,) in dates.collect()))

    def __len__(self) -> int:
        return len(self.epoch_days)

    def slot(self, day: str) -> Column:
        """Binary search for the index of the first market date on or after ``day``; null if there is none."""
        dates = integer_array(self.epoch_days)
        target = F.unix_date(day)
        steps = F.array(
            *[F.lit(2**power) for power in range(len(self).bit_length(), -1, -1)]
        )

        def skip_if_earlier(slot: Column, step: Column) -> Column:
            return F.when(
                F.get(dates, slot + step - 1) < target, slot + step
            ).otherwise(slot)

        return F.aggregate(
            steps,
            F.lit(0),
            skip_if_earlier,
            lambda slot: F.when(slot < len(self), slot),
        )

    def histories(self, series: DataFrame, value: Column, *, carry: bool) -> DataFrame:
        """Build a ``history`` array per ticker, with one element per market date.

        Slots before the ticker's first date are 0. Gaps are forward-filled if ``carry`` is set, otherwise zero-filled.
        """
        indexed = series.select(
            "ticker", self.slot("price_date").alias("slot"), value.alias("value")
        )
        zero = F.lit(0).cast(indexed.schema["value"].dataType)
        next_slot = F.lead("slot", default=len(self)).over(
            Window.partitionBy("ticker").orderBy("slot")
        )
        gap_fill = F.array_repeat(
            F.col("value") if carry else zero, next_slot - F.col("slot") - 1
        )
        segments = indexed.select(
            "ticker", "slot", F.array_prepend(gap_fill, F.col("value")).alias("stretch")
        )
        sorted_segments = F.sort_array(
            F.collect_list(record(slot=F.col("slot"), stretch=F.col("stretch")))
        )
        history = F.concat(
            F.array_repeat(zero, F.min("slot")), F.flatten(sorted_segments.stretch)
        )
        return segments.groupBy("ticker").agg(history.alias("history"))


def _to_fixed_point(amount: Column) -> Column:
    """Convert a monetary amount to a fixed-point integer in ten-thousandths."""
    return (amount * 10_000).cast("decimal(38,0)")


def mark_to_market(raw_trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each account's market value, cash flow, P&L and drawdown per market date from its first trade onward.

    Missing closes are forward-filled, and a ticker contributes no market value before its first close. Commissions
    and splits are excluded.
    """
    calendar = MarketCalendar.of(filter_valid_quotes(prices))
    days = len(calendar)
    epoch_days = calendar.epoch_days
    flows = (
        current_trades(raw_trades)
        .withColumns(
            {
                "since": calendar.slot("trade_date"),
                "cash": _to_fixed_point(F.col("cash")),
            }
        )
        .filter(present("since"))
        .select("account_id", "ticker", "since", "shares", "cash")
    )
    close = zero_if_null(_to_fixed_point(as_price("close_price"))).cast("bigint")
    closes = materialize(
        calendar.histories(get_daily_closes(prices), close, carry=True)
    )
    return (
        _run_partitioned_kernel(flows, closes, raw_trades, days, partial_marks, _LEDGER)
        .groupBy("account_id")
        .agg(
            F.min("since").alias("since"),
            F.collect_list(F.struct("low", "high")).alias("ledgers"),
        )
        .mapInArrow(lambda batches: compute_daily_marks(batches, epoch_days), _MARKS)
    )


def value_at_risk(
    raw_trades: DataFrame, prices: DataFrame, confidence_pct: int = 95
) -> DataFrame:
    """Compute the one-day historical VaR of each account's current priced positions at the given confidence level.

    Each historical date with returns is one scenario. Missing returns are treated as zero.
    """
    if not 0 < confidence_pct < 100:
        raise ValueError("confidence_pct must lie between 0 and 100")
    series = materialize(with_returns(get_daily_closes(prices)).drop("volume"))
    returns = series.filter(present("daily_return"))
    scenarios = MarketCalendar.of(returns)
    histories = materialize(
        series.groupBy("ticker")
        .agg(F.max_by("close_price", "price_date").alias("last_close"))
        .join(
            scenarios.histories(returns, F.col("daily_return"), carry=False),
            "ticker",
            "left",
        )
        .withColumn(
            "history", F.coalesce("history", F.array_repeat(F.lit(0.0), len(scenarios)))
        )
    )
    positions = (
        current_trades(raw_trades)
        .groupBy("account_id", "ticker")
        .agg(F.sum("shares").alias("shares"))
    )

    @F.arrow_udf("double")
    def compute_pnl_quantile(profits: pa.Array) -> pa.Array:
        return quantile_of_sum(profits, (100 - confidence_pct) / 100)

    return (
        _run_partitioned_kernel(
            positions.filter("shares != 0"),
            histories,
            raw_trades,
            len(scenarios),
            partial_profits,
            _PROFITS,
        )
        .groupBy("account_id")
        .agg(
            F.sum("positions").alias("positions"),
            F.sum("market_value").alias("market_value"),
            (0 - compute_pnl_quantile(F.collect_list("profits"))).alias(
                f"var_{confidence_pct}"
            ),
        )
    )


def _run_partitioned_kernel(
    rows: DataFrame,
    histories: DataFrame,
    raw_trades: DataFrame,
    days: int,
    kernel: Callable[[pa.Table, pa.Table, int], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``kernel(rows, histories, days)`` for each ticker bucket and account shard (the ``lane`` column).

    A bucket's histories are replicated once per shard rather than per position. Hot accounts are salted by ticker
    to spread them across shards.
    """
    num_accounts = raw_trades.agg(F.approx_count_distinct("account_id")).first()[0]
    num_buckets = max(math.ceil(histories.count() * days / _VALUES_PER_TASK), 1)
    num_shards = max(
        math.ceil(num_accounts * days / _VALUES_PER_TASK),
        math.ceil(2 * get_shuffle_partitions(rows) / num_buckets),
    )
    bucket = F.pmod(F.hash("ticker"), F.lit(num_buckets))
    salt = F.pmod(
        F.xxhash64("ticker"), HotKeys.of(raw_trades, ["account_id"]).parts("account_id")
    )
    sharded = rows.withColumns(
        {
            "bucket": bucket,
            "lane": F.pmod(F.hash("account_id", salt), F.lit(num_shards)),
        }
    )
    replicated = histories.withColumns(
        {
            "bucket": bucket,
            "lane": F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))),
        }
    )
    cogrouped = sharded.groupBy("bucket", "lane").cogroup(
        replicated.groupBy("bucket", "lane")
    )
    return cogrouped.applyInArrow(
        lambda group_rows, group_histories: kernel(group_rows, group_histories, days),
        schema,
    )


def daily_mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue every account at each market day's closing prices."""
    return mark_to_market(
        read_table(spark, data_dir, "raw_trades"),
        read_table(spark, data_dir, "raw_prices"),
    )


def portfolio_value_at_risk(
    spark: SparkSession, data_dir: str, confidence_pct: int = 95
) -> DataFrame:
    """Compute the one-day historical value at risk of every account's current positions."""
    trades = read_table(spark, data_dir, "raw_trades")
    prices = read_table(spark, data_dir, "raw_prices")
    return value_at_risk(trades, prices, confidence_pct)
