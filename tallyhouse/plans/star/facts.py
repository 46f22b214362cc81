"""The daily price and trade fact tables. Both are fully rebuilt, since any historical row can be corrected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label, holds, present
from tallyhouse.functions.dates import date_key
from tallyhouse.functions.numbers import as_price, is_finite, safe_divide
from tallyhouse.functions.trading import signed_cashflow, signed_quantity
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import get_latest_versions
from tallyhouse.plans.star.dimensions import get_resolved_accounts, get_distinct_tickers
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.sources.stored import StoredTable

TRADE_MEASURES = (
    "side",
    "quantity",
    "price",
    "notional",
    "commission",
    "signed_quantity",
    "signed_cashflow",
)
_OHLC_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def price_drop_reason() -> Column:
    """Return the rejection reason for a raw price row, or null if the row is valid."""
    return first_matching_label(
        {
            "missing_ticker": F.col("ticker").isNull(),
            "missing_date": F.col("price_date").isNull(),
            "no_finite_close": ~holds(is_finite("close_price")),
        }
    )


def filter_valid_bars(prices: DataFrame) -> DataFrame:
    """Return the raw rows with a ticker (upper-cased), a date and a finite close. Versions are not deduplicated."""
    valid_prices = prices.filter(
        present("ticker", "price_date") & is_finite("close_price")
    )
    return valid_prices.withColumn("ticker", F.upper("ticker"))


def price_fact_columns(previous_close: Column, first_close: Column) -> list[Column]:
    """Return the fact columns for a price bar, given its ticker's unrounded previous and first close."""
    return [
        F.col("ticker"),
        date_key("price_date").alias("date_key"),
        *[as_price(name).alias(name) for name in _OHLC_COLUMNS],
        F.col("volume"),
        as_price(previous_close).alias("prev_close"),
        (safe_divide("close_price", previous_close) - 1).alias("daily_return"),
        (safe_divide("close_price", first_close) - 1).alias("cumulative_return"),
    ]


def build_daily_price_facts(prices: DataFrame) -> DataFrame:
    """Build one fact row per upper-cased ticker and date, using the latest version with a finite close.

    ``prev_close`` and ``daily_return`` use the ticker's previous valid close, regardless of date gaps, and
    ``cumulative_return`` uses its first. Returns are computed from unrounded closes.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("price_date")
    columns = price_fact_columns(
        F.lag("close_price").over(ticker_window),
        F.first("close_price").over(ticker_window),
    )
    return get_latest_versions(
        filter_valid_bars(prices), "ticker", "price_date"
    ).select(*columns)


def build_signed_trades(trades: DataFrame) -> DataFrame:
    """Return each trade's latest version with ticker and side upper-cased, and signed quantity and cash flow."""
    return get_latest_versions(trades, "trade_id").withColumns(
        {
            "ticker": F.upper("ticker"),
            "side": F.upper("side"),
            "trade_date_key": date_key("trade_date"),
            "signed_quantity": signed_quantity(),
            "signed_cashflow": signed_cashflow(),
        }
    )


def resolve_trades(
    trades: DataFrame, securities: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join signed trades to securities and accounts, setting ``drop_reason`` for missing dates or unmatched keys.

    Only the latest version of a trade is validated; there is no fallback to an earlier version.
    """
    key_profile = trades.select(F.upper("ticker").alias("ticker"), "account_id")
    resolved = build_signed_trades(trades)
    for dimension, join_key in ((securities, "ticker"), (accounts, "account_id")):
        flagged_dimension = dimension.withColumn(f"_known_{join_key}", F.lit(True))
        resolved = lookup_join(
            resolved, flagged_dimension, [join_key], "left", profile=key_profile
        )
    drop_reason = first_matching_label(
        {
            "missing_date": F.col("trade_date").isNull(),
            "unknown_ticker": F.col("_known_ticker").isNull(),
            "unknown_account": F.col("_known_account_id").isNull(),
        }
    )
    return resolved.withColumn("drop_reason", drop_reason).drop(
        "_known_ticker", "_known_account_id"
    )


def write_trade_facts(
    fact_table: StoredTable,
    rejected_table: StoredTable,
    trades: DataFrame,
    resolved: DataFrame,
    keys: Sequence[str],
) -> None:
    """Overwrite ``fact_table`` with the ``keys`` and measures of valid trades, and ``rejected_table`` with the rest."""
    trades_without_id = trades.filter(F.col("trade_id").isNull()).withColumn(
        "drop_reason", F.lit("missing_trade_id")
    )
    rejected_record = F.when(
        present("drop_reason"), F.struct(*trades.columns, "drop_reason")
    ).alias("_rejected")
    with fact_table.overwriting_except(
        resolved.select(*keys, *TRADE_MEASURES, rejected_record), "_rejected"
    ) as rejected_trades:
        rejected_table.overwrite(rejected_trades.union(trades_without_id))


def fct_daily_prices_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily price fact table with previous close, daily return and cumulative return."""
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/fct_daily_prices"
    )
    return table.overwrite(
        build_daily_price_facts(read_table(spark, data_dir, "raw_prices"))
    )


def fct_trades_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the trade fact table using business keys, writing rejected trades to ``dropped_trades``."""
    target_dir = resolve_output_dir(spark, output_dir)
    fact_table = StoredTable(spark, f"{target_dir}/fct_trades")
    rejected_table = StoredTable(spark, f"{target_dir}/dropped_trades")
    trades = read_table(spark, data_dir, "raw_trades")
    securities = get_distinct_tickers(read_table(spark, data_dir, "raw_prices"))
    accounts = get_resolved_accounts(
        read_table(spark, data_dir, "raw_accounts"),
        read_table(spark, data_dir, "raw_users"),
    )
    keys = ("trade_id", "trade_date_key", "ticker", "account_id", "user_id")
    write_trade_facts(
        fact_table,
        rejected_table,
        trades,
        resolve_trades(trades, securities, accounts),
        keys,
    )
    return fact_table.read()
