"""Settlement netting and end-of-day reports. Business days are Monday to Friday, with no holiday calendar."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label, present
from tallyhouse.functions.dates import add_weekdays
from tallyhouse.functions.numbers import (
    MONEY,
    VALUATION,
    as_price,
    zero_if_null,
    sum_if,
    sum_money,
)
from tallyhouse.functions.trading import is_buy, has_notional_mismatch
from tallyhouse.plans.markets.prices import get_latest_closes
from tallyhouse.plans.portfolio.trades import current_trades, join_on_ticker
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import write_tables

SETTLEMENT_CYCLES = (1, 2)
_TRADE_DETAIL_COLUMNS = (
    "trade_id",
    "account_id",
    "ticker",
    "trade_date",
    "side",
    "quantity",
    "price",
    "notional",
)


def net_settlements(raw_trades: DataFrame, cycle_days: int = 1) -> DataFrame:
    """Net trades into a single payment per account and settlement date.

    The account pays for purchases and all commissions; the broker pays the sale proceeds.
    """
    if cycle_days not in SETTLEMENT_CYCLES:
        raise ValueError(f"trades settle T+1 or T+2, not T+{cycle_days}")
    obligations = (
        current_trades(raw_trades)
        .groupBy(
            "account_id",
            add_weekdays("trade_date", cycle_days).alias("settlement_date"),
        )
        .agg(
            F.count("*").alias("trades"),
            (sum_if(is_buy(), "notional") + F.sum("commission"))
            .cast(MONEY)
            .alias("owed_by_account"),
            sum_if(~is_buy(), "notional").cast(MONEY).alias("owed_to_account"),
        )
    )
    balance = F.col("owed_by_account") - F.col("owed_to_account")
    payer = first_matching_label(
        {"ACCOUNT": balance > 0, "BROKER": balance < 0}, "NONE"
    )
    return obligations.withColumns({"net_payment": F.abs(balance), "payer": payer})


def _build_ledger(trades: DataFrame, report_date: date) -> DataFrame:
    """Aggregate trades by account and ticker in one pass.

    Trades itemised in the activity or breaks report keep their own row, with their details in ``listed``.
    """
    net_cash = F.col("cash") - F.col("commission")
    is_settled = F.col("settlement_date") <= report_date
    is_itemised = (F.col("trade_date") == report_date) | present("break_reason")
    details = F.struct(
        *_TRADE_DETAIL_COLUMNS, "commission", "settlement_date", "break_reason"
    )
    return trades.groupBy(
        "account_id", "ticker", F.when(is_itemised, details).alias("listed")
    ).agg(
        F.sum("shares").alias("shares"),
        sum_if(is_settled, net_cash).alias("settled_cash"),
        sum_if(~is_settled, net_cash).alias("pending_cash"),
    )


def _cash_totals() -> list[Column]:
    return [sum_money(name).alias(name) for name in ("settled_cash", "pending_cash")]


def _build_position_book(
    ledger: DataFrame, raw_trades: DataFrame, prices: DataFrame, report_date: date
) -> DataFrame:
    """Compute the position, cash, market value, P&L, and trade and break counts per account and ticker."""
    positions = ledger.groupBy("account_id", "ticker").agg(
        F.sum("shares").alias("net_quantity"),
        *_cash_totals(),
        F.count_if(F.col("listed.trade_date") == report_date).alias("trades_today"),
        F.count("listed.break_reason").alias("breaks"),
    )
    latest_closes = get_latest_closes(prices.filter(F.col("price_date") <= report_date))
    quantity = F.col("net_quantity")
    market_value = zero_if_null(quantity * as_price("last_close")).cast(VALUATION)
    return join_on_ticker(positions, latest_closes, raw_trades).withColumns(
        {
            "last_close": as_price("last_close"),
            "position_state": first_matching_label(
                {"LONG": quantity > 0, "SHORT": quantity < 0}, "FLAT"
            ),
            "market_value": market_value,
            "net_pnl": (
                market_value + F.col("settled_cash") + F.col("pending_cash")
            ).cast(VALUATION),
        }
    )


def write_end_of_day_reports(
    raw_trades: DataFrame, prices: DataFrame, output_dir: str, report_date: date
) -> DataFrame:
    """Write the five reports for ``report_date`` under ``<output_dir>/<date>/`` and return a summary per account.

    The reports are ``positions``, ``profit``, ``activity``, ``cash`` and ``breaks``. A trade is a break if its
    notional can't be reconciled with its quantity and price. Reports for other dates are not modified.
    """
    break_reason = first_matching_label(
        {
            "missing_amount": ~present("notional", "price"),
            "notional_mismatch": has_notional_mismatch(),
        }
    )
    booked_trades = (
        current_trades(raw_trades)
        .filter(F.col("trade_date") <= report_date)
        .withColumns(
            {
                "settlement_date": add_weekdays("trade_date", 1),
                "break_reason": break_reason,
            }
        )
    )
    ledger = materialize(_build_ledger(booked_trades, report_date))
    positions = materialize(
        _build_position_book(ledger, raw_trades, prices, report_date)
    )
    trade_details = ledger.select("listed.*")
    report_date_trades = trade_details.filter(F.col("trade_date") == report_date)
    write_tables(
        f"{output_dir}/{report_date}",
        positions=positions.select(
            "account_id",
            "ticker",
            "position_state",
            "net_quantity",
            "last_close",
            "market_value",
        ),
        profit=positions.select(
            "account_id",
            "ticker",
            "market_value",
            "settled_cash",
            "pending_cash",
            "net_pnl",
        ),
        activity=report_date_trades.select(
            *_TRADE_DETAIL_COLUMNS, "commission", "settlement_date"
        ),
        cash=positions.groupBy("account_id").agg(*_cash_totals()),
        breaks=trade_details.filter(present("break_reason")).select(
            *_TRADE_DETAIL_COLUMNS, "break_reason"
        ),
    )
    return positions.groupBy("account_id").agg(
        F.count_if(F.col("net_quantity") != 0).alias("open_positions"),
        F.sum("market_value").alias("market_value"),
        *_cash_totals(),
        *[F.sum(name).alias(name) for name in ("net_pnl", "trades_today", "breaks")],
    )


def settlement_netting(
    spark: SparkSession, data_dir: str, cycle_days: int = 1
) -> DataFrame:
    """Compute each trade's settlement date and net the obligations between account and broker."""
    return net_settlements(read_table(spark, data_dir, "raw_trades"), cycle_days)


def back_office_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = date(2026, 6, 30),
) -> DataFrame:
    """Write the end-of-day reports on positions, profit, activity, cash and breaks."""
    trades = read_table(spark, data_dir, "raw_trades")
    prices = read_table(spark, data_dir, "raw_prices")
    return write_end_of_day_reports(
        trades, prices, resolve_output_dir(spark, output_dir), report_date
    )
