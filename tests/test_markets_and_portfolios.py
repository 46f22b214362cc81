"""Test market and portfolio jobs against hand-checkable examples, and recursive metrics against reference loops."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pandas as pd
import pytest

from tallyhouse.plans import markets, portfolio
from tests.support import (
    assert_same_rows,
    append_raw_rows,
    records,
    stored,
    to_sorted_tuples,
)

TRADE_COLUMNS = (
    "trade_id account_id ticker trade_date side quantity price notional commission"
)


def closes(ticker, *prices, start=date(2026, 1, 5)):
    rows = [
        (ticker, start + timedelta(days=n), float(price), 10)
        for n, price in enumerate(prices)
    ]
    return records("ticker price_date close_price volume", *rows)


def test_cost_basis_and_return_of_two_purchases(spark, inbox):
    append_raw_rows(inbox, "raw_prices", closes("A", 200))
    trades = [
        (1, 1, "A", "2026-01-02", "BUY", 50, 180, 9000, 10),
        (2, 1, "a", "2026-01-03", "buy", 50, 200, 10000, 10),
    ]
    (row,) = portfolio.average_cost_pnl(
        spark, append_raw_rows(inbox, "raw_trades", records(TRADE_COLUMNS, *trades))
    ).collect()
    assert tuple(row)[2:] == pytest.approx(
        (100, 190, 19000, 0, -20, 1000, 100 * 980 / 19000)
    )


@pytest.mark.usefixtures("as_if_large")
def test_average_cost_for_position_spanning_multiple_blocks(spark, inbox):
    rng, trades, expected = random.Random(3), [], []
    for account_id, trade_count, buy_probability in (
        (1, 1500, 0.5),
        (2, 800, 0.7),
        (3, 800, 0.3),
    ):
        position = 0
        avg_cost = 0.0
        invested = 0.0
        realized = 0.0
        for _ in range(trade_count):
            sign = 1 if rng.random() < buy_probability else -1
            quantity = rng.randint(1, 4)
            price = rng.randint(90, 110)
            trades.append(
                (
                    len(trades),
                    account_id,
                    "A",
                    "2026-01-05",
                    "BUY" if sign > 0 else "SELL",
                    quantity,
                    price,
                    0,
                    0,
                )
            )
            for _share in range(quantity):
                if position * sign < 0:
                    realized += (avg_cost - price) * sign
                else:
                    avg_cost = (avg_cost * abs(position) + price) / (abs(position) + 1)
                    invested = invested + price
                position += sign
        expected.append(
            (account_id, position, avg_cost if position else None, invested, realized)
        )
    append_raw_rows(inbox, "raw_prices", [])
    pnl_df = portfolio.average_cost_pnl(
        spark, append_raw_rows(inbox, "raw_trades", records(TRADE_COLUMNS, *trades))
    )
    assert_same_rows(
        to_sorted_tuples(
            pnl_df,
            "account_id",
            "net_quantity",
            "avg_cost",
            "invested",
            "realized_gross",
        ),
        expected,
        1e-6,
    )


def test_mark_to_market_forward_fills_prices_and_keeps_precision_beyond_64_bits(
    spark, inbox
):
    append_raw_rows(
        inbox,
        "raw_prices",
        [
            *closes("A", 10, 8.00005),
            *closes("B", 1, 1, 1),
            *closes("C", 3, start=date(2026, 1, 7)),
        ],
    )
    large_quantity = 10**17
    trades = [
        (1, 1, "A", "2026-01-03", "BUY", 2, 10, 20, 1),
        (2, 1, "C", "2026-01-06", "BUY", 1, 1, None, 1),
        (3, 2, "A", "2026-01-06", "SELL", large_quantity, 8, "9999999999999999.99", 0),
        (4, 3, "A", "2026-01-08", "BUY", 1, 1, 1, 0),
    ]
    valuations = to_sorted_tuples(
        portfolio.daily_mark_to_market(
            spark, append_raw_rows(inbox, "raw_trades", records(TRADE_COLUMNS, *trades))
        )
    )
    market_value = Decimal("-8.0001") * large_quantity
    cash = Decimal("9999999999999999.99")
    assert valuations == [
        (1, date(2026, 1, 5), 20, -20, 0, 0),
        (
            1,
            date(2026, 1, 6),
            Decimal("16.0002"),
            -20,
            Decimal("-3.9998"),
            Decimal("3.9998"),
        ),
        (
            1,
            date(2026, 1, 7),
            Decimal("19.0002"),
            -20,
            Decimal("-0.9998"),
            Decimal("0.9998"),
        ),
        (2, date(2026, 1, 6), market_value, cash, market_value + cash, 0),
        (2, date(2026, 1, 7), market_value, cash, market_value + cash, 0),
    ]


def test_sentinel_dates_are_treated_as_regular_trading_days(spark, inbox):
    append_raw_rows(
        inbox,
        "raw_prices",
        [
            *closes("A", 1, start=date(1900, 1, 1)),
            *closes("A", 3, start=date(9999, 12, 31)),
        ],
    )
    append_raw_rows(
        inbox,
        "raw_trades",
        records(TRADE_COLUMNS, (1, 1, "A", "2026-01-05", "BUY", 2, 1, 2, 0)),
    )
    assert to_sorted_tuples(portfolio.daily_mark_to_market(spark, inbox)) == [
        (1, date(9999, 12, 31), 6, -2, 4, 0)
    ]


def test_value_at_risk_with_and_without_scenarios(spark, inbox):
    append_raw_rows(
        inbox,
        "raw_trades",
        records(
            TRADE_COLUMNS,
            *[
                (n, n, ticker, "2026-01-05", "BUY", 10, 1, 1, 0)
                for n, ticker in enumerate("AB")
            ],
        ),
    )
    append_raw_rows(inbox, "raw_prices", [*closes("A", 100), *closes("B", 5)])
    assert to_sorted_tuples(portfolio.portfolio_value_at_risk(spark, inbox)) == [
        (0, 1, 1000.0, None),
        (1, 1, 50.0, None),
    ]
    append_raw_rows(inbox, "raw_prices", closes("A", 50, 100, start=date(2026, 1, 6)))
    assert_same_rows(
        portfolio.portfolio_value_at_risk(spark, inbox).collect(),
        [(0, 1, 1000.0, 425.0), (1, 1, 50.0, 0.0)],
    )


def test_macd_matches_pandas(spark, inbox):
    rng = random.Random(4)
    prices = pd.Series([rng.uniform(50, 150) for _ in range(120)])
    append_raw_rows(inbox, "raw_prices", [*closes("A", *prices), *closes("ONE", 7)])
    macd_line = (
        prices.ewm(span=12, adjust=False).mean()
        - prices.ewm(span=26, adjust=False).mean()
    )
    signal_line = macd_line.ewm(span=9, adjust=False).mean()
    *series, single_price_row = to_sorted_tuples(
        markets.macd_daily_series(spark, inbox),
        "ticker",
        "price_date",
        "macd_line",
        "signal_line",
    )
    assert [row[2] for row in series] == pytest.approx(list(macd_line))
    assert [row[3] for row in series] == pytest.approx(list(signal_line))
    assert single_price_row[2:] == (0, 0)
    snapshot, single_price_snapshot = to_sorted_tuples(
        markets.technical_indicator_snapshot(spark, inbox),
        "ticker",
        "macd_signal_line",
        "rsi_14",
    )
    assert snapshot[1] == pytest.approx(signal_line.iloc[-1])
    assert single_price_snapshot == ("ONE", 0, None)


def test_max_drawdown_is_measured_from_peak(spark, inbox):
    append_raw_rows(
        inbox,
        "raw_prices",
        [*closes("A", 90, 100, 80, 120), *closes("FLAT", 5, 5, 5, 5)],
    )
    volatile_row, flat_row = to_sorted_tuples(
        markets.security_risk_metrics(spark, inbox), "ticker", "max_drawdown", "sharpe"
    )
    assert volatile_row[1] == pytest.approx(0.2)
    assert flat_row[1:] == (0, None)


def test_splits_and_dividends_take_effect_on_ex_date(spark, inbox):
    split, dividend = records(
        "ex_date action_type amount",
        ("2026-01-06", "SPLIT", 2),
        ("2026-01-07", "DIVIDEND", 2),
    )
    ignored_actions = [
        split | {"ex_date": "2027-01-01"},
        split | {"ex_date": None},
        dividend | {"amount": 0},
        None,
    ]
    append_raw_rows(
        inbox,
        "security_ref",
        [
            {
                "ticker": "A",
                "corporate_actions": [
                    split,
                    split,
                    dividend,
                    dividend,
                    *ignored_actions,
                ],
            }
        ],
    )
    append_raw_rows(inbox, "raw_prices", closes("A", 200, 50, 70))
    trades = [
        (1, 1, "A", "2026-01-06", "BUY", 10, 1, 1, 0),
        (2, 2, "A", "2026-01-07", "BUY", 10, 1, 1, 0),
    ]
    append_raw_rows(inbox, "raw_trades", records(TRADE_COLUMNS, *trades))
    adjusted = to_sorted_tuples(
        markets.split_adjusted_prices(spark, inbox),
        "price_date",
        "adjusted_close",
        "adjusted_volume",
    )
    assert [row[1:] for row in adjusted] == [(100, 20), (50, 10), (70, 10)]
    assert to_sorted_tuples(
        portfolio.dividend_entitlements(spark, inbox),
        "account_id",
        "payout",
        "yield_pct",
    ) == [(1, 20, 4)]


def test_fx_conversion_uses_rate_as_of_trade_date(spark, inbox):
    append_raw_rows(
        inbox, "security_ref", records("ticker currency", ("E", "EUR"), ("C", "CHF"))
    )
    append_raw_rows(
        inbox,
        "raw_prices",
        [*closes("eurusd", 1.1), *closes("EURUSD", 1.2, start=date(2026, 1, 9))],
    )
    ticker_days = [("E", 4), ("E", 5), ("E", 8), ("E", 30), ("C", 8), ("U", 8)]
    trades = [
        (n, 1, ticker, date(2026, 1, day), "BUY", 1, 1, 100, 0)
        for n, (ticker, day) in enumerate(ticker_days)
    ]
    converted_df = portfolio.trades_in_base_currency(
        spark, append_raw_rows(inbox, "raw_trades", records(TRADE_COLUMNS, *trades))
    )
    expected = [
        (None, None),
        (110.0, 1000.0),
        (110.0, 1000.0),
        (120.0, 0.0),
        (None, None),
        (100.0, 0.0),
    ]
    assert_same_rows(
        to_sorted_tuples(converted_df, "trade_id", "notional_usd", "pips_since"),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_settlement_cycles(spark, inbox):
    friday, sunday = "2026-01-09", "2026-01-11"
    append_raw_rows(
        inbox,
        "raw_trades",
        records(
            TRADE_COLUMNS,
            (1, 1, "A", friday, "BUY", 1, 1, 100, 1),
            (2, 1, "A", sunday, "x", 1, 1, 70, 1),
        ),
    )
    for cycle_days in (1, 2):
        payments = to_sorted_tuples(
            portfolio.settlement_netting(spark, inbox, cycle_days),
            "settlement_date",
            "net_payment",
            "payer",
        )
        assert payments == [(date(2026, 1, 11 + cycle_days), 32, "ACCOUNT")]
    with pytest.raises(ValueError, match="T\\+3"):
        portfolio.settlement_netting(spark, inbox, 3)


def test_rerun_overwrites_reports_for_its_date_only(spark, inbox, output):
    monday = date(2026, 1, 5)
    tuesday = date(2026, 1, 6)
    append_raw_rows(inbox, "raw_prices", closes("A", 10, 11))
    append_raw_rows(
        inbox,
        "raw_trades",
        records(
            TRADE_COLUMNS,
            (1, 1, "A", monday, "BUY", 2, 10, 20, 1),
            (2, 1, "A", tuesday, "BUY", 1, 11, 99, 0),
        ),
    )
    for report_date in (monday, tuesday, tuesday):
        portfolio.back_office_reports(spark, inbox, output, report_date)
    assert to_sorted_tuples(stored(spark, output, f"{monday}/cash")) == [(1, 0, -21)]
    assert to_sorted_tuples(stored(spark, output, f"{tuesday}/cash")) == [(1, -21, -99)]
    assert to_sorted_tuples(stored(spark, output, f"{tuesday}/positions")) == [
        (1, "A", "LONG", 3, 11, 33)
    ]
    assert to_sorted_tuples(stored(spark, output, f"{tuesday}/profit"), "net_pnl") == [
        (-87,)
    ]
    assert to_sorted_tuples(
        stored(spark, output, f"{tuesday}/activity"), "trade_id"
    ) == [(2,)]
    assert to_sorted_tuples(
        stored(spark, output, f"{tuesday}/breaks"), "trade_id", "break_reason"
    ) == [(2, "notional_mismatch")]
