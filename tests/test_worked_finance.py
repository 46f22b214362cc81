"""Tests for brokerage and shop jobs against hand-computed results, with boundary values for each threshold."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from tallyhouse.plans import markets, portfolio, shop, star
from tests.support import append_raw_rows, records, stored, to_sorted_tuples

TRADE_COLUMNS = "trade_id account_id ticker trade_date side quantity notional"
PRICE_COLUMNS = "ticker price_date close_price"


def append_trades(inbox, *trades):
    return append_raw_rows(
        inbox,
        "raw_trades",
        records(TRADE_COLUMNS, *[(n, *trade) for n, trade in enumerate(trades)]),
    )


@pytest.fixture
def one_customer(inbox):
    append_raw_rows(
        inbox, "raw_users", records("user_id segment country", (1, "premium", "NL"))
    )
    return append_raw_rows(inbox, "raw_accounts", records("account_id user_id", (1, 1)))


def test_daily_prices_skip_invalid_closes_but_keep_zeros(spark, inbox):
    closes = [100.0, 999.0, None, 110.00005, 0.0, 50.0]
    price_dates = [
        "2026-01-01",
        "2026-01-03",
        "2026-01-02",
        "2026-01-03",
        "2026-01-04",
        "2026-01-05",
    ]
    append_raw_rows(
        inbox,
        "raw_prices",
        records(PRICE_COLUMNS, *zip("aAAAAA", price_dates, closes, strict=True)),
    )
    daily_prices_df = star.fct_daily_prices_load(spark, inbox)
    assert to_sorted_tuples(
        daily_prices_df, "date_key", "prev_close", "daily_return", "cumulative_return"
    ) == [
        (20260101, None, None, 0),
        (20260103, 100, approx(0.1000005), approx(0.1000005)),
        (20260104, Decimal("110.0001"), -1, -1),
        (20260105, 0, None, -0.5),
    ]


def test_sector_exposure_and_monthly_notional(spark, one_customer):
    append_raw_rows(
        one_customer, "security_ref", records("ticker sector", ("A", "Tools"))
    )
    append_raw_rows(
        one_customer,
        "raw_prices",
        records(PRICE_COLUMNS, ("A", "2026-06-01", 200.0), ("B", "2026-06-01", None)),
    )
    trades = [
        ("A", "2025-12-05", "BUY", 100, 19000),
        ("A", "2026-01-05", "SELL", 50, 9500),
        ("B", "2026-03-02", "BUY", 1, 7),
    ]
    append_trades(one_customer, *[(1, *trade) for trade in trades])
    assert to_sorted_tuples(star.sector_exposure(spark, one_customer)) == [
        ("Tools", 1, 10000, 500),
        ("Unknown", 1, None, None),
    ]
    assert to_sorted_tuples(star.monthly_notional_by_segment(spark, one_customer)) == [
        ("premium", 2025, 12, 1, 19000, None),
        ("premium", 2026, 1, 1, 9500, -50),
        ("premium", 2026, 3, 1, 7, None),
    ]


def test_top_securities_include_ties_at_rank_five(spark, one_customer):
    trade_counts = {"A": 4, "B": 3, "C": 3, "D": 3, "E": 2, "F": 2, "G": 1}
    append_trades(
        one_customer,
        *[
            (1, ticker, "2026-01-05", "BUY", 1, 10)
            for ticker, n in trade_counts.items()
            for _ in range(n)
        ],
    )
    ranks = to_sorted_tuples(
        portfolio.top_securities_per_country(spark, one_customer),
        "ticker",
        "trade_rank",
        "dense_trade_rank",
    )
    assert ranks == [
        ("A", 1, 1),
        ("B", 2, 2),
        ("C", 2, 2),
        ("D", 2, 2),
        ("E", 5, 3),
        ("F", 5, 3),
    ]


def test_trading_streak_spans_weekend(spark, inbox):
    append_trades(
        inbox, *[(1, "A", date(2026, 1, day), "BUY", 1, 1) for day in (2, 2, 3, 5, 8)]
    )
    assert to_sorted_tuples(portfolio.trading_streaks(spark, inbox)) == [
        (1, date(2026, 1, 2), date(2026, 1, 5), 2, 3, None),
        (1, date(2026, 1, 8), date(2026, 1, 8), 1, 1, 2),
    ]


def test_fund_charges_no_performance_fee_on_loss(spark, inbox):
    accounts = [(1, "fund", 1000), (2, "fund", 1000), (3, "fund", 0), (4, "cash", 1000)]
    append_raw_rows(
        inbox,
        "raw_accounts",
        records("account_id account_type opening_balance", *accounts),
    )
    append_raw_rows(
        inbox, "raw_prices", records(PRICE_COLUMNS, ("A", "2026-06-01", 150.0))
    )
    append_trades(
        inbox,
        (1, "A", "2026-01-05", "BUY", 10, 1000),
        (2, "A", "2026-01-05", "SELL", 10, 1000),
    )
    assert to_sorted_tuples(portfolio.fund_nav_and_fees(spark, inbox)) == [
        (1, 10, 1500, 150, 30, 100),
        (2, 10, 500, 50, 10, 0),
    ]


def test_margin_call_triggers_below_25_percent_equity(spark, inbox):
    accounts = [
        (1, "margin", 250),
        (2, "margin", 249.99),
        (3, "margin", 100),
        (4, "margin", 0),
    ]
    append_raw_rows(
        inbox,
        "raw_accounts",
        records("account_id account_type opening_balance", *accounts),
    )
    append_raw_rows(
        inbox, "raw_prices", records(PRICE_COLUMNS, ("A", "2026-06-01", 100.0))
    )
    append_trades(
        inbox,
        *[
            (account_id, "A", "2026-01-05", "BUY", 10, 1000)
            for account_id in (1, 2, 3, 4)
        ],
    )
    assert to_sorted_tuples(
        portfolio.margin_exposure(spark, inbox), "account_id", "leverage", "margin_call"
    ) == [
        (1, 4, False),
        (2, approx(4.00016), True),
        (3, 10, True),
        (4, None, True),
    ]


def test_option_moneyness_at_one_percent_boundary(spark, inbox):
    unexpired_options = [
        ("CALL", 99),
        ("CALL", 98.99),
        ("CALL", 101.01),
        ("PUT", 101),
        ("PUT", 120),
        ("put", 120),
    ]
    option_chain = records(
        "option_type strike expiry",
        *[(*option, "2026-07-01") for option in unexpired_options],
        ("PUT", 1, "2026-06-30"),
    )
    append_raw_rows(
        inbox, "security_ref", records("ticker option_chain", ("A", option_chain))
    )
    append_raw_rows(
        inbox, "raw_prices", records(PRICE_COLUMNS, ("A", "2026-06-01", 100.0))
    )
    assert to_sorted_tuples(
        markets.option_moneyness(spark, inbox),
        "option_type",
        "intrinsic_value",
        "moneyness",
    ) == [
        ("CALL", 0, "OTM"),
        ("CALL", 1, "ATM"),
        ("CALL", Decimal("1.01"), "ITM"),
        ("PUT", 1, "ATM"),
        ("PUT", 20, "ITM"),
    ]


def test_quote_snapshot_for_penny_and_mega_cap_stocks(spark, inbox):
    append_raw_rows(
        inbox,
        "security_ref",
        records("ticker shares_outstanding", ("G", 14_900_000_000), ("P", 1_333_332)),
    )
    closes = [
        ("P", "2025-06-30", 9.0),
        ("P", "2025-07-01", 0.5),
        ("P", "2026-06-30", 0.75),
        ("G", "2026-06-30", 200.0),
    ]
    quotes_df = markets.quote_snapshot(
        spark, append_raw_rows(inbox, "raw_prices", records(PRICE_COLUMNS, *closes))
    )
    assert to_sorted_tuples(
        quotes_df, "ticker", "day_change_pct", "high_52w", "low_52w", "market_cap_label"
    ) == [
        ("G", 0, 200, 200, "$2.98T"),
        ("P", 25, 0.75, 0.5, "$999,999"),
    ]


def test_rolling_statistics_use_twenty_row_window(spark, inbox):
    closes = [40.0, *[10.0] * 19, 30.0]
    append_raw_rows(
        inbox,
        "raw_prices",
        records(
            PRICE_COLUMNS,
            *[("A", date(2026, 1, n + 1), close) for n, close in enumerate(closes)],
        ),
    )
    rows = to_sorted_tuples(
        markets.rolling_price_statistics(spark, inbox),
        "price_date",
        "moving_average",
        "support_level",
        "resistance_level",
        "drawdown",
    )
    assert [row[1:] for row in rows[-3:]] == [
        (None, None, None, 0.75),
        (11.5, 10, 40, 0.75),
        (11, 10, 30, 0.25),
    ]


def test_coupons_require_long_position_before_ex_date(spark, inbox):
    payments = records(
        "ex_date pay_date",
        ("2026-02-20", "2026-03-01"),
        ("2026-02-10", "2026-03-01"),
        (None, "2027-03-01"),
    )
    bond_columns = (
        "bond_id face_value coupon_pct payments_per_year maturity_date payments"
    )
    append_raw_rows(
        inbox,
        "bond_ref",
        records(
            bond_columns,
            (1, 1000, 5, 1, "2027-03-01", payments),
            (2, 1, 2, 12, None, payments[:1]),
        ),
    )
    trades = [
        (1, 1, "2026-02-09", "buy", 1),
        (1, 1, "2026-02-10", "BUY", 1),
        (2, 1, "2026-01-01", None, 5),
    ]
    trades += [(3, 2, "2026-01-01", "BUY", 3), (4, 2, "2026-01-01", "BUY", 2)]
    bond_trade_columns = "trade_id account_id bond_id trade_date side quantity"
    append_raw_rows(
        inbox,
        "raw_bond_trades",
        records(bond_trade_columns, *[(n, *trade) for n, trade in enumerate(trades)]),
    )
    schedule_df = portfolio.bond_coupon_schedule(spark, inbox)
    assert to_sorted_tuples(
        schedule_df, "account_id", "units", "coupon_due", "principal_due"
    ) == [
        (1, 1, 50, 0),
        (1, 2, 100, 2000),
        (3, 3, Decimal("0.01"), 0),
        (4, 2, 0, 0),
    ]


def test_positions_are_adjusted_for_splits(spark, inbox, output):
    corporate_actions = [
        ("2026-02-02", "SPLIT", 2),
        ("2026-02-02", "DIVIDEND", 1),
        ("2026-03-02", "SPLIT", 0.5),
        ("2026-07-02", "SPLIT", 9),
    ]
    append_raw_rows(
        inbox,
        "security_ref",
        records(
            "ticker corporate_actions",
            ("A", records("ex_date action_type amount", *corporate_actions)),
        ),
    )
    append_trades(
        inbox,
        (1, "a", "2026-01-05", "BUY", 10, 0),
        (1, "A", "2026-02-02", "BUY", 1, 0),
        (2, "A", "2026-01-05", "S", 4, 0),
    )
    for _ in range(2):
        postings_df = portfolio.fct_corporate_actions_load(spark, inbox, output)
        assert to_sorted_tuples(
            postings_df, "account_id", "shares_before", "shares_after", "dividend_cash"
        ) == [
            (1, 10, 20, 10),
            (1, 21, 10.5, 0),
            (2, -8, -4, 0),
            (2, -4, -8, -4),
        ]
    assert to_sorted_tuples(stored(spark, output, "restated_positions")) == [
        (1, "A", 10.5),
        (2, "A", -4),
    ]


def test_monthly_customer_retention_and_running_revenue(spark, inbox):
    orders = [
        (1, "2026-05-31 23:59:59", "shipped", 1),
        (None, "2026-05-01", "shipped", None),
        (None, "2026-06-01", "shipped", 10),
        (2, "2026-06-01", "shipped", 100),
        (1, "2026-06-02", "returned", -1),
        (3, None, "shipped", 1000),
    ]
    append_raw_rows(
        inbox,
        "raw_orders",
        records("customer_id order_ts order_status amount", *orders),
    )
    assert to_sorted_tuples(shop.customer_retention_sets(spark, inbox)) == [
        (None, "retained"),
        (1, "lost"),
        (2, "gained"),
    ]
    totals = to_sorted_tuples(
        shop.global_running_revenue(spark, inbox), "amount", "running_revenue"
    )
    assert totals == [
        (None, None),
        (-1, 110),
        (1, 1),
        (10, 111),
        (100, 111),
        (1000, 1110),
    ]


def test_share_consumption_counts_multi_object_query_once(spark, inbox, output):
    noon = datetime(2026, 5, 1, 12)
    midnight = datetime(2026, 5, 1)
    access_log = [
        *[(1, noon, "S", None, ["a", "a", "b", None], 10)] * 2,
        (2, midnight, "S", None, [], None),
        (3, noon, "S", "c", ["a"], None),
    ]
    append_raw_rows(
        inbox,
        "share_access_log",
        records(
            "access_id accessed_at share_name consumer objects_accessed rows_returned",
            *access_log,
        ),
    )
    assert [
        row[2:]
        for row in to_sorted_tuples(shop.share_consumption_daily(spark, inbox, output))
    ] == [
        (None, 2, 2, 2, 10, None),
        ("c", 1, 1, 1, None, None),
    ]
    assert [
        row[2:] for row in to_sorted_tuples(stored(spark, output, "share_object_usage"))
    ] == [("a", 2, 2), ("b", 1, 1)]
    assert to_sorted_tuples(stored(spark, output, "share_consumers")) == [
        ("S", None, midnight, noon, 2),
        ("S", "c", noon, noon, 1),
    ]
