from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans import star
from tallyhouse.plans.star.load import MODEL_KEYS, load_star_schema
from tallyhouse.sources.raw import SourceError
from tallyhouse.sources.stored import StoredTable
from tests.support import (
    crash_on_publishing,
    append_raw_rows,
    records,
    count_rows_read,
    stored,
    to_sorted_tuples,
)

EARLY = "2026-01-01"
LATE = "2026-05-01"
CUTOFF = datetime(2026, 4, 1)


@pytest.fixture
def brokerage(inbox):
    append_raw_rows(
        inbox,
        "security_ref",
        records(
            "ticker company_name sector", ("AAA", "Acme", "Tools"), ("ONLY", "x", "y")
        ),
    )
    append_raw_rows(
        inbox,
        "raw_users",
        records(
            "user_id segment _ingested_at",
            (1, "retail", EARLY),
            (2, None, LATE),
            (None, "", EARLY),
        ),
    )
    accounts = [
        (10, 1, EARLY),
        (10, 2, LATE),
        (20, 2, EARLY),
        (30, 9, EARLY),
        (40, None, EARLY),
    ]
    append_raw_rows(
        inbox, "raw_accounts", records("account_id user_id _ingested_at", *accounts)
    )
    prices = [
        ("aaa", "2026-01-05", 100.0, EARLY),
        ("AAA", "2026-01-06", 200.0, EARLY),
        ("AAA", "2026-01-09", float("nan"), EARLY),
        ("BBB", "2026-01-05", None, LATE),
    ]
    append_raw_rows(
        inbox,
        "raw_prices",
        records("ticker price_date close_price _ingested_at", *prices),
    )
    trades = [
        (1, 10, "aaa", "2026-01-05", "buy", 100, 19000),
        (2, 20, "AAA", "2026-01-05", "BUY", 5, 500),
        (3, 20, "AAA", "2026-01-06", None, 5, 1000),
        (4, 10, "BBB", "2026-01-06", "SHRT", 1, 7),
        (5, 10, "AAA", "2026-01-06", "BUY", 1, 200),
        (5, 30, "AAA", "2026-01-06", "BUY", 1, 200),
        (6, 10, "AAA ", "2026-01-06", "BUY", 1, 200),
        (7, 10, "AAA", None, "BUY", 1, 200),
        (None, 10, "AAA", "2026-01-06", "BUY", 1, 200),
    ]
    return append_raw_rows(
        inbox,
        "raw_trades",
        records(
            "trade_id account_id ticker trade_date side quantity notional", *trades
        ),
    )


def test_flat_positions_are_excluded_and_unpriced_positions_have_null_value(
    spark, brokerage
):
    mart_df = star.portfolio_pnl_mart(spark, brokerage)
    assert to_sorted_tuples(
        mart_df,
        "account_id",
        "ticker",
        "user_id",
        "net_quantity",
        "market_value",
        "unrealized_pnl",
    ) == [
        (10, "AAA", 1, 100, Decimal(20000), Decimal(1000)),
        (10, "BBB", 1, -1, None, None),
    ]


def test_trade_load_records_drop_reasons_and_is_idempotent(spark, brokerage, output):
    for _ in range(2):
        assert to_sorted_tuples(
            star.fct_trades_load(spark, brokerage, output), "trade_id"
        ) == [(1,), (2,), (3,), (4,)]
    assert to_sorted_tuples(
        stored(spark, output, "dropped_trades"), "trade_id", "drop_reason"
    ) == [
        (None, "missing_trade_id"),
        (5, "unknown_account"),
        (6, "unknown_ticker"),
        (7, "missing_date"),
    ]


def test_date_dimension_inserts_only_new_dates(spark, brokerage, output):
    for _ in range(2):
        assert to_sorted_tuples(
            star.dim_date_merge(spark, brokerage, output), "date_key"
        ) == [
            (20260105,),
            (20260106,),
            (20260109,),
        ]
    gap_filled_df = star.dim_date_merge(spark, brokerage, output, fill_gaps=True)
    assert to_sorted_tuples(gap_filled_df, "full_date", "day_of_week") == [
        (date(2026, 1, 4 + day), day) for day in range(1, 6)
    ]


def test_incremental_load_preserves_existing_rows_and_recovers_from_crash(
    spark, brokerage, output
):
    initial_tables = load_star_schema(spark, brokerage, f"{output}/smooth", CUTOFF)
    final_tables = load_star_schema(spark, brokerage, f"{output}/smooth")
    for name in ("dim_security", "dim_user", "dim_account"):
        assert set(to_sorted_tuples(initial_tables[name].read())) < set(
            to_sorted_tuples(final_tables[name].read())
        )
    assert to_sorted_tuples(
        stored(spark, f"{output}/smooth", "unresolved_accounts"),
        "account_id",
        "drop_reason",
    ) == [
        (30, "unknown_owner"),
        (40, "missing_owner"),
    ]
    reasons = to_sorted_tuples(
        stored(spark, f"{output}/smooth", "dropped_rows"), "drop_reason"
    )
    assert reasons == [("missing_user_id",), ("no_finite_close",), ("no_finite_close",)]

    load_star_schema(spark, brokerage, f"{output}/stopped", CUTOFF)
    with crash_on_publishing("dim_account"):
        load_star_schema(spark, brokerage, f"{output}/stopped")
    recovered_tables = load_star_schema(spark, brokerage, f"{output}/stopped")
    for name in MODEL_KEYS:
        assert to_sorted_tuples(recovered_tables[name].read()) == to_sorted_tuples(
            final_tables[name].read()
        )


def test_nothing_is_published_on_primary_key_violation(spark, brokerage, output):
    star.dim_date_merge(spark, brokerage, output)
    dim_date = StoredTable(spark, f"{output}/dim_date")
    dim_date.append(dim_date.read())
    with pytest.raises(ConstraintViolation, match="6 rows break dim_date_pk"):
        load_star_schema(spark, brokerage, output)
    assert [
        name for name in MODEL_KEYS if StoredTable(spark, f"{output}/{name}").exists
    ] == ["dim_date"]


def test_missing_source_error_includes_source_name(spark, inbox, output):
    with pytest.raises(SourceError, match="cannot read raw_trades"):
        load_star_schema(spark, inbox, output)


def test_dropped_rows_retain_duplicates_and_populate_date_and_security_dimensions(
    spark, brokerage, output
):
    prices = [("ccc", "2026-02-02", -0.0, 50), (None, None, None, 51)]
    append_raw_rows(
        brokerage,
        "raw_prices",
        records("ticker price_date open_price _seq", *prices * 2),
    )
    append_raw_rows(
        brokerage,
        "raw_trades",
        records(
            "ticker trade_date _seq", *[("aaa", "2026-02-03", 50), (None, None, 51)] * 2
        ),
    )
    report_df = star.star_schema_load(spark, brokerage, output, [None])
    dropped_df = stored(spark, output, "dropped_rows").filter("_seq >= 50")
    assert (
        to_sorted_tuples(dropped_df, "_seq", "drop_reason")
        == [(50, "no_finite_close")] * 2 + [(51, "missing_ticker")] * 2
    )
    assert (
        '"ticker":"ccc","price_date":"2026-02-02","open_price":-0.0'
        in to_sorted_tuples(dropped_df, "_seq", "raw_row")[0][1]
    )
    missing_id_df = stored(spark, output, "dropped_trades").filter(
        "drop_reason = 'missing_trade_id'"
    )
    assert to_sorted_tuples(missing_id_df, "_seq", "ticker") == [
        (9, "AAA"),
        (50, "aaa"),
        (50, "aaa"),
        (51, None),
        (51, None),
    ]
    expected_counts = [5, 3, 2, 2, 2, 4, 2]
    assert to_sorted_tuples(
        report_df, "table_name", "first_rows", "final_rows"
    ) == sorted(zip(MODEL_KEYS, expected_counts, expected_counts, strict=True))


@pytest.mark.parametrize("feed", ["raw_prices", "raw_trades"])
def test_load_scans_large_feed_twice_and_fact_table_three_times(
    spark, brokerage, output, feed
):
    num_rows = 5000
    days = [date(2020, 1, 1) + timedelta(i % 50) for i in range(num_rows)]
    rows = [
        (
            {"ticker": f"T{i // 50}", "price_date": day, "close_price": 1.0}
            if feed == "raw_prices"
            else {
                "trade_id": 100 + i,
                "account_id": 10,
                "ticker": "AAA",
                "trade_date": day,
            }
        )
        for i, day in enumerate(days)
    ]
    append_raw_rows(brokerage, feed, rows)
    assert (
        count_rows_read(
            spark, lambda: load_star_schema(spark, brokerage, output, CUTOFF)
        )
        // num_rows
        == 5
    )
