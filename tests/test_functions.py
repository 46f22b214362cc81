from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, json_values, numbers, text
from tallyhouse.functions.trading import register_sql_functions


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column ``x`` maps each input to its expected value."""

    def assert_maps(expression, data_type, expected):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"x {data_type}"
        )
        assert dict(input_df.select("x", expression).collect()) == expected

    return assert_maps


@pytest.mark.parametrize("count", [1, 2])
def test_add_weekdays_matches_numpy_busday_offset(check, count):
    days = [
        start + timedelta(days=n)
        for start in (date(1969, 12, 20), date(2026, 6, 20))
        for n in range(20)
    ]
    expected = {
        day: np.busday_offset(day, count, roll="backward").item() for day in days
    }
    check(dates.add_weekdays("x", count), "date", expected)


def test_timestamps_in_dst_gap_are_truncated_without_shifting(check):
    dst_gap_ts = datetime(2026, 3, 8, 2, 39, 59, 999)
    check(
        dates.floor_hour("x"),
        "timestamp_ntz",
        {dst_gap_ts: datetime(2026, 3, 8, 2), None: None},
    )
    check(
        dates.floor_minutes("x", 10),
        "timestamp_ntz",
        {dst_gap_ts: datetime(2026, 3, 8, 2, 30)},
    )
    check(
        dates.epoch_seconds("x"),
        "timestamp_ntz",
        {dst_gap_ts: 1772937599, datetime(1969, 12, 31, 23, 59, 59, 5): -1},
    )


def test_duration_parsing(check):
    valid = {
        "60 seconds": 60,
        "15 Minutes": 900,
        "1 HOUR": 3600,
        "2 day": 172800,
        "0 days": 0,
    }
    invalid = [
        "DOWNSTREAM",
        "5minutes",
        "5  minutes",
        "1 hour\n",
        "1.5 hours",
        "1 week",
        f"{10**18} days",
        None,
    ]
    check(dates.duration_seconds("x"), "string", valid | dict.fromkeys(invalid))


def test_bucket_start_rejects_unknown_granularity(spark):
    with pytest.raises(ValueError, match="granularity"):
        dates.bucket_start("x", "fortnight")


def test_dollar_labels_round_half_up(check):
    labels = {
        "2975000000000": "$2.98T",
        "1204999999.999999": "$1.20B",
        "3400000": "$3.40M",
        "999999.5": "$1,000,000",
        "812400.5": "$812,401",
        "0": "N/A",
    }
    check(
        numbers.format_dollars("x"),
        "decimal(38,6)",
        {Decimal(k): v for k, v in labels.items()} | {None: "N/A"},
    )


def test_prices_round_half_up_and_overflow_to_null(check):
    check(
        numbers.as_price("x"),
        "double",
        {1.00005: Decimal("1.0001"), 1e14: None, float("inf"): None},
    )


def test_whitespace_stripping_and_lowercasing(check):
    check(text.strip_ascii("x"), "string", {" \t\na b\x0b\r": "a b", " a": " a"})
    check(text.strip_unicode("x"), "string", {"  a  b \n": "a  b", " \n": ""})
    check(
        text.lower_ascii("x"), "string", {"LUCK": "luck", "ÉTÉ K": "ÉtÉ k", None: None}
    )


def test_json_must_be_exactly_one_value(check):
    valid = {' {"a": 1}\n': '{"a":1}', "[]": "[]", '"x"': '"x"', "null": "null"}
    invalid = [
        '{"a": 1} junk',
        '{"a": 1}, {"b": 2}',
        '{"a": 1}]',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        "",
        None,
    ]
    check(F.to_json(json_values.parse("x")), "string", valid | dict.fromkeys(invalid))


def test_json_types_are_not_coerced(check):
    value = json_values.parse("x")
    check(
        json_values.as_string(value),
        "string",
        {'"7"': "7", "7": None, "null": None, '["a"]': None},
    )
    check(
        json_values.as_number(value),
        "string",
        {"7": 7.0, "1e2": 100.0, "0.5": 0.5, '"7"': None, "true": None},
    )
    check(
        json_values.as_integer(value),
        "string",
        {"7": 7, "7.0": 7, "7.5": None, '"7"': None, "true": None},
    )
    check(
        json_values.as_string_list(value),
        "string",
        {"[]": [], '["a"]': ["a"], '["a", 1]': None, "[null]": None},
    )
    check(
        json_values.as_text_array(value),
        "string",
        {'"a"': ["a"], "null": [], '[1, null, "b"]': ["1", "null", "b"]},
    )


def test_trading_functions_are_callable_from_sql(spark):
    register_sql_functions(spark)
    row = spark.sql(
        "SELECT fx_to_usd(100, 1.1), leveraged_return(0.01, 10), coupon_payment(1000, 0.05, 2)"
    ).first()
    assert tuple(row) == pytest.approx((110, 0.1, 25))
