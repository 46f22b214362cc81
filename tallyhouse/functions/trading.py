"""Sign conventions and common formulas for brokerage data."""

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column, holds
from tallyhouse.functions.numbers import safe_divide

# Maximum allowed difference between the booked notional and quantity * price.
NOTIONAL_TOLERANCE = Decimal("0.01")
PIPS_PER_UNIT = 10_000

# SQL UDFs for analysts, as name -> (parameters, expression).
SQL_FUNCTIONS = {
    "fx_to_usd": ("amount DOUBLE, rate DOUBLE", "amount * rate"),
    "leveraged_return": ("price_move DOUBLE, leverage DOUBLE", "price_move * leverage"),
    "coupon_payment": (
        "face_value DOUBLE, coupon_rate DOUBLE, per_year INT",
        "face_value * coupon_rate / per_year",
    ),
}


def is_buy() -> Column:
    """Check whether a trade's side is BUY (case-insensitive). Any other value, including null, is treated as a sell."""
    return holds(F.upper("side") == "BUY")


def signed_quantity() -> Column:
    """Return the change in position: positive for buys, negative for sells."""
    return F.when(is_buy(), F.col("quantity")).otherwise(-F.col("quantity"))


def signed_cashflow() -> Column:
    """Return the cash flow before commission: negative for buys, positive for sells."""
    return F.when(is_buy(), -F.col("notional")).otherwise(F.col("notional"))


def has_notional_mismatch() -> Column:
    """Check whether the booked notional differs from quantity * price beyond tolerance; null if any input is null."""
    return (
        F.abs(F.col("notional") - F.col("quantity") * F.col("price"))
        > NOTIONAL_TOLERANCE
    )


def pips(new_rate: ColumnOrName, old_rate: ColumnOrName) -> Column:
    """Return the change in an exchange rate in pips."""
    return (column(new_rate) - column(old_rate)) * PIPS_PER_UNIT


def reward_to_risk(
    entry: ColumnOrName, target: ColumnOrName, stop: ColumnOrName
) -> Column:
    """Return the reward-to-risk ratio of a long or short trade; null unless the entry is between stop and target."""
    ratio = safe_divide(column(target) - column(entry), column(entry) - column(stop))
    return F.when(ratio > 0, ratio)


def register_sql_functions(spark: SparkSession, *names: str) -> None:
    """Register the named ``SQL_FUNCTIONS`` (default: all) as SQL UDFs. Spark inlines them, so they add no overhead."""
    for name in names or SQL_FUNCTIONS:
        parameters, expression = SQL_FUNCTIONS[name]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS DOUBLE RETURN {expression}"
        )
