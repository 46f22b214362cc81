"""Arithmetic expressions that return null instead of raising on division by zero or overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column

MONEY = "decimal(38,2)"
PRICE = "decimal(18,4)"
VALUATION = "decimal(38,4)"
CREDITS = "decimal(38,6)"

MIB, GIB, TIB = 1024**2, 1024**3, 1024**4

# Suffixes for large dollar amounts, mapped to their powers of ten.
_MAGNITUDE_EXPONENTS = {"T": 12, "B": 9, "M": 6}


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is zero."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is zero."""
    return safe_divide(column(part).cast("double") * 100, total)


def rounded_percent(part: ColumnOrName, total: ColumnOrName, scale: int) -> Column:
    """Compute a percentage from two integers using decimal arithmetic, rounded half up to ``scale`` places."""
    unrounded = F.try_divide(
        column(part).cast("decimal(20,0)") * 100, column(total).cast("decimal(20,0)")
    )
    return unrounded.try_cast(f"decimal(18,{scale})")


def growth_percent(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percent change from ``old`` to ``new``; null unless ``old`` is positive."""
    return F.when(column(old) > 0, percent(column(new) - column(old), old))


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a floating-point value is neither NaN nor infinite."""
    return (column(value) > float("-inf")) & (column(value) < float("inf"))


def as_price(value: ColumnOrName) -> Column:
    """Cast to ``PRICE``, rounding half up to four decimal places; null for non-finite values or on overflow."""
    return column(value).try_cast(PRICE)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column(value), F.lit(0))


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls like SUM does; null only if both are null."""
    return F.coalesce(left + right, left, right)


def sum_money(value: ColumnOrName) -> Column:
    """Sum monetary amounts as an exact decimal."""
    return F.sum(value).cast(MONEY)


def sum_credits(value: ColumnOrName) -> Column:
    """Sum credits as an exact decimal."""
    return F.sum(value).cast(CREDITS)


def sum_gib(byte_count: ColumnOrName) -> Column:
    """Sum byte counts in GiB. Uses doubles because byte totals over a large history overflow a bigint."""
    return F.sum(column(byte_count) / GIB)


def approximate_p95(value: ColumnOrName) -> Column:
    """Approximate the 95th percentile using a mergeable sketch, with a relative rank error of at most 0.001."""
    return F.percentile_approx(value, 0.95, 1000)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over rows matching ``condition``; 0 if no rows match."""
    return zero_if_null(F.sum(F.when(condition, column(value))))


def format_dollars(amount: ColumnOrName) -> Column:
    """Format a decimal amount like ``$2.98T``, ``$3.40M`` or ``$812,400``; ``N/A`` for null or zero."""
    amount = column(amount)
    label = F.when(zero_if_null(amount) == 0, "N/A")
    for suffix, exponent in _MAGNITUDE_EXPONENTS.items():
        scaled = (F.round(amount, 2 - exponent) / 10**exponent).cast(MONEY)
        label = label.when(
            amount >= 10**exponent,
            F.concat(F.lit("$"), scaled.cast("string"), F.lit(suffix)),
        )
    return label.otherwise(F.concat(F.lit("$"), F.format_number(F.round(amount), 0)))
