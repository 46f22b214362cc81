"""Coupon and principal payments due to bondholders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present
from tallyhouse.functions.numbers import MONEY
from tallyhouse.functions.trading import signed_quantity
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import get_latest_versions
from tallyhouse.plans.portfolio.trades import aggregate_daily_flows, net_flow
from tallyhouse.sources.raw import read_table

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def get_payment_terms(bonds: DataFrame) -> DataFrame:
    """Return the bonds with valid terms, deduplicating ``payments`` to one per pay date, past or future.

    A payment's ``ex_date`` is the earliest one announced for it, falling back to the pay date.
    """
    dated_payments = F.filter("payments", lambda payment: payment.pay_date.isNotNull())

    def build_payment(pay_date: Column) -> Column:
        ex_dates = F.filter(
            "payments", lambda payment: payment.pay_date == pay_date
        ).ex_date
        return F.struct(
            pay_date.alias("pay_date"),
            F.coalesce(F.array_min(ex_dates), pay_date).alias("ex_date"),
        )

    valid_bonds = bonds.filter(
        (F.col("face_value") > 0)
        & (F.col("payments_per_year") > 0)
        & (F.col("coupon_pct") >= 0)
    )
    payments = F.transform(F.array_distinct(dated_payments.pay_date), build_payment)
    return valid_bonds.withColumn("payments", payments).drop(
        "issuer_name", "issue_date"
    )


def _coupon_due() -> Column:
    """Compute the coupon due on ``units``, rounded half up to cents.

    Uses integer arithmetic because decimal division would round the intermediate result.
    """
    numerator = (F.col("face_value") * F.col("coupon_pct") * 10**6).cast(
        _INTEGER_DECIMAL_TYPE
    )
    denominator = F.col("payments_per_year").cast("bigint") * 10**6
    units = F.col("units").cast(_INTEGER_DECIMAL_TYPE)
    remainder = numerator % denominator
    remainder_cents = F.call_function(
        "div", 2 * units * remainder + denominator, 2 * denominator
    )
    return (
        (
            units * ((numerator - remainder) / denominator).cast(_INTEGER_DECIMAL_TYPE)
            + remainder_cents
        )
        * F.expr("0.01")
    ).cast(MONEY)


def build_coupon_schedule(raw_trades: DataFrame, bonds: DataFrame) -> DataFrame:
    """Return one row per payment and account with a long position just before the ex-date.

    Principal is due at maturity. Only the latest version of each trade is used, and only if its account, bond,
    date and quantity are non-null.
    """
    trades = get_latest_versions(raw_trades, "trade_id").filter(
        present("account_id", "bond_id", "trade_date", "quantity")
    )
    positions = aggregate_daily_flows(
        trades.withColumn("shares", signed_quantity()), "bond_id"
    )
    principal = F.when(
        F.col("pay_date") == F.col("maturity_date"),
        F.col("units") * F.col("face_value"),
    ).otherwise(0)
    return (
        lookup_join(
            positions, get_payment_terms(bonds), ["bond_id"], profile=raw_trades
        )
        .select("*", F.inline("payments"))
        .withColumn("units", net_flow(before=F.col("ex_date")))
        .filter(F.col("units") > 0)
        .select(
            *("account_id", "bond_id", "pay_date", "ex_date", "currency", "units"),
            _coupon_due().alias("coupon_due"),
            principal.cast(MONEY).alias("principal_due"),
        )
    )


def bond_coupon_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coupon and principal due to each bondholder on every payment date."""
    return build_coupon_schedule(
        read_table(spark, data_dir, "raw_bond_trades"),
        read_table(spark, data_dir, "bond_ref"),
    )
