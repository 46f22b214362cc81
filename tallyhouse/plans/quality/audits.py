"""Key constraint, row-level rule and freshness checks for the raw tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.functions.columns import first_matching_label, holds
from tallyhouse.functions.dates import (
    day_of,
    epoch_seconds,
    is_known_as_of,
    timestamp_ntz_literal,
)
from tallyhouse.functions.text import is_full_match
from tallyhouse.functions.trading import has_notional_mismatch
from tallyhouse.operators.constraints import (
    Constraint,
    ForeignKey,
    NotNull,
    Unique,
    audit_summary,
    check_constraints,
    raise_on_violations,
    violating_rows,
)
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.rules import RowRule, count_violations, find_violations
from tallyhouse.sources.raw import RawTables, read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable, write_tables

KEY_CONSTRAINTS = (
    Unique("users_pk", "raw_users", ["user_id"]),
    Unique("users_email", "raw_users", ["email"]),
    Unique("accounts_pk", "raw_accounts", ["account_id"]),
    Unique("trades_pk", "raw_trades", ["trade_id"]),
    Unique("prices_pk", "raw_prices", ["ticker", "price_date"]),
    Unique("securities_pk", "security_ref", ["ticker"]),
    NotNull("users_name", "raw_users", ["user_name"]),
    ForeignKey("accounts_user", "raw_accounts", ["user_id"], "raw_users", ["user_id"]),
    ForeignKey(
        "orders_customer", "raw_orders", ["customer_id"], "raw_users", ["user_id"]
    ),
    ForeignKey(
        "trades_account", "raw_trades", ["account_id"], "raw_accounts", ["account_id"]
    ),
)

EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"
MAX_TRADE_DELAY_DAYS = 3

# The timestamp column used to measure each source's freshness.
FRESHNESS_COLUMNS = {
    "raw_trades": "_ingested_at",
    "raw_prices": "_ingested_at",
    "raw_users": "_ingested_at",
    "raw_accounts": "_ingested_at",
    "raw_orders": "_ingested_at",
    "metering_history": "end_time",
    "query_history": "end_time",
    "account_log": "logged_at",
}


def get_row_rules() -> list[RowRule]:
    """Return the row-level validation rules for the landing tables."""
    delay_days = F.datediff(day_of("_ingested_at"), "trade_date")
    return [
        RowRule(
            "trade_side",
            "raw_trades",
            "side",
            ~holds(F.upper("side").isin("BUY", "SELL")),
        ),
        RowRule("trade_quantity", "raw_trades", "quantity", F.col("quantity") <= 0),
        RowRule("trade_notional", "raw_trades", "notional", has_notional_mismatch()),
        RowRule(
            "trade_freshness",
            "raw_trades",
            "trade_date",
            delay_days > MAX_TRADE_DELAY_DAYS,
        ),
        RowRule(
            "user_email", "raw_users", "email", ~is_full_match("email", EMAIL_PATTERN)
        ),
        RowRule("order_amount", "raw_orders", "amount", F.col("amount") < 0),
        RowRule(
            "order_customer", "raw_orders", "customer_id", F.col("customer_id").isNull()
        ),
    ]


def key_constraint_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    constraints: Sequence[Constraint] = KEY_CONSTRAINTS,
    strict: bool = False,
) -> DataFrame:
    """Validate the declared key constraints and return a summary of which ones pass.

    Violations are written to ``violating_keys``. With ``strict``, any violation fails the job after the write.
    """
    results_df = materialize(check_constraints(RawTables(spark, data_dir), constraints))
    write_tables(
        resolve_output_dir(spark, output_dir), violating_keys=results_df.dropna()
    )
    if strict:
        raise_on_violations(violating_rows(results_df))
    return audit_summary(results_df, constraints)


def rule_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[RowRule] | None = None,
) -> DataFrame:
    """Run data-quality rules and return the violations. Per-rule counts are written to ``rule_failure_counts``."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    rules = rules or get_row_rules()
    table = StoredTable(spark, f"{resolved_dir}/rule_violations")
    violations_df = table.overwrite(find_violations(RawTables(spark, data_dir), rules))
    write_tables(
        resolved_dir, rule_failure_counts=count_violations(violations_df, rules)
    )
    return violations_df


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    late_after: timedelta = timedelta(hours=3),
    stale_after: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return each source's lag and freshness status: FRESH, LATE, STALE or EMPTY.

    Rows dated after ``as_of`` are excluded, since a single future-dated row would mask a stale feed.
    """
    latest_df = union_all(
        read_table(spark, data_dir, table_name)
        .filter(is_known_as_of(timestamp_col, as_of))
        .agg(
            F.lit(table_name).alias("table_name"),
            F.max(timestamp_col).alias("latest_record"),
        )
        for table_name, timestamp_col in FRESHNESS_COLUMNS.items()
    )
    lag = epoch_seconds(timestamp_ntz_literal(as_of)) - epoch_seconds("latest_record")
    status = first_matching_label(
        {
            "EMPTY": lag.isNull(),
            "STALE": lag > stale_after.total_seconds(),
            "LATE": lag > late_after.total_seconds(),
        },
        "FRESH",
    )
    return latest_df.withColumns({"lag_sec": lag, "status": status})
