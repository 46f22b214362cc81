"""The date, security, user and account dimensions.

All four merges are insert-only (SCD Type 0). Rows keep their original attributes and surrogate keys, so
previously loaded facts stay valid and loads are idempotent.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label, present
from tallyhouse.functions.dates import date_key, is_weekday
from tallyhouse.operators.joins import key_join, lookup_join
from tallyhouse.operators.merge import insert_new
from tallyhouse.operators.picking import get_first_versions
from tallyhouse.session import run_together
from tallyhouse.sources.loads import Load, plan_next_load
from tallyhouse.sources.raw import filter_by_ingestion_time, read_table
from tallyhouse.sources.scratch import cached, resolve_output_dir
from tallyhouse.sources.stored import StoredTable

# Each load reads the rows ingested before its cutoff; None means no cutoff.
Cutoffs = Sequence[datetime | None]
LOAD_CUTOFFS: Cutoffs = (datetime(2026, 4, 1), None)

UNKNOWN_SECTOR = "Unknown"
USER_ATTRIBUTES = ("user_name", "country", "segment", "signup_date")


def with_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Build a date dimension row for each ``full_date``. ``day_of_week`` starts at 0 for Sunday."""
    return dates.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.monthname("full_date").alias("month_name"),
        F.dayofmonth("full_date").alias("day_of_month"),
        (F.dayofweek("full_date") - 1).alias("day_of_week"),
        is_weekday("full_date").alias("is_weekday"),
    )


def merge_dates(
    table: StoredTable, prices: DataFrame, trades: DataFrame, fill_gaps: bool = False
) -> None:
    """Insert new dates from all price and trade rows, including invalid rows, and optionally fill date gaps."""
    source_dates = prices.select(F.col("price_date").alias("full_date")).union(
        trades.select("trade_date")
    )
    dates = source_dates.filter(present("full_date")).distinct()
    if fill_gaps:
        date_range = dates.agg(
            F.sequence(F.min("full_date"), F.max("full_date")).alias("days")
        )
        dates = date_range.select(F.explode("days").alias("full_date"))
    insert_new(table, with_calendar_attributes(dates))


def get_distinct_tickers(prices: DataFrame) -> DataFrame:
    """Return the distinct upper-cased tickers in the price feed, the source of truth for which securities exist."""
    return (
        prices.filter(present("ticker"))
        .select(F.upper("ticker").alias("ticker"))
        .distinct()
    )


def with_listing(tickers: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``company_name`` and ``sector``, defaulting to the ticker and ``UNKNOWN_SECTOR`` if no listing matches."""
    joined = key_join(
        tickers, listings.select("ticker", "company_name", "sector"), ["ticker"], "left"
    )
    return joined.withColumns(
        {
            "company_name": F.coalesce("company_name", "ticker"),
            "sector": F.coalesce("sector", F.lit(UNKNOWN_SECTOR)),
        }
    )


def merge_securities(
    table: StoredTable, prices: DataFrame, listings: DataFrame, load: Load
) -> None:
    """Insert new tickers, tagged with the current load number."""
    securities = with_listing(get_distinct_tickers(prices), listings).withColumn(
        "load_no", F.lit(load.number)
    )
    insert_new(table, securities, surrogate="security_key", load=load)


def get_first_user_versions(users: DataFrame) -> DataFrame:
    """Return the first ingested version of each user."""
    return get_first_versions(users, "user_id").select("user_id", *USER_ATTRIBUTES)


def merge_users(table: StoredTable, users: DataFrame) -> None:
    """Insert new users, including those without accounts."""
    insert_new(table, get_first_user_versions(users), surrogate="user_key")


def get_resolved_accounts(
    accounts: DataFrame, users: DataFrame, *attributes: str
) -> DataFrame:
    """Return the accounts eligible for the dimension, with their owner's ID and attributes, from the raw tables."""
    owners = (
        get_first_user_versions(users).select("user_id", *attributes)
        if attributes
        else users.select("user_id").distinct()
    )
    first_versions = get_first_versions(accounts, "account_id").select(
        "account_id", "user_id"
    )
    return lookup_join(first_versions, owners, ["user_id"], profile=accounts)


def merge_accounts(
    table: StoredTable,
    unresolved_table: StoredTable,
    accounts: DataFrame,
    dim_user: DataFrame,
) -> None:
    """Insert new accounts whose original owner is in the user dimension.

    Unmatched accounts overwrite ``unresolved_table``. They are retried on every load, so an account is inserted
    as soon as its late-arriving owner is loaded.
    """
    owners = dim_user.select("user_id", "user_key")
    joined = lookup_join(
        get_first_versions(accounts, "account_id"),
        owners,
        ["user_id"],
        "left",
        profile=accounts,
    )
    drop_reason = first_matching_label(
        {"missing_owner": F.col("user_id").isNull()}, "unknown_owner"
    )
    with cached(joined) as cached_accounts:
        resolved = cached_accounts.filter(present("user_key")).select(
            "account_id", "user_key", "account_type", "opening_balance"
        )
        unresolved = cached_accounts.filter(F.col("user_key").isNull()).select(
            *accounts.columns, drop_reason.alias("drop_reason")
        )
        run_together(
            table.spark,
            lambda: insert_new(table, resolved, surrogate="account_key"),
            lambda: unresolved_table.overwrite(unresolved),
        )


def dim_date_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fill_gaps: bool = False,
) -> DataFrame:
    """Merge all dates found in prices and trades into the date dimension."""
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/dim_date", ["date_key"]
    )
    merge_dates(
        table,
        read_table(spark, data_dir, "raw_prices"),
        read_table(spark, data_dir, "raw_trades"),
        fill_gaps,
    )
    return table.read()


def dim_security_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = LOAD_CUTOFFS,
) -> DataFrame:
    """Merge new tickers into the security dimension with a surrogate key, company name and sector."""
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/dim_security", ["ticker"]
    )
    prices = read_table(spark, data_dir, "raw_prices")
    listings = read_table(spark, data_dir, "security_ref")
    for cutoff in cutoffs:
        if load := plan_next_load(table, cutoff, prices):
            merge_securities(
                table, filter_by_ingestion_time(prices, before=cutoff), listings, load
            )
    return table.read().select(
        "ticker", "security_key", "company_name", "sector", "load_no"
    )


def dim_account_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = LOAD_CUTOFFS,
) -> DataFrame:
    """Merge new users and accounts into their dimensions, and return every account with its owner."""
    target_dir = resolve_output_dir(spark, output_dir)
    dim_user = StoredTable(spark, f"{target_dir}/dim_user", ["user_id"])
    dim_account = StoredTable(spark, f"{target_dir}/dim_account", ["account_id"])
    unresolved_table = StoredTable(
        spark, f"{target_dir}/unresolved_accounts", draft=True
    )
    users = read_table(spark, data_dir, "raw_users")
    accounts = read_table(spark, data_dir, "raw_accounts")
    for cutoff in cutoffs:
        if load := plan_next_load(unresolved_table, cutoff, users, accounts):
            merge_users(dim_user, filter_by_ingestion_time(users, before=cutoff))
            merge_accounts(
                dim_account,
                unresolved_table,
                filter_by_ingestion_time(accounts, before=cutoff),
                dim_user.read(),
            )
            unresolved_table.note(load=load)
            unresolved_table.publish()
    return lookup_join(dim_account.read(), dim_user.read(), ["user_key"]).select(
        "account_id",
        "account_key",
        "account_type",
        "opening_balance",
        "user_id",
        "user_key",
        *USER_ATTRIBUTES,
    )
