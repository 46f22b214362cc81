"""Publish current trades and accounts as catalog tables, bucketed identically to join by account without a shuffle."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import holds, present
from tallyhouse.functions.numbers import zero_if_null, sum_money
from tallyhouse.operators.picking import get_latest_versions
from tallyhouse.session import run_together
from tallyhouse.sources.named import publish_table, read_for_grouping
from tallyhouse.sources.raw import filter_by_ingestion_time, read_table
from tallyhouse.sources.scratch import resolve_output_dir

# Published table -> (source landing table, deduplication key). Each table holds the latest version per key.
PUBLISHED_TABLES = {
    "current_trades": ("raw_trades", "trade_id"),
    "current_accounts": ("raw_accounts", "account_id"),
}


def summarise_account_activity(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the trade count, total notional and last trade date for every account in either input."""
    totals = (
        trades.filter(present("account_id"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("trades"),
            sum_money("notional").alias("traded_notional"),
            F.max("trade_date").alias("last_trade_date"),
        )
    )
    return totals.join(
        accounts.withColumn("is_known", F.lit(True)), "account_id", "full"
    ).select(
        "account_id",
        holds(F.col("is_known")).alias("is_known"),
        "user_id",
        "account_type",
        zero_if_null("trades").alias("trades"),
        "traded_notional",
        "last_trade_date",
    )


def catalog_tables_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = (datetime(2026, 6, 1), None),
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish ``current_trades`` and ``current_accounts`` to the catalog, and return each account's activity."""
    base_dir = resolve_output_dir(spark, output_dir)
    prefix = f"{database}." if database else ""

    def publish(name: str, cutoff: datetime | None) -> None:
        source, key = PUBLISHED_TABLES[name]
        current = get_latest_versions(
            filter_by_ingestion_time(
                read_table(spark, data_dir, source), before=cutoff
            ),
            key,
        )
        publish_table(
            current, prefix + name, f"{base_dir}/{name}", ["account_id"], buckets
        )

    for cutoff in cutoffs:
        run_together(
            spark, *[partial(publish, name, cutoff) for name in PUBLISHED_TABLES]
        )
    trades = read_for_grouping(spark, f"{prefix}current_trades")
    accounts = spark.table(f"{prefix}current_accounts")
    return summarise_account_activity(trades, accounts)
