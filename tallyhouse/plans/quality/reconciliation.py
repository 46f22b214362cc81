"""Reconciliation of the main and backup price feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label, present, record
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.reshape import with_placeholder_rows
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import write_tables

FEEDS = {"main": "main_feed", "backup": "backup_feed"}


def _break_conditions() -> dict[str, Column]:
    return {
        "missing_in_main": F.col("main").isNull(),
        "missing_in_backup": F.col("backup").isNull(),
        "close_mismatch": ~F.col("main.close").eqNullSafe(F.col("backup.close")),
        "volume_mismatch": ~F.col("main.volume").eqNullSafe(F.col("backup.volume")),
    }


def reconcile_feeds(prices_df: DataFrame) -> DataFrame:
    """Return each feed's latest quote and any ``break_type`` per ticker and date, for tickers in the backup feed.

    A single aggregation selects both feeds' quotes, avoiding two deduplications and a full outer join.
    """
    quote = record(
        close=F.when(is_finite("close_price"), F.col("close_price")),
        volume=F.col("volume"),
    )
    seq_by_side = {
        side: F.when(F.col("_source") == feed, F.col("_seq"))
        for side, feed in FEEDS.items()
    }
    ticker_in_backup = F.bool_or(present("backup")).over(Window.partitionBy("ticker"))
    return (
        prices_df.filter(
            present("ticker", "price_date") & F.col("_source").isin(*FEEDS.values())
        )
        .groupBy(F.upper("ticker").alias("ticker"), "price_date")
        .agg(*[F.max_by(quote, seq).alias(side) for side, seq in seq_by_side.items()])
        .withColumn("is_covered", ticker_in_backup)
        .filter("is_covered")
        .select(
            "ticker",
            "price_date",
            first_matching_label(_break_conditions()).alias("break_type"),
            *FEEDS,
        )
    )


def feed_totals(reconciled_df: DataFrame) -> DataFrame:
    """Return the compared row count and total volume for each feed."""
    quotes = F.array(
        *[record(source=F.lit(feed), quote=F.col(side)) for side, feed in FEEDS.items()]
    )
    by_feed = with_placeholder_rows(
        reconciled_df.select(F.inline(quotes)), source=FEEDS.values()
    ).groupBy("source")
    return by_feed.agg(
        F.count("quote").alias("row_count"), F.sum("quote.volume").alias("volume")
    )


def price_feed_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the reconciliation breaks between the two price feeds, and write ``feed_totals`` and ``break_counts``."""
    reconciled_df = materialize(
        reconcile_feeds(read_table(spark, data_dir, "raw_prices"))
    )
    breaks_df = reconciled_df.filter(present("break_type"))
    by_type = with_placeholder_rows(breaks_df, break_type=_break_conditions()).groupBy(
        "break_type"
    )
    write_tables(
        resolve_output_dir(spark, output_dir),
        feed_totals=feed_totals(reconciled_df),
        break_counts=by_type.agg(F.count("ticker").alias("breaks")),
    )
    quote_cols = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in ("close", "volume")
        for side in FEEDS
    ]
    return breaks_df.select("ticker", "price_date", "break_type", *quote_cols)
