"""Daily OHLCV bars from the trade stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import present
from tallyhouse.operators.joins import semi_join_keys
from tallyhouse.operators.merge import find_existing_versions, upsert_newer
from tallyhouse.sources.partitioning import Partitioning, by_day, by_id, by_month
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    StreamedTable,
    for_each_batch,
)

_BAR_KEY = ("ticker", "trade_date")


def daily_bars(trades: DataFrame) -> DataFrame:
    """Aggregate trades with a price and a positive quantity into daily OHLCV bars, ordering trades by ``trade_id``."""
    valid_trades = trades.filter(present(*_BAR_KEY, "price") & (F.col("quantity") > 0))
    return valid_trades.groupBy(*_BAR_KEY).agg(
        F.min_by("price", "trade_id").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "trade_id").alias("close_price"),
        F.sum("quantity").alias("volume"),
        F.count("*").alias("trades"),
    )


def maintain_daily_bars(
    trades: DataFrame, output_dir: str, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``daily_bars`` and two tables of the latest trade versions, one partitioned by ID and one by bar.

    Highs and lows can't be retracted incrementally, so a correction recomputes both the trade's old and new bars
    from their current trades. New trades are insert-only, so stored trades are rewritten only in partitions that
    contain a superseded version.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        def open_table(name: str, key: list[str], layout: Partitioning) -> StoredTable:
            return StoredTable(
                batch_df.sparkSession,
                f"{output_dir}/{name}",
                key,
                layout,
                batch=batch,
                sort_by=key,
            )

        trades_by_id = open_table("trades_by_id", ["trade_id"], by_id("trade_id"))
        trades_by_bar = open_table(
            "trades_by_bar",
            ["trade_date", "ticker", "trade_id"],
            by_day("trade_date", "ticker"),
        )
        bars = open_table("daily_bars", list(_BAR_KEY), by_month("trade_date"))
        existing = find_existing_versions(
            trades_by_id, batch_df.select(*trades_by_bar.key, "_seq"), F.col("_seq")
        )
        upserted = upsert_newer(trades_by_id, batch_df, F.col("_seq"), known=existing)
        superseded = existing.filter("superseded")
        trades_by_bar.replace(superseded, upserted)
        stale_keys = materialize(
            upserted.select(*_BAR_KEY)
            .union(superseded.select(*_BAR_KEY))
            .dropna()
            .distinct()
        )
        bars.replace(
            stale_keys,
            semi_join_keys(
                daily_bars(trades_by_bar.read_near(stale_keys)), stale_keys, unique=True
            ),
        )

    trade_versions = trades.filter(present("trade_id")).select(
        "trade_id",
        F.upper("ticker").alias("ticker"),
        "trade_date",
        "price",
        "quantity",
        "_seq",
    )
    return for_each_batch(
        trade_versions, process_batch, output_dir, "daily_bars", schedule
    )


def trade_ohlcv_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Build daily open, high, low, close and volume bars from the trade stream, applying corrections."""
    table = StreamedTable("daily_bars", "raw_trades", maintain_daily_bars)
    return table.run(spark, data_dir, output_dir, schedule)
