"""Split-adjusted price history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clock import AS_OF
from tallyhouse.operators.joins import key_join
from tallyhouse.plans.markets.prices import corporate_actions, read_closes
from tallyhouse.sources.raw import read_table


def adjust_for_splits(
    closes: DataFrame, listings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Adjust each close and volume by the cumulative split factor, preserving close times volume.

    A split applies to prices before its ex-date. Splits with an ex-date after ``as_of`` are ignored.
    """
    effective_splits = F.filter(
        corporate_actions("SPLIT"),
        lambda split: split.ex_date <= (as_of or AS_OF).date(),
    )
    splits = listings.select("ticker", effective_splits.alias("splits")).filter(
        F.size("splits") > 0
    )

    def apply_split(acc: Column, split: Column) -> Column:
        return F.when(
            split.ex_date > F.col("price_date"), acc * split.amount
        ).otherwise(acc)

    split_factor = F.coalesce(
        F.aggregate("splits", F.lit(1.0), apply_split), F.lit(1.0)
    )
    return (
        key_join(closes, splits, ["ticker"], "left")
        .withColumn("split_factor", split_factor)
        .select(
            "ticker",
            "price_date",
            "close_price",
            "split_factor",
            (F.col("close_price") / F.col("split_factor")).alias("adjusted_close"),
            (F.col("volume") * F.col("split_factor")).alias("adjusted_volume"),
        )
    )


def split_adjusted_prices(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return price and volume history adjusted for subsequent splits and reverse splits."""
    return adjust_for_splits(
        read_closes(spark, data_dir, as_of),
        read_table(spark, data_dir, "security_ref"),
        as_of,
    )
