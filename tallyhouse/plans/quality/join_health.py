"""Pre-join diagnostics: fan-out, join key skew and cardinality estimates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present, record
from tallyhouse.functions.numbers import zero_if_null, safe_divide, sum_money
from tallyhouse.functions.trading import is_buy
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.raw import RawTables, read_table
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class JoinSpec:
    """A left outer join and the left table's measure column to sum after joining."""

    name: str
    left: str
    left_key: str
    right: str
    right_key: str
    measure: str


COMMON_JOINS = (
    JoinSpec(
        "orders_users", "raw_orders", "customer_id", "raw_users", "user_id", "amount"
    ),
    JoinSpec(
        "trades_accounts",
        "raw_trades",
        "account_id",
        "raw_accounts",
        "account_id",
        "notional",
    ),
    JoinSpec(
        "trades_prices", "raw_trades", "ticker", "raw_prices", "ticker", "notional"
    ),
)
COMMON_KEYS = (
    "raw_trades.account_id",
    "raw_trades.ticker",
    "raw_orders.customer_id",
    "query_history.query_hash",
)


def predict_fanout(tables: Mapping[str, DataFrame], spec: JoinSpec) -> DataFrame:
    """Compute a join's row count and measure total from per-key row counts, without running the join."""
    left_df = tables[spec.left].select(
        F.col(spec.left_key).alias("key"), F.lit(True).alias("is_left"), spec.measure
    )
    right_df = tables[spec.right].select(spec.right_key, F.lit(False), F.lit(None))
    key_stats_df = (
        left_df.union(right_df)
        .groupBy("key")
        .agg(
            F.count_if("is_left").alias("left_rows"),
            F.count_if(~F.col("is_left")).alias("right_rows"),
            F.sum(spec.measure).alias("amount"),
        )
    )
    multiplier = F.when(present("key"), F.greatest("right_rows", F.lit(1))).otherwise(1)
    totals_df = key_stats_df.agg(
        F.lit(spec.name).alias("join_name"),
        zero_if_null(F.sum("left_rows")).alias("left_rows"),
        zero_if_null(F.sum("right_rows")).alias("right_rows"),
        zero_if_null(F.sum(F.col("left_rows") * multiplier)).alias("joined_rows"),
        sum_money(F.col("amount") * multiplier).alias("joined_sum"),
        sum_money("amount").alias("safe_sum"),
        F.count_if((F.col("left_rows") > 0) & (multiplier > 1)).alias(
            "multiplying_keys"
        ),
    )
    fanout = safe_divide("joined_rows", "left_rows")
    return totals_df.withColumns(
        {"fanout": fanout, "cross_share": safe_divide(fanout, "right_rows")}
    )


def count_key_frequencies(tables: Mapping[str, DataFrame], key_name: str) -> DataFrame:
    """Count rows per key value, including null. ``key_name`` has the form ``table.column``."""
    table_name, col_name = key_name.split(".")
    counts_df = (
        tables[table_name].groupBy(col_name).agg(F.count("*").alias("row_count"))
    )
    return counts_df.select(
        F.lit(key_name).alias("key_name"),
        F.col(col_name).cast("string").alias("key_value"),
        "row_count",
    )


def find_hot_keys(frequencies_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each key's ``top_n`` most frequent values, with its median and 99th-percentile frequencies."""
    # N rows have at most about sqrt(2N) distinct counts, so exact percentiles of the counts need little memory.
    stats_df = frequencies_df.groupBy("key_name").agg(
        F.sum("row_count").alias("table_rows"),
        F.percentile("row_count", [0.5, 0.99]).alias("percentiles"),
    )
    sort_order = [F.desc("row_count"), F.asc_nulls_last("key_value")]
    median = F.col("percentiles")[0]
    p99 = F.col("percentiles")[1]
    return (
        top_n_per_group(frequencies_df, ["key_name"], sort_order, top_n, "hot_rank")
        .join(stats_df, "key_name")
        .select(
            "key_name",
            "hot_rank",
            "key_value",
            "row_count",
            safe_divide("row_count", "table_rows").alias("row_share"),
            median.alias("median_rows"),
            p99.alias("p99_rows"),
            safe_divide("row_count", median).alias("skew_ratio"),
        )
    )


def estimate_from_sample(
    df: DataFrame, filters: Mapping[str, Column], fraction: float, seed: int
) -> DataFrame:
    """Return the sampled, estimated and actual row counts for each filter, using a single Bernoulli sample."""
    filter_counts = [
        record(
            filter_name=F.lit(name),
            sampled_rows=F.count_if(predicate & F.col("_sampled")),
            estimated_rows=F.round(
                F.count_if(predicate & F.col("_sampled")) / fraction
            ).cast("bigint"),
            actual_rows=F.count_if(predicate),
        )
        for name, predicate in filters.items()
    ]
    flagged_df = df.withColumn("_sampled", F.rand(seed) < fraction)
    return flagged_df.agg(F.array(*filter_counts).alias("tallies")).select(
        F.inline("tallies")
    )


def join_fanout_check(
    spark: SparkSession, data_dir: str, joins: Sequence[JoinSpec] = COMMON_JOINS
) -> DataFrame:
    """Report how much duplicate join keys would inflate row counts and sums compared with a deduplicated join."""
    return union_all(predict_fanout(RawTables(spark, data_dir), spec) for spec in joins)


def join_key_skew_report(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = COMMON_KEYS,
    top_n: int = 10,
) -> DataFrame:
    """Report the most frequent values of each join key and their skew relative to the median frequency."""
    return find_hot_keys(
        materialize(
            union_all(
                count_key_frequencies(RawTables(spark, data_dir), key) for key in keys
            )
        ),
        top_n,
    )


def sampled_row_estimates(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Compare sample-based row count estimates with actual counts for typical trade filters."""
    filters = {
        "all": F.lit(True),
        "buys": is_buy(),
        "june": F.col("trade_date").between("2026-06-01", "2026-06-30"),
        "large": F.col("notional") > 10_000,
    }
    return estimate_from_sample(
        read_table(spark, data_dir, "raw_trades"), filters, fraction, seed
    )
