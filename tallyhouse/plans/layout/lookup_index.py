"""An inverted index from values to blocks, for point lookups on columns outside the table's sort key."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label, present, record
from tallyhouse.operators.intervals import range_endpoints, sweep
from tallyhouse.plans.layout.blocks import to_sortable_value, assign_daily_blocks
from tallyhouse.session import run_together
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.sources.stored import StoredTable

INDEXED_ORDER_COLUMNS = ("customer_id", "product_sku", "order_status")

# If a value appears in at least this percentage of blocks, a full scan is about as fast as an index lookup.
SCATTERED_PCT_THRESHOLD = 20

_MAX_LISTED_BLOCKS = 10_000


def write_index(blocked_df: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """Write one row per ``column_name``, non-null ``lookup_value`` and block containing it, sorted for lookups."""
    value_structs = [
        record(
            column_name=F.lit(name),
            lookup_value=F.col(name).cast("string"),
            point=to_sortable_value(blocked_df, columns, name, F.col(name)),
        )
        for name in columns
    ]
    entries_df = (
        blocked_df.select(F.inline(F.array(*value_structs)), "block")
        .filter(present("lookup_value"))
        .groupBy("column_name", "lookup_value", "point", "block")
        .agg(F.count("*").alias("row_count"))
    )
    return StoredTable(
        blocked_df.sparkSession, path, sort_by=["column_name", "lookup_value"]
    ).overwrite(entries_df)


def lookup_by_index(
    blocked_df: DataFrame, index_df: DataFrame, column: str, value: Any
) -> DataFrame:
    """Return the rows where ``column`` equals ``value``, reading only the blocks listed in the index.

    Block names are collected to the driver and inlined as literals, so Spark can prune files before opening any.
    Falls back to a full scan if the value appears in too many blocks to list.
    """
    entries_df = index_df.filter(
        (F.col("column_name") == column)
        & (F.col("lookup_value") == F.lit(value).cast("string"))
    )
    blocks = [
        block for (block,) in entries_df.select("block").take(_MAX_LISTED_BLOCKS + 1)
    ]
    if len(blocks) > _MAX_LISTED_BLOCKS:
        return blocked_df.filter(F.col(column) == value)
    in_matching_block = F.col("block").isin(blocks) | (
        F.col("block").isNull() & F.lit(None in blocks)
    )
    return blocked_df.filter(in_matching_block & (F.col(column) == value))


def evaluate_index_benefit(index_df: DataFrame, block_count: int) -> DataFrame:
    """Per indexed value, count the blocks containing it and those whose range covers it, and report if the index helps."""
    ranges_df = index_df.groupBy("column_name", "block").agg(
        F.min("point").alias("low"), F.max("point").alias("high")
    )
    occurrences_df = index_df.select(
        "column_name", "point", "row_count", F.lit(1).alias("blocks_holding")
    )
    events_df = occurrences_df.unionByName(
        range_endpoints(ranges_df, ["column_name"]), allowMissingColumns=True
    ).fillna(0)
    value_str = F.coalesce(
        *[
            F.col("point")[name].cast("string")
            for name in index_df.schema["point"].dataType.names
        ]
    )
    blocks_holding = F.col("blocks_holding")
    blocks_in_range = F.col("covering")
    advice = first_matching_label(
        {
            "scattered": blocks_holding * 100 >= block_count * SCATTERED_PCT_THRESHOLD,
            "redundant": blocks_holding == blocks_in_range,
        },
        "index_helps",
    )
    return sweep(events_df, ["column_name"]).select(
        "column_name",
        value_str.alias("lookup_value"),
        "row_count",
        "blocks_holding",
        blocks_in_range.alias("blocks_in_range"),
        advice.alias("advice"),
    )


def lookup_index_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = INDEXED_ORDER_COLUMNS,
) -> DataFrame:
    """Index the time-clustered orders and report the values for which the index outperforms min/max pruning."""
    blocked_df = assign_daily_blocks(
        read_table(spark, data_dir, "raw_orders"), {"clustered": "order_ts"}
    )
    path = f"{resolve_output_dir(spark, output_dir)}/order_lookup_index"
    index_df, block_count = run_together(
        spark,
        lambda: write_index(blocked_df, columns, path),
        blocked_df.select("block").distinct().count,
    )
    return evaluate_index_benefit(index_df, block_count)
