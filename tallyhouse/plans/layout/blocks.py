"""Assign rows to a storage ``layout`` and ``block``.

A block is the unit of data skipping. The reports accept either a table's physical files or a simulated layout,
so a candidate layout can be evaluated without writing it first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present, record
from tallyhouse.functions.dates import day_of
from tallyhouse.sources.raw import read_table

# Simulated layouts for the orders table, each with one block per date of the given column.
ORDER_LAYOUTS = {"arrival": "_ingested_at", "clustered": "order_ts"}
FILE_LAYOUT = "files"


def assign_daily_blocks(df: DataFrame, layouts: Mapping[str, str]) -> DataFrame:
    """Emit each row once per layout, using the date of that layout's column as its block. Null dates share a block."""
    assignments = [
        record(layout=F.lit(name), block=day_of(timestamp_col))
        for name, timestamp_col in layouts.items()
    ]
    return df.select("*", F.inline(F.array(*assignments)))


def assign_file_blocks(scan_df: DataFrame) -> DataFrame:
    """Assign each row of a file scan to a block identified by its source file path."""
    return scan_df.withColumns(
        {"layout": F.lit(FILE_LAYOUT), "block": F.col("_metadata.file_path")}
    )


def read_orders_with_blocks(
    spark: SparkSession, data_dir: str, real_files: bool
) -> tuple[DataFrame, list[str]]:
    """Return the orders with blocks assigned by physical file or by both daily layouts, plus the layout names."""
    orders = read_table(spark, data_dir, "raw_orders")
    if real_files:
        return assign_file_blocks(orders), [FILE_LAYOUT]
    return assign_daily_blocks(orders, ORDER_LAYOUTS), list(ORDER_LAYOUTS)


def to_sortable_value(
    df: DataFrame, columns: Sequence[str], name: str, value: Column
) -> Column:
    """Wrap a value of column ``name`` in a struct type shared by all ``columns``, preserving its native sort order."""
    fields = {
        field: (value if field == name else F.lit(None)).cast(df.schema[field].dataType)
        for field in columns
    }
    return F.when(present(value), record(**fields))


def compute_block_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the min (``low``) and max (``high``) per block and ``column_name``, omitting all-null ranges."""
    ranges = [
        record(
            column_name=F.lit(name),
            low=to_sortable_value(df, columns, name, F.min(name)),
            high=to_sortable_value(df, columns, name, F.max(name)),
        )
        for name in columns
    ]
    block_stats = df.groupBy("layout", "block").agg(F.array(*ranges).alias("ranges"))
    return block_stats.select("layout", "block", F.inline("ranges")).filter(
        present("low")
    )
