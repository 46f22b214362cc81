"""Multi-column clustering, so that a filter on any one clustering column skips most files.

Sorting only enables data skipping on the leading column. With a Hilbert curve over two columns, a value of either
column falls within the min/max range of about sqrt(N) of the N files.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, all_of, column, present, record
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.numbers import safe_divide, sum_money
from tallyhouse.operators.ordered import with_window_measures, running_sum
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.skew import stored_row_salt
from tallyhouse.plans.layout.clustering import (
    estimate_append_file_count,
    open_draft_tables,
    validate_and_publish,
    read_matching_files,
    validate_layout,
)
from tallyhouse.plans.layout.hilbert import hilbert_position
from tallyhouse.session import run_together, settings
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import write_tables

MIN_FILES = 64

# Filters evaluated by the report. Each is on a non-decreasing function of one clustering column.
ORDER_FILTERS = {
    "order_day": ("order_ts", day_of),
    "customer_id": ("customer_id", column),
}

_WRITE_SETTINGS = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": 1000,
    # Spark's default encoding for timezone-aware timestamps (INT96) has no min/max statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def cluster_by_hilbert_curve(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    file_count: int | None = None,
    batch: str | None = None,
    **notes: Any,
) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` as similarly sized files, each covering a narrow range of every clustering column.

    Returns the table and its file manifest, which is written last to ``<path>_files`` along with ``notes``.
    Nothing is published unless the row counts match. A named ``batch`` is appended, as in ``recluster``.
    """
    if len(set(columns)) < 2:
        raise ValueError("a curve needs two or more columns; for one, use recluster")
    spark = df.sparkSession
    table, manifest = open_draft_tables(spark, path, batch)
    validate_layout(table, df, columns)
    salted_df = df.withColumn("_salt", stored_row_salt(df))
    indexed_df = salted_df.withColumn(
        "_place", hilbert_position(df, columns, F.col("_salt"))
    )
    partitioned_df = indexed_df.repartitionByRange(
        file_count or estimate_append_file_count(df, manifest, MIN_FILES),
        "_place",
        "_salt",
    )
    with settings(spark, _WRITE_SETTINGS):
        written_df = table.append(
            partitioned_df.sortWithinPartitions("_place").drop("_place", "_salt"),
            clustered_by=columns,
        )
    new_files_df = manifest.append(
        compute_file_ranges(written_df, F.col("_metadata.file_path"), columns), **notes
    )
    validate_and_publish(df, new_files_df, table, manifest)
    return table.read(), manifest.read()


def read_within_ranges(
    spark: SparkSession, path: str, ranges: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Read the rows within inclusive ranges of clustering columns, scanning only files that overlap every range."""
    min_values = F.col("least")
    max_values = F.col("greatest")
    overlaps = all_of(
        (min_values[name] <= high) & (max_values[name] >= low)
        for name, (low, high) in ranges.items()
    )
    is_in_range = all_of(
        F.col(name).between(*bounds) for name, bounds in ranges.items()
    )
    return read_matching_files(spark, path, overlaps).filter(is_in_range)


def read_between(
    spark: SparkSession, path: str, column_name: str, low: Column, high: Column
) -> DataFrame:
    """Read the rows with a clustering column between ``low`` and ``high`` inclusive, scanning only overlapping files."""
    return read_within_ranges(spark, path, {column_name: (low, high)})


def compute_file_ranges(
    df: DataFrame, file_column: ColumnOrName, columns: Sequence[str]
) -> DataFrame:
    """Return each file's ``row_count`` and its per-column min and max as the ``least`` and ``greatest`` structs."""
    return df.groupBy(column(file_column).alias("file_path")).agg(
        F.count("*").alias("row_count"),
        record(**{name: F.min(name) for name in columns}).alias("least"),
        record(**{name: F.max(name) for name in columns}).alias("greatest"),
    )


def simulate_sorted_file_ranges(
    df: DataFrame, columns: Sequence[str], file_count: int
) -> DataFrame:
    """Simulate ``compute_file_ranges`` for a table sorted by the first column alone. Only ``columns`` are shuffled."""
    partitioned_df = df.select(*columns).repartitionByRange(file_count, columns[0])
    return materialize(
        compute_file_ranges(
            partitioned_df.withColumn("_file", F.spark_partition_id()), "_file", columns
        )
    )


def with_matching_file_counts(
    values_df: DataFrame,
    layouts: Mapping[str, DataFrame],
    column_name: str,
    transform: Callable[[ColumnOrName], Column] = column,
) -> DataFrame:
    """Add a column named after each layout, counting the files whose min/max range covers each distinct ``value``.

    Values are derived from ``column_name``. A single sweep-line pass over values and range endpoints avoids a join.
    """
    events_df = values_df.withColumn("turn", F.lit(0))
    for layout, files_df in layouts.items():
        for bound, delta in (("least", 1), ("greatest", -1)):
            endpoints_df = files_df.select(
                transform(F.col(bound)[column_name]), F.lit(-delta), F.lit(delta)
            ).toDF("value", "turn", layout)
            events_df = events_df.unionByName(
                endpoints_df.filter(present("value")), allowMissingColumns=True
            )
    running_counts_df = with_window_measures(
        events_df,
        [],
        ["value", "turn"],
        **{f"in_{layout}": running_sum(layout) for layout in layouts},
    )
    count_columns = [F.col(f"in_{layout}").alias(layout) for layout in layouts]
    return running_counts_df.filter("turn = 0").select(
        *values_df.columns, *count_columns
    )


def skipped_shares(report_df: DataFrame, file_counts: Mapping[str, int]) -> DataFrame:
    """Return the average fraction of files skipped by an equality filter, per column and layout."""
    layout_stats = [
        record(
            layout=F.lit(layout),
            skipped_share=1 - safe_divide(F.avg(layout), F.lit(file_count)),
        )
        for layout, file_count in file_counts.items()
    ]
    averages_df = report_df.groupBy("column_name").agg(
        F.array(*layout_stats).alias("layouts")
    )
    return averages_df.select("column_name", F.inline("layouts"))


def orders_multikey_cluster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_count: int | None = None,
) -> DataFrame:
    """Cluster orders by time and customer, and count the candidate files for each day and each customer.

    The ``skipped_shares`` output compares this layout with one sorted by time alone.
    """
    output_root = resolve_output_dir(spark, output_dir)
    columns = [name for name, _ in ORDER_FILTERS.values()]
    source_df = read_table(spark, data_dir, "raw_orders")
    orders_df, files_df = cluster_by_hilbert_curve(
        source_df, f"{output_root}/orders_by_time_and_customer", columns, file_count
    )
    layouts = {
        "curve": files_df,
        "time_only": simulate_sorted_file_ranges(
            source_df, columns, max(files_df.count(), 1)
        ),
    }
    file_counts = {layout: ranges_df.count() for layout, ranges_df in layouts.items()}

    def evaluate_filter(label: str) -> DataFrame:
        column_name, transform = ORDER_FILTERS[label]
        by_value = orders_df.filter(present(column_name)).groupBy(
            transform(column_name).alias("value")
        )
        totals_df = by_value.agg(
            F.count("*").alias("row_count"), sum_money("amount").alias("amount_total")
        )
        counts_df = with_matching_file_counts(
            totals_df, layouts, column_name, transform
        )
        labeled_df = counts_df.selectExpr(
            f"'{label}' AS column_name", "string(value) AS filter_value", "*"
        )
        return materialize(labeled_df.drop("value"))

    report_df = union_all(
        run_together(
            spark, *[partial(evaluate_filter, label) for label in ORDER_FILTERS]
        )
    )
    write_tables(output_root, skipped_shares=skipped_shares(report_df, file_counts))
    files_total = F.lit(file_counts["curve"]).cast("bigint")
    return (
        report_df.drop("time_only")
        .withColumnRenamed("curve", "files_in_range")
        .withColumn("files_total", files_total)
    )
