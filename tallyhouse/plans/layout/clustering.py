"""Measure clustering quality and recluster tables."""

import math
from collections.abc import Iterable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import holds
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.numbers import zero_if_null, safe_divide, sum_money
from tallyhouse.operators.intervals import overlaps_and_depths
from tallyhouse.operators.ordered import with_window_measures, position
from tallyhouse.operators.reshape import with_placeholder_rows
from tallyhouse.operators.sizing import estimate_size_bytes
from tallyhouse.operators.skew import stored_row_salt
from tallyhouse.plans.layout.blocks import (
    FILE_LAYOUT,
    compute_block_ranges,
    assign_file_blocks,
    read_orders_with_blocks,
)
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable

# Reclustering is recommended when the average depth or overlap count exceeds its threshold.
MAX_DEPTH, MAX_OVERLAPS = 3, 5

MIN_FILES = 8
TARGET_FILE_BYTES = 128 * 1024**2


def compute_clustering_depth(
    df: DataFrame, columns: Sequence[str], layouts: Iterable[str] = (FILE_LAYOUT,)
) -> DataFrame:
    """Compute clustering depth and block range overlap for each layout and column.

    Perfect clustering has no overlaps and a depth of 1: any value falls within the range of at most one block.
    For a stored table, pass ``assign_file_blocks(table)``.
    """
    keys = ["layout", "column_name"]
    overlap_stats = overlaps_and_depths(
        materialize(compute_block_ranges(df, columns)), keys
    )
    block_count = F.col("copies")
    return (
        with_placeholder_rows(overlap_stats, layout=layouts, column_name=columns)
        .groupBy(*keys)
        .agg(
            zero_if_null(F.sum(block_count)).alias("blocks"),
            safe_divide(
                F.sum(F.col("overlaps") * block_count), F.sum(block_count)
            ).alias("avg_overlaps"),
            safe_divide(F.sum(F.col("depth") * block_count), F.sum(block_count)).alias(
                "avg_depth"
            ),
            F.max("depth").alias("max_depth"),
        )
        .withColumn(
            "needs_recluster",
            holds(
                (F.col("avg_depth") > MAX_DEPTH)
                | (F.col("avg_overlaps") > MAX_OVERLAPS)
            ),
        )
    )


def estimate_file_count(df: DataFrame, min_files: int) -> int:
    """Estimate the number of output files at the target file size, with a lower bound of ``min_files``."""
    return max(min_files, math.ceil(estimate_size_bytes(df) / TARGET_FILE_BYTES))


def open_draft_tables(
    spark: SparkSession, path: str, batch: str | None, **table_kwargs: Any
) -> tuple[StoredTable, StoredTable]:
    """Open drafts of a clustered table and its file manifest: as of before ``batch``, or empty if it is None."""
    table = StoredTable(spark, path, batch=batch, draft=True, **table_kwargs)
    manifest = StoredTable(spark, f"{path}_files", batch=batch, draft=True)
    if batch is None:
        table.start_over()
        manifest.start_over()
    return table, manifest


def validate_layout(
    table: StoredTable, df: DataFrame, cluster_by: Sequence[str]
) -> None:
    """Raise ``ValueError`` if the schema or clustering columns differ from those of the existing table."""
    if table.exists and (table.notes.get("clustered_by"), table.read().dtypes) != (
        list(cluster_by),
        df.dtypes,
    ):
        raise ValueError(
            f"a batch must have the columns of {table.path}, and be clustered by the same ones"
        )


def estimate_append_file_count(
    df: DataFrame, manifest: StoredTable, min_files: int
) -> int:
    """Like ``estimate_file_count``, but capped using existing file row counts to avoid over-splitting a small batch."""
    max_rows_per_file = (
        manifest.read().agg(F.max("row_count")).first()[0] if manifest.exists else None
    )
    file_count = estimate_file_count(df, min_files)
    return (
        min(file_count, df.count() // max_rows_per_file + 1)
        if max_rows_per_file
        else file_count
    )


def validate_and_publish(
    source_df: DataFrame,
    new_files: DataFrame,
    table: StoredTable,
    manifest: StoredTable,
) -> None:
    """Check that the new files match the source row count, then publish the draft table and its manifest."""
    expected = source_df.count()
    actual = new_files.agg(zero_if_null(F.sum("row_count"))).first()[0]
    if actual != expected:
        raise RuntimeError(
            f"the clustered copy has {actual} rows instead of {expected}, and was not published"
        )
    table.publish()
    manifest.publish()


def recluster(
    df: DataFrame,
    path: str,
    key: str,
    file_count: int | None = None,
    options: dict[str, str] | None = None,
    batch: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Range-partition ``df`` by ``key`` and write sorted files of similar size, nulls first.

    Returns the table and its file manifest, which is stored at ``<path>_files``. A skewed key value may span
    consecutive files. Nothing is published unless the output row count matches the input.

    A named ``batch`` is clustered independently and appended, and must match the table's schema and clustering key.
    Reusing the latest batch's name replaces that batch, so reruns are idempotent.
    """
    table, manifest = open_draft_tables(
        df.sparkSession, path, batch, sort_by=[key], options=options
    )
    validate_layout(table, df, [key])
    file_count = file_count or estimate_append_file_count(df, manifest, MIN_FILES)
    partitioned_df = df.withColumn("_salt", stored_row_salt(df)).repartitionByRange(
        file_count, key, "_salt"
    )
    written_df = table.append(partitioned_df.drop("_salt"), clustered_by=[key])
    file_stats = (
        assign_file_blocks(written_df)
        .groupBy(F.col("block").alias("file_path"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(key).alias("least"),
            F.max(key).alias("greatest"),
        )
    )
    # File names contain the range partition index. Sort by length first in case the index exceeds its zero padding.
    numbered_df = with_window_measures(
        file_stats, [], [F.length("file_path"), "file_path"], file_no=position()
    )
    offset = manifest.read().count() if manifest.exists else 0
    validate_and_publish(
        df,
        manifest.append(numbered_df.withColumn("file_no", F.col("file_no") + offset)),
        table,
        manifest,
    )
    return table.read(), manifest.read()


def read_matching_files(spark: SparkSession, path: str, predicate: Column) -> DataFrame:
    """Read only the files of a clustered table whose manifest entry satisfies ``predicate``.

    Pruned files are never opened. Spark's reader would not skip them based on TIMESTAMP_NTZ min/max statistics.
    """
    matching_files = (
        StoredTable(spark, f"{path}_files")
        .read()
        .filter(predicate)
        .select("file_path")
        .collect()
    )
    schema = StructType.fromJson(StoredTable(spark, path).version.schema)
    return spark.read.load(
        [unquote(file_path) for (file_path,) in matching_files], "parquet", schema
    )


def clustering_depth_report(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("order_ts", "customer_id"),
    real_files: bool = False,
) -> DataFrame:
    """Report clustering depth for orders laid out by ingestion time and by order time, or for their physical files."""
    orders, layouts = read_orders_with_blocks(spark, data_dir, real_files)
    return compute_clustering_depth(orders, columns, layouts)


def orders_recluster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_count: int | None = None,
) -> DataFrame:
    """Recluster orders by ``order_ts`` and report daily totals with the range of files each day spans."""
    path = f"{resolve_output_dir(spark, output_dir)}/orders_by_time"
    orders, manifest_df = recluster(
        read_table(spark, data_dir, "raw_orders"), path, "order_ts", file_count
    )
    return (
        assign_file_blocks(orders)
        .groupBy(
            day_of("order_ts").alias("order_day"), F.col("block").alias("file_path")
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum("amount").alias("amount"),
            F.min("order_ts").alias("first_ts"),
            F.max("order_ts").alias("last_ts"),
        )
        .join(manifest_df, "file_path")
        .groupBy("order_day")
        .agg(
            F.sum("orders").alias("row_count"),
            sum_money("amount").alias("amount_total"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.min("file_no").cast("int").alias("first_file"),
            F.max("file_no").cast("int").alias("last_file"),
        )
    )
