"""Point lookups on columns outside a table's sort key.

Min/max pruning is ineffective on these columns because every file spans a wide range of values. Instead, each row group
gets a Parquet Bloom filter per column, which the reader checks for pushed-down equality predicates. If a row group is
fully dictionary-encoded, Parquet checks the dictionary instead. The files remain standard Parquet for any engine.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_of, record
from tallyhouse.functions.dates import in_time_range
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.sizing import rows_scanned
from tallyhouse.plans.layout.clustering import (
    estimate_append_file_count,
    open_draft_tables,
    read_matching_files,
    recluster,
)
from tallyhouse.session import run_together
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.sources.stored import StoredTable, write_tables

MIN_FILES = 50
SEARCH_COLUMNS = ("order_id", "customer_id", "product_sku", "order_status")


@dataclass(frozen=True)
class Lookup:
    """A set of equality filters, with values given as strings, and an optional half-open time range."""

    equals: Mapping[str, str | None]
    since: date | None = None
    before: date | None = None

    def rows(self, spark: SparkSession, path: str, time_column: str) -> DataFrame:
        """Read the matching rows of a searchable table clustered by ``time_column``. A null value matches nothing."""
        table_df = read_matching_files(
            spark,
            path,
            in_time_range("greatest", self.since, None)
            & in_time_range("least", None, self.before),
        )
        typed_values = {
            name: F.lit(value).try_cast(table_df.schema[name].dataType)
            for name, value in self.equals.items()
        }
        is_equal = all_of(F.col(name) == value for name, value in typed_values.items())
        return table_df.filter(
            is_equal & in_time_range(time_column, self.since, self.before)
        )


ORDER_LOOKUPS = {
    "customer": Lookup({"customer_id": "1042"}),
    "sku": Lookup({"product_sku": "P-0000099"}),
    "order": Lookup({"order_id": "7000000042"}),
    "cancelled": Lookup({"order_status": "cancelled"}),
    "customer_june": Lookup(
        {"customer_id": "1042"}, date(2026, 6, 1), date(2026, 7, 1)
    ),
}


def write_searchable_table(
    df: DataFrame,
    path: str,
    cluster_by: str,
    columns: Sequence[str],
    file_count: int | None = None,
    false_positive_rate: float = 0.001,
    batch: str | None = None,
) -> DataFrame:
    """Write ``df`` clustered by ``cluster_by`` with Bloom filters on ``columns``, and return the table.

    A lookup reads roughly ``false_positive_rate`` of the row groups that lack its value. Storage overhead is recorded
    in ``<path>_storage``. A named ``batch`` is appended, as in ``recluster``, and gets its own row in that table.
    """
    spark = df.sparkSession
    _, manifest = open_draft_tables(spark, path, batch)
    file_count = file_count or estimate_append_file_count(df, manifest, MIN_FILES)
    total_rows, *distinct_counts = df.agg(
        F.count("*"), *map(F.approx_count_distinct, columns)
    ).first()
    options = {}
    for name, ndv in zip(columns, distinct_counts, strict=True):
        options[f"parquet.bloom.filter.enabled#{name}"] = "true"
        options[f"parquet.bloom.filter.expected.ndv#{name}"] = str(
            min(ndv, math.ceil(total_rows / file_count)) + 1
        )
        options[f"parquet.bloom.filter.fpp#{name}"] = str(false_positive_rate)
    # Parquet's default size limit would saturate the Bloom filter of a large row group, so it would prune nothing.
    options["parquet.bloom.filter.max.bytes"] = str(32 * 1024**2)
    table_df, _ = recluster(df, path, cluster_by, file_count, options, batch)
    storage_table = StoredTable(spark, f"{path}_storage", batch=batch)
    if batch is None:
        storage_table.start_over()
    storage_table.append(measure_index_storage(StoredTable(spark, path)))
    return table_df


def measure_index_storage(table: StoredTable) -> DataFrame:
    """Measure the latest write's ``total_bytes`` and the ``index_bytes`` used by its Bloom filters and page indexes."""

    @F.arrow_udf("bigint")
    def sum_data_bytes(footers: pa.Array) -> pa.Array:
        file_metadata = (
            pq.read_metadata(pa.BufferReader(footer.as_buffer())).to_dict()
            for footer in footers
        )
        chunks_by_file = (
            [chunk for group in metadata["row_groups"] for chunk in group["columns"]]
            for metadata in file_metadata
        )
        return pa.array(
            [
                sum(chunk["total_compressed_size"] for chunk in chunks)
                for chunks in chunks_by_file
            ],
            pa.int64(),
        )

    # Parquet file layout: 4-byte magic number, data, indexes, footer, 4-byte little-endian footer length, magic number.
    footer_length = F.conv(
        F.hex(
            F.concat(*[F.substring("content", -offset, 1) for offset in (5, 6, 7, 8)])
        ),
        16,
        10,
    )
    tail_length = footer_length.cast("int") + 8
    files_df = table.spark.read.load(
        f"{table.path}/{max(table.version.folders)}", "binaryFile"
    )
    footers_df = files_df.select(
        "length", F.substring("content", -tail_length, tail_length).alias("footer")
    )
    index_bytes = F.sum(
        F.col("length") - 4 - sum_data_bytes("footer") - F.length("footer")
    )
    sizes_df = footers_df.agg(
        F.count("*").alias("files"),
        F.sum("length").alias("total_bytes"),
        index_bytes.alias("index_bytes"),
    )
    return sizes_df.withColumn(
        "extra_pct", percent("index_bytes", F.col("total_bytes") - F.col("index_bytes"))
    )


def run_lookups(
    table_df: DataFrame, scans: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Union the filtered scans, labeled by ``probe``, and write the number of rows each one read to ``lookup_costs``."""
    if not scans:
        raise ValueError("give at least one lookup")
    spark = table_df.sparkSession
    total_rows, *scanned_counts = run_together(
        spark, table_df.count, *[partial(rows_scanned, df) for df in scans.values()]
    )
    costs = [
        record(
            probe=F.lit(probe),
            rows_read=F.lit(rows_read).cast("bigint"),
            table_rows=F.lit(total_rows).cast("bigint"),
        )
        for probe, rows_read in zip(scans, scanned_counts, strict=True)
    ]
    write_tables(
        output_dir,
        lookup_costs=spark.range(0, 1, 1, 1).select(F.inline(F.array(*costs))),
    )
    return union_all(
        df.select(F.lit(probe).alias("probe"), "*") for probe, df in scans.items()
    )


def orders_point_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookups: Mapping[str, Lookup] = ORDER_LOOKUPS,
    reuse_copy: bool = False,
) -> DataFrame:
    """Write a copy of the orders with Bloom filters on ID, customer, product and status, and run lookups against it.

    With ``reuse_copy``, query a previous run's copy as is, without reading the raw table.
    """
    output_root = resolve_output_dir(spark, output_dir)
    path = f"{output_root}/searchable_orders"
    if not reuse_copy:
        write_searchable_table(
            read_table(spark, data_dir, "raw_orders"), path, "order_ts", SEARCH_COLUMNS
        )
    scans = {
        probe: lookup.rows(spark, path, "order_ts") for probe, lookup in lookups.items()
    }
    matches_df = run_lookups(StoredTable(spark, path).read(), scans, output_root)
    output_columns = (
        "order_id",
        "customer_id",
        "order_ts",
        "order_status",
        "amount",
        "product_sku",
    )
    counts_df = matches_df.groupBy(
        "probe", F.col("_seq").alias("row_seq"), *output_columns
    ).agg(F.count("*").alias("copies"))
    return counts_df.select("probe", "row_seq", "copies", *output_columns)
