"""Publish results to the session catalog so that they can be queried by name in SQL.

Tables are external, with one folder per published version. Each version is built as a staging table and renamed to the
target only once complete. As a result, a failed publish changes nothing, running queries keep their files, and a table
can be rebuilt from its own data. Table names last as long as the catalog: one session for Spark's in-memory catalog.
Each version stores its DDL next to its data files, so a later session can reattach it with its bucketing intact.
"""

import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched
from statistics import median

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources import files
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.stored import FORMAT_OPTIONS, StoredTable

_DEFINITION_FILE = "_definition.sql"
_HOT_BUCKET_FACTOR = 4
_PARTITIONS_PER_STATEMENT = 500


def publish_table(
    rows: DataFrame,
    name: str,
    location: str,
    bucket_by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Create or replace the table ``name`` from ``rows``, in a new folder under ``location``, and return it.

    Tables with the same ``bucket_by`` columns and number of ``buckets`` (default: the session's shuffle partition
    count) can be joined and grouped on those columns without a shuffle.
    """
    spark = rows.sparkSession
    writer = rows.write
    storage_ddl = "USING parquet"
    if bucket_by:
        buckets = buckets or get_shuffle_partitions(rows)
        quoted_cols = [f"`{column.replace('`', '``')}`" for column in bucket_by]
        # Shuffling and bucketing use the same hash, so each bucket is one file unless it is too large for one task.
        writer = (
            rows.hint("rebalance", buckets, *quoted_cols)
            .write.bucketBy(buckets, *bucket_by)
            .sortBy(*bucket_by)
        )
        cols_sql = ", ".join(quoted_cols)
        storage_ddl += (
            f" CLUSTERED BY ({cols_sql}) SORTED BY ({cols_sql}) INTO {buckets} BUCKETS"
        )
    with _replace_via_staging(spark, name) as staging_table:
        folder = f"{location}/{files.next_folder_number(spark, location)}"
        writer.saveAsTable(
            staging_table, "parquet", path=files.qualify_path(spark, folder)
        )
        files.create_text_atomic(
            spark,
            f"{folder}/{_DEFINITION_FILE}",
            f"({spark.table(staging_table).schema.toDDL()}) {storage_ddl}",
        )
    return spark.table(name)


def attach_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register the latest complete version under ``location`` in the catalog as ``name``, without copying data."""
    ddl_paths = files.glob_paths(spark, f"{location}/*/{_DEFINITION_FILE}")
    if not ddl_paths:
        raise FileNotFoundError(f"no table has been published at {location}")
    latest_path = max(ddl_paths)
    with _replace_via_staging(spark, name) as staging_table:
        folder = latest_path.removesuffix(f"/{_DEFINITION_FILE}")
        spark.sql(
            f"CREATE TABLE {staging_table} {files.read_text(spark, latest_path)} LOCATION {_quote_sql_string(folder)}"
        )
    return spark.table(name)


@contextmanager
def bucketed(rows: DataFrame, by: Sequence[str]) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary bucketed table in shared scratch storage, for repeated joins without a shuffle."""
    spark = rows.sparkSession
    name = f"scratch_{uuid.uuid4().hex}"
    try:
        yield publish_table(rows, name, create_scratch_dir(spark), by)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def register_stored_table(table: StoredTable, name: str) -> DataFrame:
    """Register a stored table's current version in the catalog without copying data, and return it.

    Its partitions are registered too, which enables partition pruning. An extra partition column, ``_write``,
    holds the number of the write that produced each file.
    """
    spark, version = table.spark, table.version
    write_numbers = {write: number for number, write in enumerate(version.writes)}
    partition_cols = [*version.partition_by, "_write"]
    schema = table.read().schema.toDDL()
    options = ", ".join(
        f"{option} {_quote_sql_string(value)}"
        for option, value in FORMAT_OPTIONS[version.file_format].items()
    )
    with _replace_via_staging(spark, name) as staging_table:
        spark.sql(
            f"CREATE TABLE {staging_table} ({schema}) USING {version.file_format} {options and f'OPTIONS ({options})'} "
            f"PARTITIONED BY ({', '.join(f'{column} int' for column in partition_cols)}) "
            f"LOCATION {_quote_sql_string(root := files.qualify_path(spark, table.path))}"
        )
        for partition_batch in batched(
            version.folders.items(), _PARTITIONS_PER_STATEMENT
        ):
            clauses = []
            for folder, partition in partition_batch:
                values = (
                    *partition,
                    write_numbers[folder.rsplit("/", len(partition))[0]],
                )
                spec = ", ".join(map("{} = {}".format, partition_cols, values))
                clauses.append(
                    f"PARTITION ({spec}) LOCATION {_quote_sql_string(f'{root}/{folder}')}"
                )
            spark.sql(f"ALTER TABLE {staging_table} ADD {' '.join(clauses)}")
    return spark.table(name)


def read_for_grouping(spark: SparkSession, name: str) -> DataFrame:
    """Read a bucketed table for aggregation on its bucket columns, bypassing bucketing if it is skewed.

    A bucketed scan reads each bucket in one task. If a hot key has made one bucket many times larger than the others,
    the files are read as plain Parquet instead, and only each task's partial aggregates are shuffled.
    """
    df = spark.table(name)
    paths = df.inputFiles()
    files_per_bucket = Counter(
        re.findall(r"_(\d+)\.c\d+\.[^/\n]*$", "\n".join(paths), re.MULTILINE)
    ).values()
    if files_per_bucket and max(files_per_bucket) > _HOT_BUCKET_FACTOR * median(
        files_per_bucket
    ):
        return spark.read.schema(df.schema).parquet(paths[0].rpartition("/")[0])
    return df


@contextmanager
def _replace_via_staging(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield the name of a staging table for the caller to create, then replace ``name`` with it on success."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is not an external table, so replacing it could destroy data"
        )
    staging_table = f"{name}_draft_{uuid.uuid4().hex}"
    yield staging_table
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
