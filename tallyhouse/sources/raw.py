"""Readers for the raw tables, each stored as a Parquet file or folder named ``<table>.parquet`` in one data folder."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import in_time_range
from tallyhouse.operators.sizing import spread
from tallyhouse.session import run_together
from tallyhouse.sources.schemas import SCHEMAS


class SourceError(RuntimeError):
    """Raised when a raw table is unreadable or is missing declared columns."""


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


class RawTables(Mapping[str, DataFrame]):
    """Lazy mapping of table names to DataFrames for a data folder. Only the tables accessed need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, table)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def read_validated_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Read several tables, failing fast on missing columns that would otherwise be read as nulls."""
    return run_together(
        spark,
        *[partial(_read_validated_table, spark, data_dir, table) for table in tables],
    )


def _read_validated_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = get_table_path(data_dir, table)
    try:
        actual_cols = spark.read.parquet(path).columns
    except (PySparkException, Py4JJavaError) as error:
        raise SourceError(f"cannot read {table} at {path}") from error
    missing_cols = [
        name
        for name in StructType.fromDDL(SCHEMAS[table]).names
        if name not in actual_cols
    ]
    if missing_cols:
        raise SourceError(
            f"{table} at {path} lacks the columns {', '.join(missing_cols)}"
        )
    return read_table(spark, data_dir, table)


def read_payloads(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read raw payloads of the given kinds, distributed across the cluster for parallel parsing."""
    return spread(
        read_table(spark, data_dir, "raw_payloads").filter(
            F.col("payload_kind").isin(*kinds)
        )
    )


def extract_log_records(
    account_log: DataFrame, record_type: str, struct_col: str
) -> DataFrame:
    """Filter the account log to one record type and flatten ``struct_col`` into top-level columns."""
    records_df = account_log.filter(F.col("record_type") == record_type)
    return records_df.select("logged_at", "entity_name", f"{struct_col}.*")


def filter_by_ingestion_time(
    df: DataFrame, *, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Filter a landing table to rows ingested in ``[since, before)``. Both bounds are optional."""
    return df.filter(in_time_range("_ingested_at", since, before))


def pair_with_ingestion_cutoffs(
    refresh_times: Sequence[datetime],
) -> list[tuple[datetime, datetime | None]]:
    """Pair each refresh time with its ingestion cutoff: the time itself, or None (all rows) for the last refresh."""
    return [*((time, time) for time in refresh_times[:-1]), (refresh_times[-1], None)]
