"""Helpers shared by the tests."""

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import settings
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.stored import StoredTable

# Disable automatic broadcast joins and partition coalescing so small inputs get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Spark config overrides for each test dataset: the sample tables, their dirty copy, and empty tables.
DATASET_CONFS = {"sample": {}, "rough": LARGE_DATA_CONF, "empty": {}}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the raw tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return connection


def _to_spark_type_name(duckdb_type: Any) -> str:
    name = str(duckdb_type).lower()
    return (
        f"array<{_to_spark_type_name(name[:-2])}>"
        if name.endswith("[]")
        else _SPARK_TYPE_NAMES.get(name, name)
    )


def _sort_key(row: Sequence[Any], float_indices: set[int]) -> tuple:
    """Return a sort key with float columns last, so that rounding error can't misalign the rows being compared."""
    column_order = sorted(range(len(row)), key=lambda index: index in float_indices)
    return tuple((row[index] is not None, row[index]) for index in column_order)


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: Sequence[Sequence], expected: Sequence[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order: floats within the tolerance, all other values exactly."""
    float_indices = {
        index
        for row in (*actual, *expected)
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: _sort_key(row, float_indices))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str | Path, tolerance: float = 1e-9
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the reference SQL run in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_dtypes = list(
        zip(expected.columns, map(_to_spark_type_name, expected.types), strict=True)
    )
    assert (
        result.dtypes == expected_dtypes
    ), f"columns differ: {set(result.dtypes) ^ set(expected_dtypes) or 'in order'}"
    assert_same_rows(result.collect(), expected.fetchall(), tolerance)


def _coerce_value(value: Any, data_type: pa.DataType) -> Any:
    """Coerce a value to ``data_type``, so tests can write dates, timestamps and decimals as strings or numbers."""
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(data_type) and isinstance(value, str):
        return datetime.fromisoformat(value)
    if pa.types.is_date(data_type) and isinstance(value, str):
        return date.fromisoformat(value)
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if pa.types.is_struct(data_type):
        return {
            name: _coerce_value(field, data_type.field(name).type)
            for name, field in value.items()
        }
    return value


def build_arrow_table(table_name: str, rows: Sequence[Mapping[str, Any]]) -> pa.Table:
    """Build a raw table in Arrow. Omitted columns are null, except ingestion metadata, which follows row order."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    if "_seq" in schema.names:
        rows = [
            {"_ingested_at": "2026-01-01", "_seq": seq} | dict(row)
            for seq, row in enumerate(rows, start=1)
        ]
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in rows], schema
    )


def create_raw_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from the rows, using the raw table's schema."""
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_raw_rows(
    data_dir: str | Path, table_name: str, rows: Sequence[Mapping[str, Any]]
) -> str:
    """Append the rows to a raw table as a new Parquet file, and return the data directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )
    return str(data_dir)


def records(column_names: str, *values: Sequence[Any]) -> list[dict[str, Any]]:
    """Build row dicts from space-separated column names and one tuple of values per row."""
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = map(tuple, (rows.select(*columns) if columns else rows).collect())
    return sorted(collected, key=lambda row: _sort_key(row, set()))


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as a string, without truncating scan metadata."""
    with settings(rows.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        return rows._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run an action and return the number of rows its tasks read from files."""
    sc = spark.sparkContext

    def run_marker_stage() -> int:
        return sc.runJob(
            sc.range(1, numSlices=1), lambda _: [TaskContext.get().stageId()]
        )[0]

    start_stage = run_marker_stage()
    _ = action()
    end_stage = run_marker_stage()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    executed_stages = [
        stage
        for stage in range(start_stage, end_stage)
        if sc.statusTracker().getStageInfo(stage)
    ]
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage).inputRecords()
        for stage in executed_stages
    )


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def crash_on_publishing(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` publishes of a table, inject a crash just before the next, and expect the block to fail."""
    original_publish = StoredTable.publish
    call_counter = count()

    def fail_or_publish(table: StoredTable, *args: Any) -> None:
        if table.path.endswith(f"/{table_name}") and next(call_counter) == after:
            raise SimulatedCrash(f"stopped before {table_name}")
        original_publish(table, *args)

    with patch.object(StoredTable, "publish", fail_or_publish), pytest.raises(
        Exception, match="stopped before"
    ):
        yield


def stored(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read the current version of a job's stored table."""
    return StoredTable(spark, f"{output_dir}/{table_name}").read()


def read_payloads(
    data_dir: str | Path, *kinds: str
) -> list[tuple[int, str, str | None]]:
    """Return the id, kind and body of each payload of the given kinds."""
    query = "SELECT payload_id, payload_kind, body FROM raw_payloads WHERE list_contains(?, payload_kind)"
    return connect_duckdb(data_dir).execute(query, [list(kinds)]).fetchall()


def append_payloads(data_dir: str | Path, kind: str, *bodies: Any) -> str:
    """Append payloads with ids that auto-increment from 1. Bodies other than strings and None are written as JSON."""
    existing_count = sum(
        pq.read_metadata(file).num_rows
        for file in Path(data_dir).glob("raw_payloads.parquet/*")
    )
    texts = [
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    ]
    rows = [
        (payload_id, kind, text)
        for payload_id, text in enumerate(texts, start=existing_count + 1)
    ]
    return append_raw_rows(
        data_dir, "raw_payloads", records("payload_id payload_kind body", *rows)
    )
