"""MERGE operations for stored tables. Each accesses only the partitions of the incoming rows."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import key_join, prefilter_by_keys
from tallyhouse.operators.picking import get_max_row_per_key
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable

# Fixed, so that surrogate keys don't depend on the size of the cluster.
_SURROGATE_KEY_BUCKETS = 4096


def with_surrogate_keys(
    rows: DataFrame, natural_key: Sequence[str], output_column: str, after: int = 0
) -> DataFrame:
    """Assign each row a unique surrogate key greater than ``after``. Keys are deterministic but may have gaps.

    Rows are hashed into buckets, and bucket i assigns the offsets equal to i modulo the bucket count. Buckets
    therefore need no coordination, and a retried task assigns the same keys.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(_SURROGATE_KEY_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return rows.withColumn(
        output_column, row_index * _SURROGATE_KEY_BUCKETS + bucket + (after + 1)
    )


def _read_existing_rows(
    table: StoredTable, rows: DataFrame, *columns: Column
) -> DataFrame:
    """Read the table's keys and ``columns`` for a superset of the keys in ``rows``."""
    existing = table.read_near(rows).select(*table.key, *columns)
    return (
        prefilter_by_keys(existing, rows.select(*table.key))
        if table.exists
        else existing
    )


def insert_new(
    table: StoredTable, rows: DataFrame, surrogate: str | None = None, **notes: Any
) -> DataFrame:
    """Insert and return the rows whose key is new. Expects one row per key and never updates existing rows.

    With ``surrogate``, that column is populated with surrogate keys greater than the current maximum.
    """
    new_rows = key_join(
        rows, _read_existing_rows(table, rows), table.key, "anti", null_safe=True
    )
    if surrogate:
        max_key = (
            table.read().agg(F.max(surrogate)).first()[0] if table.exists else None
        )
        new_rows = with_surrogate_keys(
            new_rows, table.key, surrogate, after=max_key or 0
        ).select(surrogate, *rows.columns)
    return table.append(new_rows, **notes)


def find_existing_versions(
    table: StoredTable, rows: DataFrame, version: Column
) -> DataFrame:
    """Return the existing rows whose key is in ``rows``, flagged as ``superseded`` if the incoming version is greater.

    The result has the columns of ``rows``, whose keys must be non-null. It is materialized, so the table is scanned
    only once.
    """
    if not table.exists:
        return rows.limit(0).withColumn("superseded", F.lit(False))
    existing = _read_existing_rows(
        table, rows, *[F.col(name) for name in rows.columns if name not in table.key]
    )
    latest_versions = get_max_row_per_key(
        rows.select(*table.key, version.alias("_newest")), table.key, F.col("_newest")
    )
    joined = key_join(existing, latest_versions, table.key).withColumn(
        "superseded", F.col("_newest") > version
    )
    return materialize(joined.drop("_newest"))


def upsert_newer(
    table: StoredTable,
    rows: DataFrame,
    version: Column,
    keep: Sequence[str] = (),
    *,
    known: DataFrame | None = None,
    **notes: Any,
) -> DataFrame:
    """Upsert the row with the greatest ``version`` for each key, and return the rows that were written.

    Late-arriving rows older than the stored version are ignored, so arrival order doesn't matter. The columns in
    ``keep`` are set on insert and never updated. Pass the result of ``find_existing_versions`` as ``known`` to avoid
    rescanning the table and to rewrite only the partitions with superseded rows.
    """
    incoming = get_max_row_per_key(rows, table.key, version)
    existing_values = F.struct(version.alias("_version"), *keep).alias("_stored")
    if known is None:
        existing = _read_existing_rows(table, rows, existing_values)
        replaced = None
    else:
        existing = known.select(*table.key, existing_values)
        replaced = known.filter("superseded")
    joined = key_join(incoming, existing, table.key, "left", null_safe=True)
    upserts = joined.filter(
        F.col("_stored").isNull() | (version > F.col("_stored._version"))
    )
    preserved_columns = {name: F.coalesce(f"_stored.{name}", name) for name in keep}
    return table.upsert(
        upserts.withColumns(preserved_columns).drop("_stored"),
        replaced=replaced,
        **notes,
    )
