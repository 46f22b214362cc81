"""Partitioned, versioned output tables with atomic commits and idempotent batch writes.

A Parquet directory can't be overwritten atomically or while it is being read. Each write therefore goes to a new
directory and becomes visible only when a small manifest listing the table's partitions is committed::

    <table>/data/<write>/month_key=202606/part-*.parquet
    <table>/versions/00000001.json

The listed partitions contain exactly the table's rows, so any engine can read them with a plain scan. Updates are
copy-on-write: an anti join and a union over the partitions containing the changed keys. Other partitions aren't read.
Files are never deleted, so earlier versions stay readable. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import can_broadcast
from tallyhouse.session import run_together, settings
from tallyhouse.sources import files
from tallyhouse.sources.partitioning import Partitioning

FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Parquet stores min/max statistics per page, so a point lookup in a sorted file reads one page of this many rows.
_SORTED_FILE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

# One value per partition expression, with -1 for null. An unpartitioned table has the single partition ().
Partition = tuple[int, ...]
# Maps each write directory to its active partitions.
Writes = dict[str, list[Partition]]


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot. Version 0 represents the table before its first write."""

    number: int = 0
    parent: int = 0
    time: str | None = None
    batch: int | str | None = None
    file_format: str = "parquet"
    schema: dict[str, Any] | None = None
    key: list[str] = field(default_factory=list)
    partition_by: Partitioning = field(default_factory=dict)
    writes: Writes = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def published_at(self) -> datetime:
        """The timestamp at which this version took effect."""
        return datetime.fromisoformat(self.time)

    @property
    def folders(self) -> dict[str, Partition]:
        """A mapping from each data directory, relative to the table path, to its partition."""
        return {
            "/".join(
                [write_dir, *map("{}={}".format, self.partition_by, partition)]
            ): partition
            for write_dir, partitions in self.writes.items()
            for partition in partitions
        }


class StoredTable:
    """A handle to an output table that sees the snapshot it was opened at plus its own writes.

    Args:
        key: the columns that ``upsert`` and ``replace`` match rows on, using null-safe equality.
        partition_by: partition expressions over the key. An existing table keeps its partitioning until overwritten.
        batch: the batch ID. If the latest version has the same ID, the handle starts from the version before
            that batch, so retrying an interrupted batch is idempotent.
        draft: stage writes until ``publish`` is called, so they can be validated first.
        sort_by: the columns to sort each file by, which enables data skipping for lookups on them.
        file_format: parquet, orc, json or csv. An existing table keeps its format.
        options: additional Spark writer options.

    Extra keyword arguments to the write methods are stored as custom metadata (``notes``), such as a high-water
    mark. They are committed atomically with the rows and inherited by later versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Partitioning | None = None,
        *,
        batch: int | str | None = None,
        draft: bool = False,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: dict[str, str] | None = None,
    ) -> None:
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"file_format must be one of {', '.join(FORMAT_OPTIONS)}, not {file_format!r}"
            )
        self.spark, self.path = spark, path
        self._batch = batch
        self._draft = draft
        self._sort_by = list(sort_by)
        self._newest = self._newest_number()
        self.version = self._load(self._newest)
        while batch is not None and self.version.batch == batch:
            self.version = self._load(self.version.parent)
        self.key = list(key) or self.version.key
        self._format = self.version.file_format if self.exists else file_format
        self._options = (
            FORMAT_OPTIONS[self._format]
            | (_SORTED_FILE_OPTIONS if sort_by else {})
            | (options or {})
        )
        num_tasks = spark.conf.get("spark.sql.shuffle.partitions")
        partition_exprs = {
            name: expr.format(tasks=num_tasks)
            for name, expr in (partition_by or {}).items()
        }
        self._partition_by = partition_exprs or self.version.partition_by

    @property
    def exists(self) -> bool:
        """Whether the table has been written, even if it is empty."""
        return self.version.schema is not None

    @property
    def notes(self) -> dict[str, Any]:
        """The custom metadata of the current version."""
        return self.version.notes

    @property
    def partitions(self) -> set[Partition]:
        """The partitions that contain data files."""
        return set().union(*self.version.writes.values())

    @property
    def versions_folder(self) -> str:
        """The directory containing one manifest per published version."""
        return f"{self.path}/versions"

    def history(self) -> Iterator[Version]:
        """Yield the current published version and its ancestors, newest first."""
        version = self._load(self.version.number)
        while version.number:
            yield version
            version = self._load(version.parent)

    def partitions_of(self, keys: DataFrame) -> set[Partition]:
        """Collect the partitions these keys map to. The result size is bounded by partition count, not row count."""
        if not self.version.partition_by:
            return {()}
        return set(
            map(
                tuple,
                keys.select(*_partition_columns(self.version.partition_by))
                .distinct()
                .collect(),
            )
        )

    def read(
        self,
        version: Version | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Read an immutable snapshot of a version (the current one by default), optionally pruned to ``partitions``."""
        version = version or self.version
        if version.schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        paths = [
            f"{self.path}/{folder}"
            for folder, partition in version.folders.items()
            if partitions is None or partition in partitions
        ]
        schema = StructType.fromJson(version.schema)
        df = self.spark.read.load(
            paths, self._format, schema, **FORMAT_OPTIONS[self._format]
        )
        return df if paths else df.limit(0)

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it doesn't exist."""
        return self.read() if self.exists else template_df.limit(0)

    def read_near(
        self, keys: DataFrame, template_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the partitions these keys map to, skipping pruning if the table has fewer than two partitions.

        If the table doesn't exist, return an empty DataFrame with the schema of ``template_df`` (default: ``keys``).
        """
        if len(self.partitions) < 2:
            return self.read_or_empty(keys if template_df is None else template_df)
        return self.read(partitions=self.partitions_of(keys))

    def read_appended(self, after_version: int) -> DataFrame:
        """Read the rows added to an append-only table after the given version."""
        prior_writes = self._load(after_version).writes
        new_writes = {
            path: partitions
            for path, partitions in self.version.writes.items()
            if path not in prior_writes
        }
        return self.read(replace(self.version, writes=new_writes))

    def start_over(self) -> None:
        """Reset this handle to an empty table, so its next write replaces all rows and custom metadata."""
        self.version = Version(number=self.version.number)

    def overwrite(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table. Like the other write methods, return the written rows as read back from storage."""
        new_writes = self._write(rows, self._partition_by)
        self.version = replace(self.version, partition_by=self._partition_by)
        return self._advance({}, new_writes, rows.schema, notes)

    @contextmanager
    def overwriting_except(
        self, rows: DataFrame, reject_col: str
    ) -> Iterator[DataFrame]:
        """Overwrite the table with rows whose ``reject_col`` struct is null, and yield its fields for rejected rows.

        Valid and rejected rows are written in a single pass, so an expensive input is neither recomputed nor cached.
        The write is committed only if the ``with`` block succeeds. ``reject_col`` is excluded from the table schema.
        """
        if self._format != "parquet" or self._partition_by:
            raise ValueError(
                f"to set rows aside, {self.path} must be an unpartitioned Parquet table"
            )
        write_dir = self._new_folder()
        flagged = rows.withColumn("_kept", rows[reject_col].isNull())
        with files.transient_folder(
            self.spark, f"{self.path}/data", "_staging"
        ) as staging_dir:
            writer = (
                flagged.sortWithinPartitions("_kept", *self._sort_by).write
                if self._sort_by
                else flagged.write
            )
            # Concurrent output writers avoid a per-task sort on the partition column.
            with settings(self.spark, {"spark.sql.maxConcurrentOutputFileWriters": 3}):
                writer.partitionBy("_kept").parquet(f"{staging_dir}/rows")
            valid_dir, rejected_dir = (
                f"{staging_dir}/rows/_kept={value}" for value in ("true", "false")
            )
            for partition_dir in (valid_dir, rejected_dir):
                files.make_folder(self.spark, partition_dir)
            yield self.spark.read.schema(rows.schema).parquet(rejected_dir).select(
                f"{reject_col}.*"
            )
            files.rename(self.spark, valid_dir, f"{self.path}/{write_dir}")
        self._advance({}, {write_dir: [()]}, rows.drop(reject_col).schema, {})

    def overwrite_partitions(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        if not self.exists:
            return self.overwrite(rows, **notes)
        new_writes = self._write(rows, self.version.partition_by)
        return self._advance(
            self._writes_except(set().union(*new_writes.values())),
            new_writes,
            rows.schema,
            notes,
        )

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Append rows as new files in their partitions."""
        if not self.exists:
            return self.overwrite(rows, **notes)
        return self._advance(
            self.version.writes,
            self._write(rows, self.version.partition_by),
            rows.schema,
            notes,
        )

    def upsert(
        self, rows: DataFrame, *, replaced: DataFrame | None = None, **notes: Any
    ) -> DataFrame:
        """Insert rows, replacing existing rows with the same keys.

        Pass those existing rows as ``replaced`` to avoid rewriting partitions that only receive inserts.
        """
        if not self.exists:
            return self.overwrite(rows, **notes)
        if replaced is not None:
            return self.replace(replaced, rows, **notes)
        added = self._write(rows, self.version.partition_by)
        retained = self._rewrite_without(
            self.read(replace(self.version, writes=added)), set().union(*added.values())
        )
        return self._advance(retained, added, rows.schema, notes)

    def replace(self, keys: DataFrame, rows: DataFrame, **notes: Any) -> DataFrame:
        """Delete all rows matching ``keys`` and insert ``rows``. Note that ``keys`` is evaluated twice."""
        if not self.exists:
            return self.overwrite(rows, **notes)
        retained, added = run_together(
            self.spark,
            partial(self._rewrite_without, keys),
            partial(self._write, rows, self.version.partition_by),
        )
        return self._advance(retained, added, rows.schema, notes)

    def note(self, **notes: Any) -> None:
        """Add custom metadata to a draft, to be committed when it is published."""
        self.version = replace(self.version, notes=self.notes | notes)

    def publish(self, timestamp: datetime | None = None) -> None:
        """Commit this handle's writes as a new version, effective at ``timestamp`` (default: now, in UTC)."""
        timestamp = timestamp or datetime.now(UTC).replace(tzinfo=None)
        number = self._newest + 1
        version = replace(
            self.version,
            number=number,
            parent=self.version.number,
            time=timestamp.isoformat(),
            batch=self._batch,
        )
        files.create_text_atomic(
            self.spark, self._version_file(number), json.dumps(vars(version))
        )
        self.version, self._newest = version, number

    def _rewrite_without(
        self, keys: DataFrame, partitions: set[Partition] | None = None
    ) -> Writes:
        """Rewrite the affected partitions without the rows matching ``keys``, and return the table's updated writes."""
        if not self.key:
            raise ValueError(f"to have rows replaced, {self.path} needs a key")
        keys = keys.select(*self.key)
        stale_partitions = self.partitions & (
            self.partitions_of(keys) if partitions is None else partitions
        )
        if not stale_partitions:
            return self.version.writes
        delete_keys = keys if can_broadcast(keys) else keys.distinct()
        retained_df = lookup_join(
            self.read(partitions=stale_partitions),
            delete_keys,
            self.key,
            "anti",
            null_safe=True,
        )
        return self._writes_except(stale_partitions) | self._write(
            retained_df, self.version.partition_by
        )

    def _writes_except(self, excluded: set[Partition]) -> Writes:
        remaining = {
            path: sorted(set(partitions) - excluded)
            for path, partitions in self.version.writes.items()
        }
        return {
            path: partitions for path, partitions in remaining.items() if partitions
        }

    def _advance(
        self,
        retained_writes: Writes,
        new_writes: Writes,
        schema: StructType,
        notes: dict,
    ) -> DataFrame:
        self.version = replace(
            self.version,
            file_format=self._format,
            schema=schema.jsonValue(),
            key=self.key,
            writes=retained_writes | new_writes,
            notes=self.notes | notes,
        )
        if not self._draft:
            self.publish()
        return self.read(replace(self.version, writes=new_writes))

    def _new_folder(self) -> str:
        return f"data/{self._newest + 1:08d}-{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame, partition_by: Partitioning) -> Writes:
        write_dir = self._new_folder()
        cols = list(partition_by)
        if cols:
            # Rebalance to avoid small files while still splitting skewed partitions that are too large for one task.
            rows = rows.select("*", *_partition_columns(partition_by)).hint(
                "rebalance", *cols
            )
        if self._sort_by:
            rows = rows.sortWithinPartitions(*cols, *self._sort_by)
        rows.write.save(
            f"{self.path}/{write_dir}",
            self._format,
            partitionBy=cols or None,
            **self._options,
        )
        if not cols:
            return {write_dir: [()]}
        paths = files.glob_paths(
            self.spark,
            "/".join([self.path, write_dir, *(f"{name}=*" for name in cols)]),
        )
        partitions = [
            tuple(int(part.partition("=")[2]) for part in path.split("/")[-len(cols) :])
            for path in paths
        ]
        return {write_dir: partitions} if partitions else {}

    def _version_file(self, number: int) -> str:
        return f"{self.versions_folder}/{number:08d}.json"

    def _load(self, number: int) -> Version:
        if number == 0:
            return Version()
        manifest = json.loads(files.read_text(self.spark, self._version_file(number)))
        writes = {
            path: list(map(tuple, partitions))
            for path, partitions in manifest["writes"].items()
        }
        return Version(**manifest | {"writes": writes})

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _partition_columns(partition_by: Partitioning) -> list[Column]:
    return [
        F.expr(f"coalesce(int({expr}), -1)").alias(name)
        for name, expr in partition_by.items()
    ]


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite tables under ``output_dir`` concurrently, and return them by name as read back from storage."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> DataFrame:
        return StoredTable(spark, f"{output_dir}/{name}").overwrite(tables[name])

    return dict(
        zip(
            tables,
            run_together(spark, *[partial(write_table, name) for name in tables]),
            strict=True,
        )
    )
