"""Streaming file sources for raw tables."""

import math
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_time_range
from tallyhouse.operators.sizing import count_input_files
from tallyhouse.sources import files
from tallyhouse.sources.raw import (
    SourceError,
    filter_by_ingestion_time,
    read_table,
    get_table_path,
)
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.scratch import materialize

# Split a backlog into roughly this many micro-batches to limit reprocessing after a failure.
BACKLOG_BATCHES = 3

# By default, Spark ignores files modified more than a week before the newest file.
KEEP_ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}

_DELIVERY_NAME_FORMAT = "before-%Y%m%dT%H%M%S%f"


def read_folder_stream(
    spark: SparkSession, path: str, table: str, num_batches: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, using the raw table's declared schema.

    Each micro-batch reads all new files, unless ``num_batches`` is set to split the backlog into roughly that many.
    """
    schema = SCHEMAS[table]
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **KEEP_ALL_FILES_OPTIONS
    )
    if num_batches and (
        num_files := count_input_files(
            spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
        )
    ):
        reader = reader.option("maxFilesPerTrigger", math.ceil(num_files / num_batches))
    return reader.parquet(path)


def deliver(df: DataFrame, inbox: str, name: str, pieces: int) -> None:
    """Atomically write ``df`` to a stream's input directory as about ``pieces`` files. Skip if ``name`` exists."""
    spark = df.sparkSession
    if not files.exists(spark, f"{inbox}/{name}"):
        staging_dir = f"{inbox}/_pending-{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / pieces)).parquet(
            staging_dir
        )
        files.rename(spark, staging_dir, f"{inbox}/{name}")


def deliver_new_rows(
    spark: SparkSession, data_dir: str, table: str, inbox: str, pieces: int
) -> None:
    """Copy new rows from a single-file table to ``inbox``, skipping the file if it is unchanged.

    Streamed rows can't be retracted, so raise ``SourceError`` if any were deleted or modified in the source.
    """
    df = read_table(spark, data_dir, table)
    name = f"extract-{files.get_file_signature(spark, get_table_path(data_dir, table))}"
    if files.exists(spark, inbox) and not files.exists(spark, f"{inbox}/{name}"):
        delivered_df = spark.read.schema(df.schema).parquet(
            inbox, recursiveFileLookup=True
        )
        if not delivered_df.exceptAll(df).isEmpty():
            raise SourceError(
                f"{table} has lost rows that were already streamed; start again in a new output folder"
            )
        df = materialize(df.exceptAll(delivered_df))
    deliver(df, inbox, name, pieces)


def open_feed(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str,
    continuous: bool = False,
) -> DataFrame:
    """Read a raw table as a stream.

    A directory is streamed in place. Spark can't stream from a single file, so each run first copies that
    file's new rows to a directory under ``output_dir``.
    """
    source_path = get_table_path(data_dir, table)
    if not files.is_folder(spark, source_path):
        source_path = f"{output_dir}/inbox/{table}"
        deliver_new_rows(spark, data_dir, table, source_path, BACKLOG_BATCHES)
    return read_folder_stream(
        spark, source_path, table, None if continuous else BACKLOG_BATCHES
    )


@dataclass(frozen=True)
class DeliveryFeed:
    """Replays a landing table as a stream by ingestion time, tagging each row with a 1-based ``delivery`` number."""

    rows: DataFrame
    inbox: str

    def stream(self) -> DataFrame:
        """Return the stream of delivered rows. A delivery is never split across micro-batches."""
        spark = self.rows.sparkSession
        files.make_folder(spark, self.inbox)
        reader = spark.readStream.schema(self._numbered(0).schema).options(
            recursiveFileLookup=True, **KEEP_ALL_FILES_OPTIONS
        )
        return reader.parquet(self.inbox)

    def send(self, cutoff: datetime | None = None) -> None:
        """Idempotently deliver rows ingested since the last delivery and before ``cutoff`` (default: all remaining)."""
        paths = files.glob_paths(self.rows.sparkSession, f"{self.inbox}/before-*")
        prior_cutoffs = [
            datetime.strptime(path.rpartition("/")[2], _DELIVERY_NAME_FORMAT)
            for path in paths
        ]
        last_cutoff = max(prior_cutoffs, default=None)
        if cutoff is None:
            is_before_last_cutoff = in_time_range("_ingested_at", None, last_cutoff)
            max_ingested_at, prior_count = self.rows.agg(
                F.max("_ingested_at"), F.count_if(is_before_last_cutoff)
            ).first()
            cutoff = max_ingested_at and max_ingested_at + datetime.resolution
            if (
                prior_cutoffs
                and prior_count
                != self.rows.sparkSession.read.schema(self.rows.schema)
                .parquet(*paths)
                .count()
            ):
                raise SourceError(
                    f"the rows that arrived before {last_cutoff} are no longer those that were delivered"
                )
        if cutoff and (last_cutoff is None or last_cutoff < cutoff):
            new_rows = filter_by_ingestion_time(
                self._numbered(len(prior_cutoffs) + 1), since=last_cutoff, before=cutoff
            )
            deliver(
                new_rows, self.inbox, cutoff.strftime(_DELIVERY_NAME_FORMAT), pieces=1
            )

    def send_nothing(self) -> None:
        """Deliver an empty file to trigger a micro-batch."""
        deliver(
            self._numbered(0).limit(0),
            self.inbox,
            f"nothing-{uuid.uuid4().hex}",
            pieces=1,
        )

    def _numbered(self, delivery_number: int) -> DataFrame:
        return self.rows.withColumn("delivery", F.lit(delivery_number))
