"""Helpers for starting and managing streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import settings
from tallyhouse.sources import files
from tallyhouse.sources.scratch import resolve_output_dir, scratch_scope
from tallyhouse.sources.stored import StoredTable
from tallyhouse.streaming.feeds import open_feed

MIN_FRESHNESS = timedelta(seconds=60)


@dataclass(frozen=True)
class Schedule:
    """Trigger configuration for a streaming query.

    A ``continuous`` query runs in the background with ``freshness`` as its processing-time trigger interval.
    Otherwise the query processes all available data and stops, and an external scheduler must rerun it.
    """

    freshness: timedelta = timedelta(minutes=1)
    continuous: bool = False

    def __post_init__(self) -> None:
        if self.freshness < MIN_FRESHNESS:
            raise ValueError(
                f"a freshness goal must be at least {MIN_FRESHNESS.seconds} seconds"
            )


AVAILABLE_NOW = Schedule()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    schedule: Schedule,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query. Its checkpoint is stored next to its tables so that they move together."""
    interval = f"{int(schedule.freshness.total_seconds())} seconds"
    trigger = (
        {"processingTime": interval} if schedule.continuous else {"availableNow": True}
    )
    # By default Spark lists a micro-batch's files with one task per file. Limit it to one task per core.
    conf_overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    if state_partitions:
        conf_overrides["spark.sql.shuffle.partitions"] = state_partitions
    with settings(spark, conf_overrides):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{output_dir}/checkpoints/{name}"
        )
    if not schedule.continuous:
        query.awaitTermination()
    return query


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    schedule: Schedule,
    state_partitions: int | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` on each batch's new, updated or finalized rows.

    After a failure, Spark retries the micro-batch with the same ID. Tables opened with that ID as their
    ``batch`` apply it exactly once.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_with_cleanup
    )
    return start(
        stream.sparkSession, writer, output_dir, name, schedule, state_partitions
    )


def is_committed(
    spark: SparkSession, output_dir: str, name: str, batch_id: int
) -> bool:
    """Return whether a micro-batch is in the query's commit log, which retains only recent batches."""
    return files.exists(spark, f"{output_dir}/checkpoints/{name}/commits/{batch_id}")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until any of the queries terminates or fails, then stop all of them."""
    try:
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class StreamedTable:
    """A stored table, its raw source table, and the function that maintains it."""

    name: str
    source: str
    maintain: Callable[[DataFrame, str, Schedule], StreamingQuery]

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        schedule: Schedule,
    ) -> DataFrame:
        """Run the streaming query until it terminates and return the table's contents."""
        output_root = resolve_output_dir(spark, output_dir)
        source_stream = open_feed(
            spark, data_dir, self.source, output_root, schedule.continuous
        )
        self.maintain(source_stream, output_root, schedule).awaitTermination()
        return StoredTable(spark, f"{output_root}/{self.name}").read()
