"""DataFrame sizing, mostly from plan statistics without running a job, and size-based execution decisions."""

from pyspark.sql import DataFrame

# A scan can't split a Parquet row group, and row groups commonly reach this size.
_ROW_GROUP_BYTES = 128 * 1024**2
_MIN_BYTES_PER_TASK = 64 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, and typically an overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def count_input_files(df: DataFrame) -> int:
    """Count the input files without fetching each path from the JVM."""
    return len(df._jdf.inputFiles())


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan is a table scan with at most a projection, so its size estimate is reliable."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (plan.child() if plan.nodeName() == "Project" else plan).children().isEmpty()


def rows_scanned(filtered_scan: DataFrame) -> int:
    """Execute a filtered file scan and return the number of rows read after data skipping."""
    plan = filtered_scan.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    scan_node = plan.collectLeaves().head()
    return scan_node.metrics().apply("numOutputRows").value()


def can_broadcast(df: DataFrame, worth_bytes: int = 0) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``, or within what a broadcast is worth.

    Nothing fits in a session that has broadcasts switched off.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(df) <= max(threshold, worth_bytes)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition an input too small to be split on read, so expensive per-row work runs across cores.

    A large input already has enough partitions and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if size_bytes >= num_cores * _ROW_GROUP_BYTES:
        return df
    return df.repartition(
        min(num_cores, size_bytes // _MIN_BYTES_PER_TASK + 1), *partition_cols
    )
