"""Identify individual queries that need tuning and diagnose their performance problems."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.billing import hourly_rate
from tallyhouse.functions.columns import all_matching_labels, record
from tallyhouse.functions.dates import in_lookback_window
from tallyhouse.functions.numbers import GIB, percent, rounded_percent
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.sources.raw import read_table

# Thresholds above which a query is flagged with a symptom.
SLOW_THRESHOLD_MS = 10_000
QUEUED_THRESHOLD_MS = 5_000
UNPRUNED_PCT = 80
UNPRUNED_PARTITIONS = 100
UNPRUNED_MS = 5_000

PREVIEW_LENGTH = 100
LIST_LENGTHS = {"slow": 50, "queued": 20, "pruning": 30, "spill": 30, "expensive": 30}


def succeeded() -> Column:
    """Return a predicate that matches successful queries."""
    return F.col("execution_status") == "SUCCESS"


def is_successful_read() -> Column:
    """Return a predicate that matches successful SELECT queries."""
    return succeeded() & (F.col("query_type") == "SELECT")


def _with_pct_scanned(history: DataFrame) -> DataFrame:
    return history.withColumn(
        "pct_scanned", rounded_percent("partitions_scanned", "partitions_total", 2)
    )


def _symptom_conditions() -> dict[str, Column]:
    duration = F.col("execution_time")
    is_large_scan = (F.col("partitions_total") > UNPRUNED_PARTITIONS) & (
        duration > UNPRUNED_MS
    )
    return {
        "slow": duration > SLOW_THRESHOLD_MS,
        "queued": F.col("queued_overload_time") > QUEUED_THRESHOLD_MS,
        "pruning": is_large_scan & (F.col("pct_scanned") > UNPRUNED_PCT),
        "spill": (F.col("bytes_spilled_remote") > 0)
        | (F.col("bytes_spilled_local") > 0),
    }


def rank_worst_queries(history: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build five top-N lists in a single scan: slow and queued queries from the last day, and poorly
    pruned, spilling and expensive queries from the last 7 days."""
    symptoms = _symptom_conditions()
    in_last_day = in_lookback_window("start_time", as_of, 1)
    duration = F.col("execution_time")

    def build_entry(
        name: str, condition: Column, metric: Column, tiebreaker: Column | None = None
    ) -> Column:
        return record(
            list_name=F.lit(name),
            length=F.lit(LIST_LENGTHS[name]),
            qualifies=condition,
            measure=metric.cast("bigint"),
            tiebreak=F.lit(tiebreaker).cast("bigint"),
        )

    entries = F.array(
        build_entry(
            "slow", in_last_day & symptoms["slow"] & is_successful_read(), duration
        ),
        build_entry(
            "queued", in_last_day & symptoms["queued"], F.col("queued_overload_time")
        ),
        build_entry(
            "pruning", symptoms["pruning"], F.col("pct_scanned") * 100, duration
        ),
        build_entry(
            "spill",
            symptoms["spill"],
            F.col("bytes_spilled_remote"),
            F.col("bytes_spilled_local"),
        ),
        build_entry(
            "expensive",
            succeeded(),
            duration * hourly_rate(largest="4X-Large", otherwise=0),
        ),
    )
    candidates = _with_pct_scanned(
        history.filter(in_lookback_window("start_time", as_of, 7))
    ).select(
        F.inline(entries),
        "query_id",
        F.substring("query_text", 1, PREVIEW_LENGTH).alias("preview"),
        "warehouse_name",
        (duration / 1000).alias("execution_s"),
        "pct_scanned",
    )
    order_by = [F.desc("measure"), F.desc("tiebreak"), "query_id"]
    return (
        top_n_per_group(
            candidates.filter("qualifies"),
            ["list_name"],
            order_by,
            max(LIST_LENGTHS.values()),
            "list_rank",
        )
        .filter(F.col("list_rank") <= F.col("length"))
        .select(
            "list_name",
            "query_id",
            "list_rank",
            "preview",
            "warehouse_name",
            "execution_s",
            "pct_scanned",
        )
    )


def diagnose_queries(history: DataFrame) -> DataFrame:
    """Return timing, scan, spill and pruning metrics for each query, with its comma-separated ``symptoms``."""
    time_columns = {
        "elapsed_s": "total_elapsed_time",
        "execution_s": "execution_time",
        "queued_s": "queued_overload_time",
        "provisioning_s": "queued_provisioning_time",
    }
    byte_columns = {
        "gb_scanned": "bytes_scanned",
        "gb_spill_local": "bytes_spilled_local",
        "gb_spill_remote": "bytes_spilled_remote",
    }
    return _with_pct_scanned(history).select(
        "query_id",
        "warehouse_name",
        "warehouse_size",
        *[
            (F.col(source_col) / 1000).alias(name)
            for name, source_col in time_columns.items()
        ],
        *[
            (F.col(source_col) / GIB).alias(name)
            for name, source_col in byte_columns.items()
        ],
        "partitions_scanned",
        "partitions_total",
        "pct_scanned",
        percent("queued_overload_time", "total_elapsed_time").alias("pct_queued"),
        all_matching_labels(_symptom_conditions()).alias("symptoms"),
    )


def query_triage_lists(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the worst-performing recent queries. Use ``query_diagnoses`` for details on a specific query."""
    return rank_worst_queries(read_table(spark, data_dir, "query_history"), as_of)


def query_diagnoses(
    spark: SparkSession, data_dir: str, query_id: str | None = None
) -> DataFrame:
    """Return timing, scan, spill and pruning metrics and symptoms for ``query_id``, or for all queries if omitted."""
    history = read_table(spark, data_dir, "query_history")
    return diagnose_queries(
        history if query_id is None else history.filter(F.col("query_id") == query_id)
    )
