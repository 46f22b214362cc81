"""Query text analysis: repeated queries and SQL anti-patterns."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present
from tallyhouse.functions.dates import in_lookback_window
from tallyhouse.functions.text import lower_ascii
from tallyhouse.operators.reshape import explode_by_conditions
from tallyhouse.plans.workload.triage import is_successful_read
from tallyhouse.sources.raw import read_table

# A query that runs longer than this is treated as a result cache miss.
CACHE_HIT_THRESHOLD_MS = 2_000
MAX_ALLOWED_REPEATS = 3

# LIKE patterns for SQL constructs that tend to be expensive.
QUERY_ANTIPATTERNS = {
    "star": "select *%",
    "cross_join": "%cross join%",
    "sorted_distinct": "%distinct%order by%",
    "single_digit": "% = _",
}


def find_uncached_repeats(history: DataFrame, count: int = 20) -> DataFrame:
    """Return the top repeated, uncached SELECT queries by total execution time, grouped by trimmed query text."""
    slow_reads = history.filter(
        is_successful_read()
        & (F.col("execution_time") > CACHE_HIT_THRESHOLD_MS)
        & present("query_text")
    )
    return (
        slow_reads.groupBy(F.trim("query_text").alias("query_text"))
        .agg(
            F.count("*").alias("runs"),
            (F.sum("execution_time") / 1000).alias("total_seconds"),
            (F.avg("execution_time") / 1000).alias("avg_seconds"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
        .filter(F.col("runs") > MAX_ALLOWED_REPEATS)
        .orderBy(F.desc("total_seconds"), "query_text")
        .limit(count)
    )


def match_patterns(history: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Aggregate the queries whose full text matches a LIKE pattern, ignoring ASCII case, by pattern and warehouse.

    ``%`` matches any sequence of characters and ``_`` a single character; there is no escape character. Patterns
    are inlined as literals, so each is compiled once and no join is needed.
    """
    matches = {
        name: F.like("text", lower_ascii(F.lit(pattern.replace("\\", "\\\\"))))
        for name, pattern in patterns.items()
    }
    return (
        explode_by_conditions(
            history.withColumn("text", lower_ascii("query_text")),
            "pattern_name",
            matches,
        )
        .groupBy("pattern_name", "warehouse_name")
        .agg(
            F.count("*").alias("queries"),
            F.sum("execution_time").alias("total_exec_ms"),
        )
    )


def repeated_query_texts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, count: int = 20
) -> DataFrame:
    """Return slow queries repeated in the last day that should have been served from the result cache."""
    history = read_table(spark, data_dir, "query_history")
    return find_uncached_repeats(
        history.filter(in_lookback_window("start_time", as_of, 1)), count
    )


def query_pattern_matches(
    spark: SparkSession, data_dir: str, patterns: Mapping[str, str] = QUERY_ANTIPATTERNS
) -> DataFrame:
    """Return the query count and total execution time per text pattern and warehouse."""
    return match_patterns(read_table(spark, data_dir, "query_history"), patterns)
