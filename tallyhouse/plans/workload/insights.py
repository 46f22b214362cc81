"""Reports on the query insights logged by the warehouse optimizer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import json_values
from tallyhouse.functions.columns import present
from tallyhouse.functions.dates import day_of, in_lookback_window
from tallyhouse.functions.numbers import zero_if_null, rounded_percent
from tallyhouse.sources.raw import extract_log_records, read_table
from tallyhouse.sources.scratch import materialize

# Insight types indicating that a query benefited from automatic pruning.
PRUNING_INSIGHTS = ("AUTO_PRUNING", "INDEX_AND_AUTO_PRUNING")
PREVIEW_LENGTH = 200


def _read_recent_insights(
    spark: SparkSession, data_dir: str, as_of: datetime | None, days: int
) -> DataFrame:
    account_log = read_table(spark, data_dir, "account_log").filter(
        in_lookback_window("logged_at", as_of, days)
    )
    return extract_log_records(account_log, "INSIGHT", "insight")


def insight_landscape(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Summarise the last 7 days of insights by topic and type, with distinct query hash counts and suggestions."""
    insights = _read_recent_insights(spark, data_dir, as_of, 7)
    # Suggestions are exploded to deduplicate them, so count only the first exploded row of each insight.
    is_first = zero_if_null("position") == 0
    return (
        insights.select(
            "*", F.posexplode_outer("suggestions").alias("position", "suggestion")
        )
        .groupBy("insight_topic", "insight_type")
        .agg(
            F.count_if(is_first).alias("occurrences"),
            F.count_distinct("query_hash").alias("distinct_shapes"),
            F.count_if(is_first & F.col("is_opportunity")).alias("opportunities"),
            F.sort_array(F.collect_set("suggestion")).alias("suggestions"),
        )
    )


@json_values.allowing_repeated_keys
def insight_details(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the last 7 days of distinct insights, flattening each JSON message to one row per top-level field."""
    insights = _read_recent_insights(spark, data_dir, as_of, 7)
    columns = "logged_at warehouse_name query_id insight_topic insight_type is_opportunity suggestions".split()
    fields = json_values.parse("message_json").try_cast("map<string,string>")
    deduped = (
        insights.withColumnRenamed("entity_name", "warehouse_name")
        .select(*columns, "message_json")
        .distinct()
    )
    return materialize(
        deduped.select(
            *columns, F.explode_outer(fields).alias("field_name", "field_value")
        )
    )


def insight_adoption(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, count: int = 50
) -> DataFrame:
    """Summarise the last 30 days of automatic pruning per day (DAY) and per top recurring query hash (SHAPE)."""
    pruned = _read_recent_insights(spark, data_dir, as_of, 30).filter(
        F.col("insight_type").isin(*PRUNING_INSIGHTS)
    )
    metrics = [
        F.count("*").alias("runs"),
        F.count_distinct("query_hash").alias("distinct_shapes"),
        F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"),
        (F.avg("total_elapsed_time") / 1000).alias("avg_elapsed_s"),
    ]
    by_day = pruned.groupBy(day_of("logged_at").cast("string").alias("subject")).agg(
        *metrics
    )
    by_hash = (
        pruned.filter(present("query_hash"))
        .groupBy(F.col("query_hash").alias("subject"))
        .agg(*metrics)
        .filter(F.col("runs") > 1)
        .orderBy(F.desc("runs"), "subject")
        .limit(count)
    )
    return by_day.select(F.lit("DAY").alias("scope"), "*").union(
        by_hash.select(F.lit("SHAPE"), "*")
    )


def insight_pruning_payoff(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, count: int = 50
) -> DataFrame:
    """Return the top automatically pruned queries of the last 7 days by percentage of partitions skipped."""
    insights = _read_recent_insights(spark, data_dir, as_of, 7).filter(
        F.col("insight_type").isin(*PRUNING_INSIGHTS)
    )
    total = F.col("partitions_total")
    return (
        insights.select("query_id", "insight_type")
        .distinct()
        .join(read_table(spark, data_dir, "query_history"), "query_id")
        .select(
            "query_id",
            "insight_type",
            "partitions_scanned",
            "partitions_total",
            F.when(
                total > 0,
                rounded_percent(total - F.col("partitions_scanned"), total, 1),
            ).alias("pct_pruned"),
            "bytes_scanned",
            (F.col("execution_time") / 1000).alias("execution_s"),
            F.substring("query_text", 1, PREVIEW_LENGTH).alias("preview"),
        )
        .orderBy(F.desc("pct_pruned"), "query_id", "insight_type")
        .limit(count)
    )
