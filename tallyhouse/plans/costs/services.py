"""Non-warehouse spend: serverless services and data transfer."""

import re
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.billing import WAREHOUSE_SERVICE, is_warehouse_metering
from tallyhouse.functions.columns import optional_isin, translate
from tallyhouse.functions.dates import day_of, in_lookback_window
from tallyhouse.functions.numbers import GIB, MIB, TIB, zero_if_null, sum_credits
from tallyhouse.operators.changepoints import find_first_breaches
from tallyhouse.operators.ordered import with_window_measures, position
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.plans.costs.investigation import (
    DEFAULT_ANALYSIS_CONFIG,
    CostAnalysisConfig,
)
from tallyhouse.plans.costs.spend import aggregate_daily_usage
from tallyhouse.sources.raw import extract_log_records, read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import write_tables

# Service types known to appear in billing data.
KNOWN_SERVICES = (
    WAREHOUSE_SERVICE,
    "AUTO_CLUSTERING",
    "PIPE",
    "SERVERLESS_TASK",
    "MATERIALIZED_VIEW",
    "SEARCH_OPTIMIZATION",
    "QUERY_ACCELERATION",
    "REPLICATION",
    "DATA_QUALITY_MONITORING",
)

# Individual objects cost far less than whole services, so they use a lower minimum baseline.
MIN_OBJECT_DAILY_CREDITS = Decimal("0.05")


def serverless_usage(usage: DataFrame, investigation: CostAnalysisConfig) -> DataFrame:
    """Aggregate daily usage by serverless service and ``object_name``, grouping unnamed objects together."""
    metric_cols = [
        col_name
        for col_name in usage.columns
        if col_name not in ("service_type", "entity_name", "day")
    ]
    return (
        usage.filter(
            ~is_warehouse_metering()
            & optional_isin("service_type", investigation.services)
        )
        .groupBy(
            "service_type",
            F.coalesce("entity_name", F.lit("(unnamed)")).alias("object_name"),
            "day",
        )
        .agg(*[F.sum(col_name).alias(col_name) for col_name in metric_cols])
    )


def compute_object_spend(
    object_usage: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    """Return each object's totals for the date range, with its first baseline breach as ``change_date``."""
    key_cols = ["service_type", "object_name"]
    totals = (
        object_usage.filter(F.col("day") >= investigation.start)
        .groupBy(*key_cols)
        .agg(
            sum_credits("credits").alias("credits"),
            (F.sum("bytes_processed") / GIB).alias("gb_processed"),
            F.sum("rows_processed").alias("rows_processed"),
            F.sum("files_processed").alias("files_processed"),
        )
    )
    breaches = find_first_breaches(
        object_usage,
        *key_cols,
        "credits",
        investigation.start,
        MIN_OBJECT_DAILY_CREDITS,
    )
    return totals.join(breaches, key_cols, "left").select(
        *totals.columns, "change_date"
    )


def top_objects_by_cost(
    object_usage: DataFrame, investigation: CostAnalysisConfig, top_n: int = 15
) -> DataFrame:
    """Return the ``top_n`` most expensive objects per service, with their ``spend_rank``."""
    object_spend = compute_object_spend(object_usage, investigation)
    top_objects = top_n_per_group(
        object_spend,
        ["service_type"],
        [F.desc("credits"), "object_name"],
        top_n,
        "spend_rank",
    )
    return top_objects.select(
        "service_type", "object_name", "spend_rank", *object_spend.columns[2:]
    )


def transfers(account_log: DataFrame, investigation: CostAnalysisConfig) -> DataFrame:
    """Return terabytes per route and day, with route totals. Routes with missing fields are grouped under null."""
    route = F.concat(
        *("transfer_type", F.lit(": ")),
        *("source_cloud", F.lit("/"), "source_region", F.lit(" → ")),
        *("target_cloud", F.lit("/"), "target_region"),
    )
    return (
        extract_log_records(account_log, "TRANSFER", "transfer")
        .filter(investigation.covers("logged_at"))
        .groupBy(route.alias("route"), day_of("logged_at").alias("transfer_day"))
        .agg(F.sum(F.col("bytes_transferred") / TIB).alias("tb_transferred"))
        .withColumn(
            "route_tb", F.sum("tb_transferred").over(Window.partitionBy("route"))
        )
    )


def _build_service_column_names(services: Iterable[str]) -> dict[str, str]:
    """Map each service to a sanitised column name, unique even if services differ only in case or punctuation."""
    service_to_col: dict[str, str] = {}
    for service in sorted(services):
        col_name = re.sub("[^a-z0-9]", "_", service.lower())
        while col_name in ("", "usage_date", *service_to_col.values()):
            col_name += "_"
        service_to_col[service] = col_name
    return service_to_col


def _pivot_by_service(
    daily_credits: DataFrame,
    service_to_col: dict[str, str],
    fallback_col: str | None = None,
) -> DataFrame:
    pivot_cols = [*service_to_col.values(), *filter(None, [fallback_col])]
    mapped = daily_credits.withColumn(
        "name", translate("service_type", service_to_col, fallback_col).cast("string")
    )
    pivoted = (
        mapped.groupBy("usage_date").pivot("name", pivot_cols).agg(F.sum("credits"))
    )
    return pivoted.withColumns(
        {col_name: zero_if_null(col_name) for col_name in pivot_cols}
    )


def serverless_spend(
    spark: SparkSession,
    data_dir: str,
    investigation: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
) -> DataFrame:
    """Return the 15 most expensive objects per serverless service and the date each first breached its baseline."""
    usage = aggregate_daily_usage(
        read_table(spark, data_dir, "metering_history"), investigation
    )
    return top_objects_by_cost(
        materialize(serverless_usage(usage, investigation)), investigation
    )


def transfer_by_route(
    spark: SparkSession,
    data_dir: str,
    investigation: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
) -> DataFrame:
    """Return terabytes transferred per day for each cross-cloud or cross-region route."""
    return transfers(read_table(spark, data_dir, "account_log"), investigation)


def ingest_and_replication_daily(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return 30 days of daily cost and volume per pipe and replicated database, ranked by cost within each service."""
    daily_usage = (
        read_table(spark, data_dir, "metering_history")
        .filter(
            F.col("service_type").isin("PIPE", "REPLICATION")
            & in_lookback_window("start_time", as_of, 30)
        )
        .groupBy(
            "service_type", "entity_name", day_of("start_time").alias("usage_date")
        )
        .agg(
            sum_credits("credits_used").alias("credits"),
            (F.sum("bytes_processed") / MIB).alias("mb_processed"),
            F.sum("files_processed").alias("files_processed"),
        )
    )
    order_by = [F.desc("credits"), "usage_date", F.asc_nulls_last("entity_name")]
    return with_window_measures(
        daily_usage, ["service_type"], order_by, cost_rank=position()
    )


def credits_service_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot daily credits into one column per service.

    Writes ``credits_by_service`` with a column for every service found in the data. The returned DataFrame has
    fixed columns for consumers that need a stable schema: the known services, all others, and the total.
    """
    metering = read_table(spark, data_dir, "metering_history")
    by_day_and_service = metering.groupBy(
        day_of("start_time").alias("usage_date"), "service_type"
    )
    daily_credits = materialize(
        by_day_and_service.agg(sum_credits("credits_used").alias("credits"))
    )
    service_types = [
        service
        for (service,) in daily_credits.select("service_type").distinct().collect()
    ]
    write_tables(
        resolve_output_dir(spark, output_dir),
        credits_by_service=_pivot_by_service(
            daily_credits, _build_service_column_names(service_types)
        ),
    )
    fixed_schema_pivot = _pivot_by_service(
        daily_credits,
        {service: service.lower() for service in KNOWN_SERVICES},
        "other_services",
    )
    return fixed_schema_pivot.withColumn(
        "total_credits",
        sum(F.col(col_name) for col_name in fixed_schema_pivot.columns[1:]),
    )
