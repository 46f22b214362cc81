"""Storage usage reports and table-level optimization candidates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.billing import is_warehouse_metering
from tallyhouse.functions.columns import present
from tallyhouse.functions.dates import day_of, in_lookback_window
from tallyhouse.functions.numbers import GIB, percent, sum_credits
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.operators.reshape import explode_by_conditions
from tallyhouse.sources.raw import extract_log_records, read_table
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.sources.stored import StoredTable

# Tables above this row count are likely to benefit from a clustering key.
LARGE_TABLE_ROWS = 10_000_000

_STORAGE_KINDS = {
    "database_gb": "storage_bytes",
    "stage_gb": "stage_bytes",
    "failsafe_gb": "failsafe_bytes",
}


def daily_storage(account_log: DataFrame) -> DataFrame:
    """Return total gigabytes stored per day, using each database's daily maximum."""
    return (
        extract_log_records(account_log, "STORAGE", "storage_use")
        .groupBy("entity_name", day_of("logged_at").alias("usage_date"))
        .agg(
            *[
                (F.max(bytes_col) / GIB).alias(name)
                for name, bytes_col in _STORAGE_KINDS.items()
            ]
        )
        .groupBy("usage_date")
        .agg(*[F.sum(name).alias(name) for name in _STORAGE_KINDS])
    )


def cost_summary_30d(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Summarize 30-day warehouse credits and average storage in one row. Also writes ``daily_storage``."""
    account_log = read_table(spark, data_dir, "account_log").filter(
        in_lookback_window("logged_at", as_of, 30)
    )
    metering = read_table(spark, data_dir, "metering_history").filter(
        in_lookback_window("start_time", as_of, 30)
    )
    storage_table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_storage"
    )
    compute_credits = sum_credits("credits_used_compute")
    cloud_credits = sum_credits("credits_used_cloud_services")
    # The union fills missing columns with nulls, so each aggregate ignores the other table's rows.
    combined_df = metering.filter(is_warehouse_metering()).unionByName(
        storage_table.overwrite(daily_storage(account_log)), allowMissingColumns=True
    )
    return combined_df.agg(
        compute_credits.alias("compute_credits"),
        cloud_credits.alias("cloud_credits"),
        (compute_credits + cloud_credits).alias("total_credits"),
        *[F.avg(name).alias(f"avg_{name}") for name in _STORAGE_KINDS],
        sum(F.avg(name) for name in _STORAGE_KINDS).alias("total_storage_gb"),
    )


def table_storage_review(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Rank active tables in three lists: largest, most retained history, and large with no clustering key."""
    conditions = {
        "largest": present("active_bytes"),
        "retained": F.col("retained_bytes") > 0,
        "unclustered": (F.col("total_rows") > LARGE_TABLE_ROWS)
        & F.col("clustering_key").isNull(),
    }
    active_df = read_table(spark, data_dir, "table_catalog").filter(
        F.col("deleted_at").isNull()
    )
    size_bytes = F.when(
        F.col("list_name") == "retained", F.col("retained_bytes")
    ).otherwise(F.col("active_bytes"))
    order_by = [size_bytes.desc(), "qualified_name"]
    return top_n_per_group(
        explode_by_conditions(active_df, "list_name", conditions),
        ["list_name"],
        order_by,
        count,
        "list_rank",
    ).select(
        "list_name",
        "qualified_name",
        "list_rank",
        "total_rows",
        "retention_days",
        "clustering_key",
        (F.col("active_bytes") / GIB).alias("active_gb"),
        (F.col("retained_bytes") / GIB).alias("retained_gb"),
        percent("retained_bytes", "active_bytes").alias("retained_pct"),
    )
