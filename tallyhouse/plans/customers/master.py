"""Maintain the deduplicated users table and the SCD Type 2 user history."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    all_matching_labels,
    first_matching_label,
    present,
)
from tallyhouse.operators.constraints import PrimaryKey, enforce_constraints
from tallyhouse.operators.history import SlowlyChangingDimension
from tallyhouse.operators.picking import get_latest_versions
from tallyhouse.session import run_together
from tallyhouse.sources.loads import get_last_load, plan_next_load
from tallyhouse.sources.partitioning import by_id
from tallyhouse.sources.raw import filter_by_ingestion_time, read_table
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.sources.stored import StoredTable

# Ingestion-time cutoffs between consecutive loads.
LOAD_BOUNDARIES = (datetime(2026, 1, 1),)

REQUIRED_COLUMNS = ("user_id", "user_name")
USER_COLUMNS = (*REQUIRED_COLUMNS, "email", "sales_region", "segment")
USER_HISTORY = SlowlyChangingDimension(
    key="user_id",
    tracked=("segment", "country", "sales_region"),
    overwritten=("user_name",),
    remembered=("segment",),
)


def upsert_users(df: DataFrame, output_dir: str, **metadata: Any) -> StoredTable:
    """Upsert each user's latest record from one load into the ``users`` table.

    Rows with a null required column are written to ``rejected_users`` exactly once. If the merge would produce a
    duplicate ``user_id``, the run fails without publishing. ``_load`` and ``_action`` record each row's last write.
    """
    spark = df.sparkSession
    table = StoredTable(
        spark, f"{output_dir}/users", ["user_id"], by_id("user_id"), draft=True
    )
    load_no = table.version.number + 1
    rejected_table = StoredTable(
        spark, f"{output_dir}/rejected_users", ["_seq"], by_id("_seq"), batch=load_no
    )
    null_columns = all_matching_labels(
        {name: F.col(name).isNull() for name in REQUIRED_COLUMNS}
    )

    latest_df = get_latest_versions(
        df.filter(present(*REQUIRED_COLUMNS)).select(*USER_COLUMNS, "_seq"), "user_id"
    )
    existing_keys = table.read_near(df).select("user_id", F.lit(True).alias("is_known"))
    updates_df = latest_df.join(existing_keys, "user_id", "left").select(
        *USER_COLUMNS,
        F.lit(load_no).alias("_load"),
        first_matching_label({"updated": F.col("is_known")}, "inserted").alias(
            "_action"
        ),
    )
    invalid_df = df.filter(~present(*REQUIRED_COLUMNS)).withColumn(
        "null_columns", null_columns
    )
    run_together(
        spark,
        lambda: table.upsert(updates_df, **metadata),
        lambda: rejected_table.replace(invalid_df, invalid_df),
    )
    enforce_constraints(
        {"users": table.read()}, [PrimaryKey("users_pk", "users", ["user_id"])]
    )
    table.publish()
    return table


def users_dedup_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Deduplicate and upsert users, returning one row per user with the action taken by the latest load."""
    output_root = resolve_output_dir(spark, output_dir)
    users = read_table(spark, data_dir, "raw_users")
    table = StoredTable(spark, f"{output_root}/users")
    for cutoff in (*boundaries, None):
        if load := plan_next_load(table, cutoff, users):
            table = upsert_users(
                filter_by_ingestion_time(
                    users, since=get_last_load(table).resume_at, before=cutoff
                ),
                output_root,
                load=load,
            )
    last_action = F.when(
        F.col("_load") == table.version.number, F.col("_action")
    ).otherwise("untouched")
    return table.read().select(*USER_COLUMNS, last_action.alias("last_action"))


def user_history_scd2(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Maintain the SCD Type 2 user dimension, adding a version whenever segment, country or region changes."""
    path = f"{resolve_output_dir(spark, output_dir)}/user_history"
    users = read_table(spark, data_dir, "raw_users")
    for start, end in pairwise([None, *boundaries, None]):
        history = USER_HISTORY.load(
            path, filter_by_ingestion_time(users, since=start, before=end)
        )
    return history.select(
        *(
            "user_id",
            "version_no",
            *USER_HISTORY.tracked,
            "previous_segment",
            "user_name",
        ),
        *("valid_from", "valid_to", "is_current"),
    )
