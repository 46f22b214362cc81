"""Delete closed users and their dependent records from copies of the raw tables."""

import warnings
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import get_latest_versions
from tallyhouse.operators.reshape import union_all, with_placeholder_rows
from tallyhouse.sources import files
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable, write_tables
from tallyhouse.sources.versions import find_expired_folders


def closed_users(users: DataFrame) -> DataFrame:
    """Return the IDs of users whose current segment is ``closed``."""
    latest_df = get_latest_versions(
        users.select("user_id", "segment", "_seq"), "user_id"
    )
    return latest_df.filter(F.col("segment") == "closed").select("user_id")


def get_owned_account_ids(user_ids: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the IDs of accounts currently owned by the given users."""
    latest_df = get_latest_versions(
        accounts.select("account_id", "user_id", "_seq"), "account_id"
    )
    return lookup_join(
        latest_df, user_ids, ["user_id"], "semi", profile=accounts
    ).select("account_id")


def _report_folders_to_purge(
    spark: SparkSession, output_dir: str, table_names: Iterable[str]
) -> None:
    tables = [StoredTable(spark, f"{output_dir}/{name}") for name in table_names]
    folders = [
        folder
        for table in tables
        for folder in find_expired_folders(table, retention=timedelta(0))
    ]
    folders = [folder for folder in folders if files.exists(spark, folder)]
    folders_df = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(folders).cast("array<string>")).alias("folder")
    )
    write_tables(output_dir, folders_to_purge=folders_df)
    if folders:
        warnings.warn(
            f"the erasure is incomplete until {output_dir}/folders_to_purge is acted on",
            stacklevel=3,
        )


def user_delete_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy users, accounts, trades and orders without closed users' rows, and return deletion counts per table.

    Each copy depends only on the unmodified sources, so an interrupted run is safe to retry.

    Files from an earlier run in the same directory may still contain users who have since closed. The library never
    deletes data, so the job warns about these files and lists them in ``folders_to_purge``. They are no longer read.
    """
    raw = RawTables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    user_ids = materialize(closed_users(raw["raw_users"]))
    account_ids = materialize(get_owned_account_ids(user_ids, raw["raw_accounts"]))
    ids_to_delete = {
        "raw_users": user_ids,
        "raw_orders": user_ids.toDF("customer_id"),
        "raw_accounts": account_ids,
        "raw_trades": account_ids,
    }
    output_tables = write_tables(
        output_root,
        **{
            name: lookup_join(raw[name], ids, ids.columns, "anti")
            for name, ids in ids_to_delete.items()
        },
    )
    _report_folders_to_purge(spark, output_root, output_tables)
    tagged_df = union_all(
        df.select(F.lit(name).alias("table_name"), F.lit(counter).alias("counter"))
        for name, ids in ids_to_delete.items()
        for counter, df in (
            ("before", raw[name]),
            ("after", output_tables[name]),
            (
                "ids",
                raw[name]
                .select(*ids.columns)
                .distinct()
                .join(ids, ids.columns, "semi"),
            ),
        )
    )
    before, after, ids_deleted = [
        F.count_if(F.col("counter") == counter)
        for counter in ("before", "after", "ids")
    ]
    return (
        with_placeholder_rows(tagged_df, table_name=ids_to_delete)
        .groupBy("table_name")
        .agg(
            before.alias("rows_before"),
            (before - after).alias("rows_deleted"),
            after.alias("rows_after"),
            ids_deleted.alias("ids_deleted"),
        )
    )
