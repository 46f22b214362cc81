"""Change data capture for sources that provide only full snapshots, with no change feed or tombstones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label, present
from tallyhouse.operators.differences import diff_against_empty, diff_rows
from tallyhouse.sources.stored import StoredTable


def apply_snapshot(
    table: StoredTable, snapshot: DataFrame, trust_key: bool = False
) -> DataFrame:
    """Sync a keyed table to a snapshot and return a change record for each affected ``key``.

    Each record has the ``change`` type (insert, update or delete), its ``changed_columns`` and the ``before`` and
    ``after`` row images. Only changed key ranges are shuffled, and only changed partitions are rewritten. The snapshot
    is read more than once and must meet the requirements of ``diff_rows``. An empty snapshot deletes all rows.
    """
    if trust_key and not table.exists:
        return _to_change_records(
            diff_against_empty(table.overwrite(snapshot), table.key)
        )
    diff_df = diff_rows(snapshot, table.read_or_empty(snapshot), table.key, trust_key)
    if not (table.exists and diff_df.isEmpty()):
        source_cols = [
            F.col("source")[name].alias(name)
            for name in table.read_or_empty(snapshot).columns
        ]
        table.replace(
            diff_df.select("key.*"),
            diff_df.filter(present("source")).select(*source_cols),
        )
    return _to_change_records(diff_df)


def _to_change_records(diff_df: DataFrame) -> DataFrame:
    change_type = first_matching_label(
        {"insert": F.isnull("target"), "delete": F.isnull("source")}, "update"
    ).alias("change")
    row_images = F.col("target").alias("before"), F.col("source").alias("after")
    return diff_df.select("key", change_type, "changed_columns", *row_images)
