"""Test snapshot-based change data capture (CDC)."""

from datetime import datetime

from tallyhouse.operators.snapshots import apply_snapshot
from tallyhouse.plans.shop import orders_change_feed
from tallyhouse.plans.shop.change_feed import TABLE
from tallyhouse.sources.stored import StoredTable
from tests.support import (
    crash_on_publishing,
    append_raw_rows,
    records,
    stored,
    to_sorted_tuples,
)


def test_only_changed_partitions_are_rewritten(spark, output):
    table = StoredTable(spark, output, ["id"], {"hundred": "id div 100"})
    table.overwrite(
        spark.range(0, 400, 1, 1).selectExpr("nullif(id, 0) AS id", "'old' AS value")
    )
    unchanged_files = set(table.read(partitions={(-1,), (0,), (2,)}).inputFiles())
    ids_df = spark.range(0, 401, 1, 1).filter("id div 100 != 3")
    snapshot_df = ids_df.selectExpr(
        "IF(id = 150, NULL, 'old') AS value", "nullif(id, 0) AS id"
    )
    assert to_sorted_tuples(
        apply_snapshot(table, snapshot_df),
        "key.id",
        "change",
        "before.value",
        "after.value",
    ) == [
        (150, "update", "old", None),
        *[(key, "delete", "old", None) for key in range(300, 400)],
        (400, "insert", None, "old"),
    ]
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        snapshot_df, "id", "value"
    )
    assert unchanged_files < set(table.read().inputFiles())
    assert (apply_snapshot(table, snapshot_df).count(), table.version.number) == (0, 2)


def test_change_feed_recovers_from_crash_and_detects_deleted_or_backdated_rows(
    spark, inbox, output
):
    columns = "order_id order_status amount _seq"
    retained_rows = [(1, "new", 5, 1), (2, None, 7, 2)]
    append_raw_rows(
        inbox,
        "raw_orders",
        records(columns, *retained_rows, (3, "new", 9, 3), (None, "new", 1, 4)),
    )
    orders_change_feed(spark, inbox, output, [datetime(2026, 2, 1)])
    edited_dir = append_raw_rows(
        f"{inbox}-edited",
        "raw_orders",
        records(columns, *retained_rows, (1, "returned", 5, 5), (2, None, None, 6)),
    )
    with crash_on_publishing(TABLE):
        orders_change_feed(spark, edited_dir, output, [None])
    assert to_sorted_tuples(
        orders_change_feed(spark, edited_dir, output, [None, None]).filter("run_no > 1")
    ) == [
        (2, 1, "delete", [], -5),
        (2, 2, "update", ["amount"], -7),
        (2, 3, "delete", [], -9),
    ]
    assert to_sorted_tuples(stored(spark, output, TABLE), "order_id", "amount") == [
        (2, None)
    ]
