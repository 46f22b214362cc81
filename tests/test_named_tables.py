"""Catalog tables can be queried with plain SQL, and tables with matching buckets join without a shuffle."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.star import catalog_tables_publish
from tallyhouse.session import settings
from tallyhouse.sources.named import (
    attach_table,
    publish_table,
    read_for_grouping,
    register_stored_table,
)
from tallyhouse.sources.stored import StoredTable
from tests.support import connect_duckdb, plan_of, to_sorted_tuples


def test_bucketed_trades_and_accounts_join_without_shuffle(
    spark, tiny_dir, output, as_if_large
):
    spark.sql("CREATE DATABASE IF NOT EXISTS brokerage")
    activity = catalog_tables_publish(
        spark, tiny_dir, output, database="brokerage", buckets=5
    )
    joined = spark.sql(
        "SELECT * FROM brokerage.current_trades LEFT JOIN brokerage.current_accounts USING (account_id)"
    )
    for plan in map(plan_of, (activity, joined)):
        assert ("Exchange" in plan, plan.count("Bucketed: true")) == (False, 2)
    assert [(joined.count(),)] == connect_duckdb(tiny_dir).sql(
        "SELECT count(DISTINCT trade_id) FROM raw_trades"
    ).fetchall()
    files = spark.table("brokerage.current_trades").inputFiles()
    assert [f"{output}/current_trades/000002/" in path for path in files] == [True] * 5


def test_publish_supports_self_overwrite_and_preserves_table_on_failure(spark, output):
    location = f"{output}/a folder's name"
    original_df = publish_table(spark.range(3), "numbers", location)
    publish_table(spark.sql("SELECT id * 2 AS even FROM numbers"), "numbers", location)
    with pytest.raises(Exception, match="stopped"):
        publish_table(
            spark.sql("SELECT int(raise_error('stopped')) AS even"), "numbers", location
        )
    assert to_sorted_tuples(spark.sql("SELECT even FROM numbers")) == [(0,), (2,), (4,)]
    assert original_df.count() == 3


def test_attach_restores_last_complete_version_of_dropped_table(
    spark, output, as_if_large
):
    location = f"{output}/a folder's name"
    with pytest.raises(FileNotFoundError):
        attach_table(spark, "attached", location)
    for row_count in (2, 9):
        df = spark.range(row_count).selectExpr(
            "id % 3 AS `the key`", "named_struct('n', id) AS nested"
        )
        written_files = publish_table(
            df, "forgotten", location, ["the key"], 3
        ).inputFiles()
    with pytest.raises(Exception, match="stopped"):
        publish_table(
            spark.sql("SELECT int(raise_error('stopped')) AS n"), "forgotten", location
        )
    spark.sql("DROP TABLE forgotten")
    assert sorted(attach_table(spark, "attached", location).inputFiles()) == sorted(
        written_files
    )
    totals = spark.sql("SELECT `the key`, sum(nested.n) FROM attached GROUP BY 1")
    assert ("Exchange" in plan_of(totals), to_sorted_tuples(totals)) == (
        False,
        [(0, 9), (1, 12), (2, 15)],
    )


def test_publish_refuses_to_replace_managed_table(spark, output):
    spark.range(2).write.saveAsTable("managed_elsewhere")
    with pytest.raises(ValueError, match="not an external table"):
        publish_table(spark.range(5), "managed_elsewhere", output)
    assert spark.table("managed_elsewhere").count() == 2


def test_skewed_bucket_is_written_and_read_by_multiple_tasks(spark, output):
    df = spark.range(0, 200_000, 1, 8).withColumn(
        "key", F.expr("IF(id % 50 = 0, id, 1)")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        publish_table(df, "lopsided", output, ["key"], 8)
    hot_key_df = read_for_grouping(spark, "lopsided").filter("key = 1")
    assert "Bucketed: true" not in plan_of(hot_key_df.groupBy("key").count())
    assert hot_key_df.count() == 196_000


@pytest.mark.parametrize(
    ("partition_by", "file_format"), [({"ten": "id div 10"}, "parquet"), (None, "csv")]
)
def test_upserted_table_can_be_read_by_name(spark, output, partition_by, file_format):
    table = StoredTable(
        spark,
        f"{output}/a folder's name",
        ["id"],
        partition_by,
        file_format=file_format,
    )
    for value, ids in (("old", [1, 2, 11, None]), ('"new"', [2, 21])):
        table.upsert(
            spark.createDataFrame([(key, value) for key in ids], "id int, value string")
        )
        register_stored_table(table, "upserted")
        assert to_sorted_tuples(
            spark.sql("SELECT id, value FROM upserted")
        ) == to_sorted_tuples(table.read())
