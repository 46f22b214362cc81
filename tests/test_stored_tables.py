from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.merge import insert_new, upsert_newer, with_surrogate_keys
from tallyhouse.operators.sizing import is_plain_scan
from tallyhouse.session import settings
from tallyhouse.sources.partitioning import IDS_PER_STRIPE, by_hash, by_id
from tallyhouse.sources.scratch import (
    materialize,
    materialize_all,
    create_scratch_dir,
    scratch_scope,
)
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.versions import clone, find_expired_folders, version_as_of
from tests.support import assert_same_rows, to_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "id int, value string"
    ).coalesce(1)


def test_reading_unwritten_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output).read()


def test_upsert_replace_and_append_treat_null_as_a_key(spark, output, rows):
    table = StoredTable(spark, output, ["id"])
    table.upsert(rows((1, "a"), (2, "b"), (None, "c")))
    table.upsert(rows((None, "d"), (3, "e")))
    table.replace(rows((1, "any"), (1, "other")), rows((4, "f"), (4, "g")))
    table.append(rows((1, "back")))
    assert to_sorted_tuples(StoredTable(spark, output).read()) == [
        (None, "d"),
        (1, "back"),
        (2, "b"),
        (3, "e"),
        (4, "f"),
        (4, "g"),
    ]


def test_failed_write_preserves_existing_data(spark, output, rows):
    StoredTable(spark, output).overwrite(rows((1, "a")))
    with pytest.raises(Exception, match="broken"):
        StoredTable(spark, output).overwrite(
            rows((2, "b")).withColumn("value", F.raise_error("broken").cast("string"))
        )
    assert to_sorted_tuples(StoredTable(spark, output).read()) == [(1, "a")]


def test_draft_is_invisible_until_published(spark, output, rows):
    draft = StoredTable(spark, output, draft=True)
    draft.overwrite(rows((1, "a")), mark=7)
    assert to_sorted_tuples(draft.read()) == [(1, "a")]
    assert not StoredTable(spark, output).exists
    draft.publish()
    assert StoredTable(spark, output).notes == {"mark": 7}


def test_retried_batch_replaces_previous_attempt(spark, output, rows):
    StoredTable(spark, output, batch=0).append(rows((1, "a")))
    for attempt in ("first", "second", "third"):
        StoredTable(spark, output, batch=1).append(rows((2, attempt)))
    assert to_sorted_tuples(StoredTable(spark, output).read()) == [
        (1, "a"),
        (2, "third"),
    ]


def test_concurrent_writer_is_rejected(spark, output, rows):
    first_writer = StoredTable(spark, output)
    second_writer = StoredTable(spark, output)
    first_writer.append(rows((1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.append(rows((2, "b")))


def get_files_by_partition(table):
    return {
        partition: set(table.read(partitions={partition}).inputFiles())
        for partition in table.partitions
    }


@pytest.mark.parametrize(
    "partition_by", [None, {"ten": "id div 10"}, by_hash("id") | {"odd": "id % 2"}]
)
def test_data_files_match_current_rows_after_upserts_and_replaces(
    spark, output, rows, partition_by
):
    rng, ids = Random(0), [None, *range(-15, 25)]
    table, expected = StoredTable(spark, output, ["id"], partition_by), {}
    for step in range(6):
        upserts, deleted_ids = dict.fromkeys(
            rng.sample(ids, 12), f"step {step}"
        ), rng.sample(ids, 9)
        if step % 2:
            table.replace(
                rows(*[(key, "") for key in (*upserts, *deleted_ids)]),
                rows(*upserts.items()),
            )
            expected = {
                key: value for key, value in expected.items() if key not in deleted_ids
            }
        else:
            table.upsert(rows(*upserts.items()))
        expected |= upserts
    reopened = StoredTable(spark, output)
    duckdb_relation = duckdb.read_parquet(
        [f"{output}/{folder}/*.parquet" for folder in reopened.version.folders]
    )
    assert_same_rows(
        duckdb_relation.select("id, value").fetchall(), list(expected.items())
    )
    assert_same_rows(reopened.read().collect(), list(expected.items()))
    assert is_plain_scan(reopened.read())


def test_writes_do_not_rewrite_unaffected_partitions(spark, output, rows):
    table = StoredTable(spark, output, ["id"], {"ten": "id div 10"})
    table.overwrite(rows(*[(key, "old") for key in (1, 11, 12, 21, 31, 32)]))
    files_before = get_files_by_partition(table)
    table.replace(rows((11, ""), (21, "")), rows((41, "new")))
    table.overwrite_partitions(rows((33, "new")))
    table.overwrite_partitions(rows())
    files_after = get_files_by_partition(table)
    assert to_sorted_tuples(table.read()) == [
        (1, "old"),
        (12, "old"),
        (33, "new"),
        (41, "new"),
    ]
    assert [
        partition
        for partition in files_after
        if files_after[partition] == files_before.get(partition)
    ] == [(0,)]
    assert sorted(files_after) == [(0,), (1,), (3,), (4,)]
    assert (
        set(table.read_near(rows((5, ""), (99, ""))).inputFiles()) == files_before[0,]
    )
    expired_df = spark.read.parquet(*find_expired_folders(table, timedelta(0)))
    assert to_sorted_tuples(expired_df, "id") == [(11,), (12,), (21,), (31,), (32,)]


def test_partition_count_ignores_shuffle_partition_increase_until_overwrite(
    spark, output, rows
):
    sparse_ids_df = rows(*[(stripe * IDS_PER_STRIPE, "") for stripe in range(8)])
    for shuffle_partitions, write_method, expected_partitions in (
        (1, "overwrite", 4),
        (2, "upsert", 4),
        (2, "overwrite", 8),
    ):
        with settings(spark, {"spark.sql.shuffle.partitions": shuffle_partitions}):
            table = StoredTable(spark, output, ["id"], by_id("id"))
            getattr(table, write_method)(sparse_ids_df)
        assert (len(table.partitions), table.read().count()) == (expected_partitions, 8)


def test_skewed_partition_is_written_by_multiple_tasks(spark, output):
    table = StoredTable(spark, output, ["key"], by_id("key"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        table.overwrite(spark.range(0, 200_000, 1, 8).withColumn("key", F.lit(7)))
    assert len(get_files_by_partition(table)[0,]) >= 4


def test_appended_rows_can_be_read_incrementally(spark, output, rows):
    table = StoredTable(spark, output)
    for step in range(4):
        table.append(rows((step, "")))
    assert to_sorted_tuples(table.read_appended(0), "id") == [(0,), (1,), (2,), (3,)]
    assert to_sorted_tuples(table.read_appended(3), "id") == [(3,)]
    assert table.read_appended(4).isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_special_characters_round_trip_in_every_format(
    spark, output, rows, file_format
):
    values = [(1, ' a,"b"\nc\\ '), (2, None), (3, "→ é")]
    StoredTable(spark, output, file_format=file_format).overwrite(rows(*values))
    assert to_sorted_tuples(StoredTable(spark, output).read()) == values


def test_time_travel_clones_and_retention(spark, output, rows):
    table = StoredTable(spark, f"{output}/table", draft=True)
    for day in (1, 2, 5, 10):
        table.overwrite(rows((day, "")))
        table.publish(datetime(2026, 6, day))
        if day == 5:
            cloned_table = clone(table, f"{output}/copy")
    assert to_sorted_tuples(table.read(version_as_of(table, datetime(2026, 6, 4)))) == [
        (2, "")
    ]
    assert (
        to_sorted_tuples(table.read(version_as_of(table, datetime(2026, 6, 5))))
        == to_sorted_tuples(cloned_table.read())
        == [(5, "")]
    )
    assert all(cloned_table.path in path for path in cloned_table.read().inputFiles())
    with pytest.raises(ValueError, match="retention"):
        version_as_of(table, datetime(2026, 6, 2))
    with pytest.raises(ValueError, match="didn't exist"):
        version_as_of(table, datetime(2026, 5, 31), timedelta(days=30))
    assert to_sorted_tuples(spark.read.parquet(*find_expired_folders(table))) == [
        (1, "")
    ]


def test_insert_new_preserves_existing_rows_and_surrogate_keys(spark, output, rows):
    table = StoredTable(spark, output, ["id"])
    initial_rows = to_sorted_tuples(insert_new(table, rows((1, "a"), (2, "b")), "key"))
    ((new_key, *new_values),) = to_sorted_tuples(
        insert_new(table, rows((2, "changed"), (3, "c")), "key")
    )
    assert new_values == [3, "c"]
    assert to_sorted_tuples(table.read()) == [*initial_rows, (new_key, 3, "c")]
    assert insert_new(table, rows((3, "again")), "key").isEmpty()


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        to_sorted_tuples(
            with_surrogate_keys(spark.range(20_000).repartition(n), ["id"], "key", 9)
        )
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert len({key for _, key in single_partition_rows if key > 9}) == 20_000


def test_small_upsert_into_large_table_ignores_older_versions(spark, output):
    table = StoredTable(spark, output, ["id"])
    version = F.col("version")
    upsert_newer(
        table,
        spark.range(50_000).withColumns({"version": F.lit(5), "born": F.lit(1)}),
        version,
    )
    changes_df = spark.createDataFrame(
        [(0, 4, 2), (1, 6, 2), (-1, 1, 2)], "id bigint, version int, born int"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        written_df = upsert_newer(
            table, materialize(changes_df), version, keep=["born"]
        )
    assert to_sorted_tuples(written_df) == [(-1, 1, 2), (1, 6, 1)]
    assert to_sorted_tuples(table.read().filter("id < 3")) == [
        (-1, 1, 2),
        (0, 5, 1),
        (1, 6, 1),
        (2, 5, 1),
    ]


def test_scratch_dir_is_created_under_shared_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_dir).parent == Path(checkpoint_dir)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = materialize_all(spark.range(1), spark.range(2))
    exists = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (unscoped_df, *scoped_dfs)
    ]
    assert exists == [True, False, False]


@pytest.mark.parametrize("kept", [0, 3, 5])
def test_single_write_stores_valid_rows_and_yields_rejected_rows(spark, tmp_path, kept):
    df = spark.range(5).selectExpr(
        "id", f"IF(id >= {kept}, named_struct('id', id, 'why', 'large'), NULL) AS bad"
    )
    with StoredTable(spark, str(tmp_path)).overwriting_except(df, "bad") as rejected_df:
        assert to_sorted_tuples(rejected_df) == [
            (row_id, "large") for row_id in range(kept, 5)
        ]
        assert not StoredTable(spark, str(tmp_path)).exists
    assert to_sorted_tuples(StoredTable(spark, str(tmp_path)).read()) == [
        (row_id,) for row_id in range(kept)
    ]
    assert len(list((tmp_path / "data").iterdir())) == 1
