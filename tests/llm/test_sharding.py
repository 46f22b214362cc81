from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import xxhash

from tallyhouse.llm import document_shards
from tallyhouse.llm.sharding import assign_shards, locate_shards, write_shards
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import append_raw_rows, records, to_sorted_tuples

SHARD_SIZE_LIMIT = 1000


def generate_uniform_rows(count):
    rng = Random(0)
    return [(doc_id, "é" * rng.randrange(100)) for doc_id in range(count)]


def test_shards_respect_size_limit_and_only_oversized_buckets_are_split(
    spark, as_if_large
):
    rows = [
        *generate_uniform_rows(300),
        *[(7, "x" * 300)] * 150,
        *[(None, "y" * 400)] * 3,
        (-1, None),
        (-2, "z" * 5000),
    ]
    sharded_rows = assign_shards(
        with_conflicting_columns(documents(spark, rows)), SHARD_SIZE_LIMIT
    ).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert_conflicting_columns_preserved(sharded_rows)

    sizes_by_shard = defaultdict(list)
    ancestor_bytes = Counter()
    for row in sharded_rows:
        assert row.n_bytes == len((row.text or "").encode())
        sizes_by_shard[row.shard].append(row.n_bytes)
        for depth in range(row.shard_depth):
            ancestor_bytes[
                depth, row.shard_prefix >> (row.shard_depth - depth)
            ] += row.n_bytes
    assert [
        sizes for sizes in sizes_by_shard.values() if sum(sizes) > SHARD_SIZE_LIMIT
    ] == [[5000]]
    assert list(sizes_by_shard.values()).count([300] * 3) == 50
    assert min(ancestor_bytes.values()) > SHARD_SIZE_LIMIT
    assert not {(row.shard_depth, row.shard_prefix) for row in sharded_rows} & set(
        ancestor_bytes
    )


def reference_shards(sizes, depth=0):
    """Return each id's shard depth and prefix, recursively splitting oversized buckets on the next hash bit."""
    hashes = {
        key: xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        for key in sizes
    }
    if sum(sizes.values()) <= SHARD_SIZE_LIMIT:
        return [
            (key, depth, hash_value >> (64 - depth))
            for key, hash_value in hashes.items()
        ]
    buckets = (
        {key: sizes[key] for key in sizes if hashes[key] >> (63 - depth) & 1 == bit}
        for bit in (0, 1)
    )
    return sorted(
        assignment
        for bucket in buckets
        for assignment in reference_shards(bucket, depth + 1)
    )


def test_shards_match_reference_and_can_be_located_by_id(spark, output):
    rows = generate_uniform_rows(150)
    written_df = write_shards(
        assign_shards(documents(spark, rows), SHARD_SIZE_LIMIT), f"{output}/shards"
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert to_sorted_tuples(
        written_df, "doc_id", "shard_depth", "shard_prefix"
    ) == reference_shards(sizes)
    assert to_sorted_tuples(
        locate_shards(spark.range(150), f"{output}/shards")
    ) == to_sorted_tuples(written_df, "doc_id", "shard")


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        {
            row.doc_id: row
            for row in assign_shards(
                documents(spark, generate_uniform_rows(count)), SHARD_SIZE_LIMIT
            ).collect()
        }
        for count in (200, 210)
    )
    for doc_id, old in before.items():
        assert (
            after[doc_id].shard_prefix >> (after[doc_id].shard_depth - old.shard_depth)
            == old.shard_prefix
        )
    assert sum(after[doc_id].shard == old.shard for doc_id, old in before.items()) > 150


def test_writes_one_file_per_shard_and_round_trips_rows(spark, output):
    rows = [
        (1, "a" * SHARD_SIZE_LIMIT),
        (2, "b" * SHARD_SIZE_LIMIT),
        (3, "c" * SHARD_SIZE_LIMIT),
    ]
    written_df = write_shards(
        assign_shards(documents(spark, rows), SHARD_SIZE_LIMIT), output
    )
    assert to_sorted_tuples(written_df, "doc_id", "text") == rows
    assert len(list(Path(output).glob("shard=*/*.parquet"))) == 3


def test_rerun_keeps_previous_shards_readable(spark, inbox, output):
    for doc_id in (1, 2):
        append_raw_rows(inbox, "documents", records("doc_id text", (doc_id, "a")))
        assert document_shards(spark, inbox, output).count() == doc_id
    first, second = (
        to_sorted_tuples(spark.read.parquet(f"{output}/shards/{run}"), "doc_id")
        for run in ("0001", "0002")
    )
    assert (first, second) == ([(1,)], [(1,), (2,)])
