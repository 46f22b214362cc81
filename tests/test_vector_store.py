"""Tests for the vector store, using brute-force search as ground truth."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallyhouse.plans.retrieval import store, vector_store_recall
from tallyhouse.plans.retrieval.kernels import to_list_array
from tallyhouse.plans.retrieval.quantiser import Quantiser
from tallyhouse.plans.retrieval.store import SearchParams, VectorStore
from tallyhouse.sources.raw import read_table
from tests.support import crash_on_publishing, stored, to_sorted_tuples
from tests.vectors import (
    assert_nearest_neighbours,
    make_blobs,
    read_normalized_vectors,
    append_vectors,
)


def read_query_vectors(spark, data_dir):
    return read_table(spark, data_dir, "embeddings").withColumnRenamed(
        "vec_id", "query_id"
    )


def test_recall_of_sampled_queries_on_clustered_and_random_vectors(
    spark, inbox, output
):
    vectors = read_normalized_vectors(
        append_vectors(
            inbox,
            [*make_blobs(8000, 200, 0.3)[0], *make_blobs(4000, 1, 100, seed=1)[0]],
        )
    )
    results_df = vector_store_recall(spark, inbox, output).cache()
    assert_nearest_neighbours(
        results_df,
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0},
        vectors,
    )
    assert results_df.filter("is_hit").count() >= 0.95 * results_df.count()
    code_bytes, vector_bytes = (
        sum(
            file.stat().st_size
            for file in Path(output, "vector_store", name).rglob("*.parquet")
        )
        for name in ("codes", "vectors")
    )
    assert code_bytes < vector_bytes / 5


def test_search_probes_few_cells_on_clustered_data_and_shards_skewed_cell(
    spark, inbox, output, monkeypatch
):
    monkeypatch.setattr(store, "CODES_PER_SHARD", 300)
    vectors, _ = make_blobs(3100, 60, 0.4)
    append_vectors(inbox, [*vectors[:3000], *vectors[[0] * 1500]])
    queries_df = read_query_vectors(
        spark, append_vectors(f"{inbox}-queries", [*vectors[3000:], *vectors[[0, 0]]])
    )
    VectorStore(spark, output).add(read_table(spark, inbox, "embeddings"))
    reopened_store = VectorStore(spark, output)
    search_params = reopened_store.tune(queries_df)
    assert (
        search_params.cells
        <= 8
        < 100
        < stored(spark, output, "codes").select("cell").distinct().count()
    )
    assert_nearest_neighbours(
        reopened_store.search(queries_df, search_params),
        read_normalized_vectors(f"{inbox}-queries"),
        read_normalized_vectors(inbox),
    )


def test_add_is_incremental_idempotent_and_recovers_from_crash(spark, inbox, output):
    vectors = read_normalized_vectors(
        append_vectors(inbox, [*make_blobs(6, 6, 1)[0], np.ones(64), np.ones(64)])
    )
    embeddings_df = read_table(spark, inbox, "embeddings")
    queries_df = read_query_vectors(spark, inbox)
    min_params = SearchParams(1, 1)
    vector_store = VectorStore(spark, output)
    assert (
        vector_store.add(embeddings_df.filter("vec_id < 0")),
        vector_store.search(queries_df, min_params).count(),
    ) == (0, 0)
    assert (
        vector_store.add(embeddings_df.union(embeddings_df).filter("vec_id = 0")) == 1
    )
    initial_files = set(stored(spark, output, "codes").inputFiles())
    with crash_on_publishing("vectors"):
        vector_store.add(embeddings_df)
    assert vector_store.add(embeddings_df) == 7
    published_versions = sorted(Path(output).glob("*/versions/*"))
    assert vector_store.add(embeddings_df) == 0
    assert sorted(Path(output).glob("*/versions/*")) == published_versions
    assert initial_files < set(stored(spark, output, "codes").inputFiles())
    assert_nearest_neighbours(
        VectorStore(spark, output).search(queries_df, min_params),
        vectors,
        vectors,
        recall=1,
    )


def test_sync_applies_source_inserts_updates_and_deletes(spark, inbox, output):
    initial_vectors, _ = make_blobs(8, 8, 1)
    updated_vectors = read_normalized_vectors(
        append_vectors(f"{inbox}-after", [-initial_vectors[0], *initial_vectors[1:6]])
    )
    append_vectors(inbox, initial_vectors)
    initial_df, updated_df = (
        read_table(spark, data_dir, "embeddings")
        for data_dir in (inbox, f"{inbox}-after")
    )
    queries_df = read_query_vectors(spark, f"{inbox}-after")
    vector_store = VectorStore(spark, output)
    vector_store.add(initial_df.filter("vec_id != 3"))
    with crash_on_publishing("vectors"):
        vector_store.remove(initial_df)
    assert vector_store.size == 7
    assert vector_store.sync(updated_df) == {"insert": 1, "update": 1, "delete": 2}
    assert to_sorted_tuples(stored(spark, output, "codes"), "vec_id") == [
        (vec_id,) for vec_id in updated_vectors
    ]
    assert_nearest_neighbours(
        VectorStore(spark, output).search(queries_df, SearchParams(1, 1)),
        updated_vectors,
        updated_vectors,
        recall=1,
    )
    assert (
        vector_store.remove(initial_df.filter("vec_id > 5")),
        vector_store.remove(initial_df.union(initial_df)),
    ) == (0, 6)
    assert vector_store.search(queries_df, vector_store.tune(queries_df)).isEmpty()
    assert stored(spark, output, "vectors").isEmpty()


def test_refit_replaces_quantiser_and_codes_atomically(spark, inbox, output):
    vectors = read_normalized_vectors(
        append_vectors(inbox, make_blobs(600, 20, 0.3)[0])
    )
    embeddings_df = read_table(spark, inbox, "embeddings")
    vector_store = VectorStore(spark, output)
    assert (
        vector_store.add(embeddings_df.filter("vec_id < 3")),
        vector_store.add(embeddings_df),
    ) == (3, 597)
    queries_df = read_query_vectors(spark, inbox).filter("query_id < 30")
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(30)}
    with crash_on_publishing("codes"):
        vector_store.refit()
    assert_nearest_neighbours(
        VectorStore(spark, output).search(queries_df, SearchParams(1, 40)),
        query_vectors,
        vectors,
    )
    vector_store.refit()
    assert (
        vector_store.size,
        stored(spark, output, "codes").select("cell").distinct().count() > 10,
    ) == (600, True)
    assert_nearest_neighbours(
        vector_store.search(queries_df, SearchParams(3, 40)), query_vectors, vectors
    )


def run_with_memory_limit(limit_mb, func, *args):
    tracemalloc.start()
    try:
        result = func(*args)
        assert tracemalloc.get_traced_memory()[1] < limit_mb * 1e6
    finally:
        tracemalloc.stop()
    return result


def test_task_memory_is_bounded_with_many_cells_and_queries():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((60_000, 64), np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings = to_list_array(vectors.ravel(), np.full(len(vectors), 64))
    quantiser = Quantiser(
        vectors[:1500], 0.1 * rng.standard_normal((32, 256, 2), np.float32)
    )
    cells, codes = run_with_memory_limit(40, quantiser.encode, vectors[:10_000])
    routes = run_with_memory_limit(
        40, quantiser.route, np.bincount(cells), 1, 1, embeddings[:10_000]
    )
    assert all(
        cell in probed_cells
        for cell, probed_cells in zip(
            cells, routes.field("cells").to_pylist(), strict=True
        )
    )
    vec_ids = np.flatnonzero(cells < 20)
    codes_table = pa.table(
        {
            "cell": cells[vec_ids],
            "vec_id": vec_ids,
            "code": list(map(bytes, codes[vec_ids])),
        }
    )
    probes = pa.table(
        {
            "id": np.arange(len(vectors)),
            "embedding": embeddings,
            "reach": np.full(len(vectors), -2.0),
        }
    )
    candidates = run_with_memory_limit(40, quantiser.scan, 1, codes_table, probes)
    decoded = np.concatenate(
        [quantiser.decode(cells[vec_id], codes[[vec_id]]) for vec_id in vec_ids]
    )
    assert candidates["id"].equals(probes["id"])
    assert np.allclose(
        candidates["estimate"], (vectors @ decoded.T).max(axis=1), atol=1e-5
    )
