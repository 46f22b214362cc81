"""Helpers for generating synthetic vectors and validating search results against brute-force search."""

import numpy as np
import pytest

from tests.support import connect_duckdb, append_raw_rows, records, to_sorted_tuples

INVALID_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [0.0] * 64,
    [None] + [1.0] * 63,
    [float("nan")] * 64,
    [float("inf")] + [1.0] * 63,
]


def append_vectors(data_dir, vectors, labels=None):
    labels = [0] * len(vectors) if labels is None else labels
    rows = [
        (n, list(vector), label)
        for n, (vector, label) in enumerate(zip(vectors, labels, strict=True))
    ]
    rows += [(-n, vector, 0) for n, vector in enumerate(INVALID_VECTORS, start=1)]
    return append_raw_rows(
        data_dir, "embeddings", records("vec_id embedding label", *rows)
    )


def make_blobs(num_vectors, num_clusters, cluster_std, seed=0):
    rng = np.random.default_rng(seed)
    labels = rng.integers(num_clusters, size=num_vectors)
    return (
        rng.normal(size=(num_clusters, 64))[labels]
        + cluster_std * rng.normal(size=(num_vectors, 64)),
        labels,
    )


def read_normalized_vectors(data_dir):
    """Return the valid vectors, L2-normalized and keyed by vec_id."""
    rows = (
        connect_duckdb(data_dir)
        .sql("SELECT vec_id, embedding FROM embeddings WHERE len(embedding) = 64")
        .fetchall()
    )
    vectors = {vec_id: np.array(values, "float64") for vec_id, values in rows}
    return {
        vec_id: v / np.linalg.norm(v)
        for vec_id, v in vectors.items()
        if np.isfinite(v).all() and v.any()
    }


def assert_nearest_neighbours(
    results_df, query_vectors, indexed_vectors, k=10, recall=0.9
):
    """Assert that each query has a full top-k ranked by exact cosine similarity, and that overall recall is met."""
    expected_columns = [
        "query_id bigint",
        "result_rank int",
        "vec_id bigint",
        "cosine double",
    ]
    assert list(map(" ".join, results_df.dtypes[:4])) == expected_columns
    rows, matrix, k, hits = (
        to_sorted_tuples(results_df),
        np.array(list(indexed_vectors.values())),
        min(k, len(indexed_vectors)),
        0,
    )
    assert [row[:2] for row in rows] == [
        (qid, rank) for qid in sorted(query_vectors) for rank in range(1, k + 1)
    ]
    for offset in range(0, len(rows), max(k, 1)):
        (query_id, *_), _, vec_ids, cosines, *_ = zip(
            *rows[offset : offset + k], strict=True
        )
        assert cosines == pytest.approx(
            [query_vectors[query_id] @ indexed_vectors[vec_id] for vec_id in vec_ids],
            abs=1e-12,
        )
        sort_keys = [
            (-cosine, vec_id) for cosine, vec_id in zip(cosines, vec_ids, strict=True)
        ]
        assert sort_keys == sorted(set(sort_keys))
        hits += np.sum(cosines >= np.sort(matrix @ query_vectors[query_id])[-k] - 1e-12)
    assert hits >= recall * len(rows)
