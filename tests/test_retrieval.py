"""Test the vector jobs against brute-force results and held-out data, using synthetic texts and vectors."""

from collections import Counter
from unittest.mock import DEFAULT, Mock

import numpy as np
import pytest

from tallyhouse.catalog import SQL
from tallyhouse.operators import sharded_search
from tallyhouse.plans import retrieval
from tallyhouse.plans.retrieval import classifier, neighbours
from tallyhouse.plans.retrieval.classifier import classify
from tallyhouse.plans.retrieval.clusters import assign_clusters
from tallyhouse.plans.retrieval.vectors import read_embeddings
from tests.support import (
    assert_matches_sql,
    append_raw_rows,
    records,
    count_rows_read,
    stored,
    to_sorted_tuples,
)
from tests.vectors import make_blobs, read_normalized_vectors, append_vectors


def assert_valid_neighbours(spark, data_dir, exact=False):
    unit_vectors = read_normalized_vectors(data_dir)
    rows = to_sorted_tuples(
        retrieval.embedding_neighbours(spark, data_dir, exact=exact)
    )
    matrix = np.array(list(unit_vectors.values()))
    k = min(5, len(unit_vectors) - 1)
    hits = 0
    assert [row[:2] for row in rows] == [
        (n, rank) for n in sorted(unit_vectors) for rank in range(1, k + 1)
    ]
    for start in range(0, len(rows), max(k, 1)):
        (vec_id, *_), _, neighbour_ids, cosines = zip(
            *rows[start : start + k], strict=True
        )
        assert len({vec_id, *neighbour_ids}) == k + 1
        assert cosines == pytest.approx(
            [
                unit_vectors[vec_id] @ unit_vectors[neighbour_id]
                for neighbour_id in neighbour_ids
            ],
            abs=1e-12,
        )
        sort_keys = [
            (-cosine, neighbour_id)
            for cosine, neighbour_id in zip(cosines, neighbour_ids, strict=True)
        ]
        assert sort_keys == sorted(sort_keys)
        hits += sum(
            cosine >= np.sort(matrix @ unit_vectors[vec_id])[-k - 1] - 1e-12
            for cosine in cosines
        )
    assert hits >= (1 if exact else 0.9) * len(rows)


def assert_valid_clusters(spark, data_dir, output):
    unit_vectors = read_normalized_vectors(data_dir)
    rows = retrieval.embedding_clusters(spark, data_dir, output).collect()
    assert sorted(row.vec_id for row in rows) == sorted(unit_vectors)
    cluster_sizes = Counter(row.cluster_id for row in rows)
    distinct_vectors = {tuple(vector) for vector in unit_vectors.values()}
    assert len(cluster_sizes) == min(10, len(distinct_vectors))
    assert set(cluster_sizes) <= set(range(10))
    assert len(
        {(tuple(unit_vectors[row.vec_id]), row.cluster_id) for row in rows}
    ) == len(distinct_vectors)
    centroids = {
        n: np.mean(
            [unit_vectors[row.vec_id] for row in rows if row.cluster_id == n], axis=0
        )
        for n in cluster_sizes
    }
    nearest_cluster = {
        n: min(centroids, key=lambda c: np.linalg.norm(vector - centroids[c]))
        for n, vector in unit_vectors.items()
    }
    for vec_id, cluster_id, size, distance in rows:
        assert (size, distance) == (
            cluster_sizes[cluster_id],
            pytest.approx(np.linalg.norm(unit_vectors[vec_id] - centroids[cluster_id])),
        )
    assert sum(
        nearest_cluster[row.vec_id] == row.cluster_id for row in rows
    ) >= 0.95 * len(rows)
    if rows:
        assigned_df = assign_clusters(
            read_embeddings(spark, data_dir), f"{output}/cluster_centres"
        )
        assert (
            dict(to_sorted_tuples(assigned_df, "vec_id", "cluster_id"))
            == nearest_cluster
        )


def assert_beats_baseline(rows):
    train_rows = [row for row in rows if row.data_split == "train"]
    label_counts = Counter(row.label for row in train_rows)
    assert sum(row.predicted_label == row.label for row in train_rows) > max(
        label_counts.values(), default=-1
    )
    assert all(
        row.predicted_label in label_counts and 0 <= row.confidence <= 1 for row in rows
    )


def test_neighbours_on_sample_data(spark, data_dir):
    assert_valid_neighbours(spark, data_dir)


@pytest.mark.parametrize(
    "picks", [[0], [0, 0], [0, 1, 2], [0] * 9 + [1], list(range(9))]
)
def test_neighbours_on_tiny_datasets(spark, inbox, picks):
    assert_valid_neighbours(
        spark, append_vectors(inbox, make_blobs(9, 4, 0.1)[0][picks])
    )


def test_nn_descent_finds_neighbours_with_small_candidate_groups(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(neighbours, "MEETING_SIZE", 32)
    scattered = make_blobs(1200, 1, 100)[0]
    clustered = make_blobs(400, 1, 0.1, seed=1)[0]
    assert_valid_neighbours(
        spark, append_vectors(inbox, [*scattered, *clustered, clustered.mean(axis=0)])
    )


def test_converged_clusters_do_not_stop_search_for_scattered_vectors(spark, inbox):
    rng = np.random.default_rng(0)
    clustered = np.repeat(rng.normal(size=(1000, 64)), 20, axis=0) + 0.1 * rng.normal(
        size=(20_000, 64)
    )
    unit_vectors = read_normalized_vectors(
        append_vectors(inbox, [*clustered, *rng.normal(size=(10_000, 64))])
    )
    matrix = np.array(list(unit_vectors.values()))
    rows = (
        retrieval.embedding_neighbours(spark, inbox)
        .filter("vec_id % 100 < 3")
        .collect()
    )
    fifth_best_cosine = {
        n: np.partition(matrix @ unit_vectors[n], -6)[-6]
        for n in unit_vectors
        if n % 100 < 3
    }
    assert Counter(row.vec_id for row in rows) == dict.fromkeys(fifth_best_cosine, 5)
    hits = np.array(
        [row.cosine >= fifth_best_cosine[row.vec_id] - 1e-12 for row in rows]
    )
    is_probe = np.array([row.vec_id % 100 == 0 for row in rows])
    assert hits[is_probe].mean() >= 0.9
    assert hits[~is_probe].mean() >= 0.85


def test_candidate_lists_grow_until_target_recall_is_reached(spark, inbox, monkeypatch):
    step_spy = Mock(wraps=neighbours._step)
    exact_spy = Mock(wraps=neighbours._exact_nearest)
    for name, value in {
        "MEETING_SIZE": 32,
        "_step": step_spy,
        "_exact_nearest": exact_spy,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    assert_valid_neighbours(spark, append_vectors(inbox, make_blobs(3000, 1, 100)[0]))
    list_lengths = [call.args[2] for call in step_spy.call_args_list]
    assert list_lengths[0] < list_lengths[-2] == list_lengths[-1]
    assert exact_spy.call_count == 1


def test_long_candidate_lists_do_not_amplify_writes_or_shuffles(
    spark, inbox, monkeypatch
):
    def get_bytes_written():
        return sum(
            stats.getBytesWritten()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    search_spy = Mock(wraps=sharded_search.search_shards)
    num_vectors = 3000
    monkeypatch.setattr(neighbours, "MEETING_SIZE", 16)
    monkeypatch.setattr(neighbours, "search_shards", search_spy, raising=False)
    append_vectors(inbox, make_blobs(num_vectors, 1, 100)[0])
    bytes_before = get_bytes_written()
    probe_counts = []
    search_spy.side_effect = (
        lambda df, probes_df, *args: probe_counts.append(probes_df.count()) or DEFAULT
    )
    assert_valid_neighbours(spark, inbox)
    assert get_bytes_written() - bytes_before < 6 * num_vectors * 64 * 4
    *trial_counts, full_count = probe_counts
    assert max(trial_counts) < full_count / 2
    assert full_count <= num_vectors * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("exact", [False, True])
def test_neighbours_of_scattered_vectors_with_odd_ids(spark, inbox, exact):
    rows = [
        (2 * n + 1, list(vector), 0)
        for n, vector in enumerate(make_blobs(800, 1, 100)[0])
    ]
    assert_valid_neighbours(
        spark,
        append_raw_rows(inbox, "embeddings", records("vec_id embedding label", *rows)),
        exact,
    )


def test_neighbours_of_collinear_vectors(spark, inbox):
    assert_valid_neighbours(
        spark,
        append_vectors(
            inbox, [np.full(64, scale) for scale in (1, 2, 4, -1, -2, -4, 8)]
        ),
    )


@pytest.mark.parametrize(
    ("threshold", "noise"), [(0.3, 9), (0.42, 9), (0.93, 0.35), (-1, 1)]
)
def test_duplicate_groups_match_brute_force(
    spark, inbox, monkeypatch, threshold, noise
):
    monkeypatch.setattr(sharded_search, "MAX_PROBES_PER_TASK", 100)
    vectors, _ = make_blobs(600, 12, noise)
    unit_vectors = read_normalized_vectors(
        append_vectors(inbox, [*vectors, *vectors[[3] * 50], -vectors[0]])
    )
    matrix, groups = np.array(
        [unit_vectors[n] for n in sorted(unit_vectors)]
    ), np.arange(len(unit_vectors))
    adjacency = (matrix @ matrix.T).clip(-1, 1) >= threshold
    while (
        (merged := np.where(adjacency, groups, len(unit_vectors)).min(axis=1)) != groups
    ).any():
        groups = merged
    expected = [
        (n, group, (groups == group).sum(), n == group)
        for n, group in enumerate(groups)
    ]
    assert (
        to_sorted_tuples(retrieval.embedding_duplicate_groups(spark, inbox, threshold))
        == expected
    )


def test_clusters_on_sample_data(spark, data_dir, output):
    assert_valid_clusters(spark, data_dir, output)


@pytest.mark.parametrize("picks", [[0], [0, 1, 1], [0] * 900 + list(range(10))])
def test_clusters_with_few_distinct_vectors(spark, inbox, output, picks):
    assert_valid_clusters(
        spark, append_vectors(inbox, make_blobs(10, 2, 1e-3)[0][picks]), output
    )


def test_classifier_on_sample_data(spark, data_dir):
    rows = retrieval.embedding_classifier(spark, data_dir).collect()
    assert sorted(row.vec_id for row in rows) == sorted(
        read_normalized_vectors(data_dir)
    )
    assert_beats_baseline(rows)


def test_classifier_generalises_without_test_label_leakage(spark, inbox, output):
    vectors, blob_ids = make_blobs(400, 4, 2)
    labels = [None, *(int(blob_id) * 1000 - 7 for blob_id in blob_ids[1:])]
    scored_df = retrieval.embedding_classifier(
        spark, append_vectors(inbox, vectors, labels), output
    )
    overall, *per_label = to_sorted_tuples(stored(spark, output, "test_accuracy"))
    assert overall[:2] == (None, 79)
    assert overall[2] > 0.9 > 0.5 > overall[3]
    assert len(per_label) == 4
    prediction_columns = ("vec_id", "predicted_label", "confidence")
    assert to_sorted_tuples(
        classify(read_embeddings(spark, inbox), output), *prediction_columns
    ) == to_sorted_tuples(scored_df, *prediction_columns)
    mislabelled_dir = append_vectors(
        f"{inbox}-spoilt",
        vectors,
        [label if n % 5 else 1 for n, label in enumerate(labels)],
    )
    assert to_sorted_tuples(
        retrieval.embedding_classifier(spark, mislabelled_dir), *prediction_columns
    ) == to_sorted_tuples(scored_df, *prediction_columns)


def test_classifier_with_multiple_label_blocks(spark, inbox, monkeypatch):
    monkeypatch.setattr(classifier, "LABELS_PER_BLOCK", 10)
    rows = retrieval.embedding_classifier(
        spark, append_vectors(inbox, *make_blobs(600, 30, 0.3))
    ).collect()
    assert all(row.predicted_label == row.label for row in rows)


def test_classifier_beats_baseline_when_labels_are_not_linearly_separable(spark, inbox):
    angles = np.linspace(0, 2 * np.pi, 120, endpoint=False)
    circle = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 62)]
    )
    append_vectors(inbox, circle, [int(n % 4 == 0) for n in range(120)])
    assert_beats_baseline(retrieval.embedding_classifier(spark, inbox).collect())


def test_classifier_predicts_minority_class_when_it_beats_baseline(spark, inbox):
    rng = np.random.default_rng(0)
    append_vectors(
        inbox,
        rng.normal(size=(5000, 64)),
        (rng.random(5000) < 0.1).astype(int).tolist(),
    )
    train_rows = (
        retrieval.embedding_classifier(spark, inbox)
        .filter("data_split = 'train'")
        .collect()
    )
    assert (
        sum(row.predicted_label == row.label for row in train_rows)
        > sum(row.label == 0 for row in train_rows) + 20
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([3, None], (None, None)), ([3, 8], (8, 1.0))]
)
def test_classifier_with_zero_or_one_training_label(spark, inbox, labels, expected):
    scored_df = retrieval.embedding_classifier(
        spark, append_vectors(inbox, make_blobs(2, 2, 1)[0], labels)
    )
    assert (
        to_sorted_tuples(scored_df, "predicted_label", "confidence") == [expected] * 2
    )


def test_chunks_reconstruct_original_text(spark, inbox):
    texts = [
        ("é😀 a\r\n\n \n\t\n" * 200)[:length]
        for length in (1, 50, 450, 499, 500, 501, 950, 951, 2000)
    ]
    chunks_df = retrieval.document_chunks(
        spark,
        append_raw_rows(
            inbox, "documents", records("doc_id text", *enumerate([*texts, "", None]))
        ),
    )
    assert_matches_sql(chunks_df, SQL["document_chunks"], inbox)
    reconstructed = dict.fromkeys(range(len(texts)), "")
    for doc_id, strategy, chunk_no, start, text in to_sorted_tuples(chunks_df):
        assert texts[doc_id][start:].startswith(text)
        if strategy == "fixed":
            reconstructed[doc_id] += text if chunk_no == 1 else text[50:]
    assert list(reconstructed.values()) == texts


def test_retrieval_breaks_ties_by_id_and_requires_matching_term(spark, inbox):
    texts = ["Été été 42", "other words", None, *["the été"] * 40]
    append_raw_rows(inbox, "documents", records("doc_id text", *enumerate(texts)))
    append_raw_rows(
        inbox,
        "benchmark",
        records(
            "item_id text", (1, "ÉTÉ_42?"), (77, "the the"), (78, "unknown"), (79, None)
        ),
    )
    results_df = retrieval.hybrid_retrieval(
        spark, append_vectors(inbox, make_blobs(5, 2, 1)[0])
    )
    assert_matches_sql(results_df, SQL["hybrid_retrieval"], inbox)
    assert to_sorted_tuples(
        results_df.filter("item_id > 1"), "result_rank", "doc_id", "score"
    ) == [(n, n + 2, 0.5) for n in range(1, 6)]


def test_retrieval_counts_each_document_once_regardless_of_id_text_or_vectors(
    spark, inbox
):
    documents = [
        (1, "rare"),
        (2, "common"),
        (2, "common"),
        (3, "common"),
        (4, None),
        (5, ""),
        (None, "rare"),
    ]
    append_raw_rows(inbox, "documents", records("doc_id text", *documents))
    append_raw_rows(
        inbox, "benchmark", records("item_id text", (9, "rare common"), (None, "rare"))
    )
    append_raw_rows(
        inbox,
        "embeddings",
        records(
            "vec_id embedding", *[(vec_id, [1.0] * 64) for vec_id in (3, 3, 4, 4, None)]
        ),
    )
    common_score = pytest.approx(np.log(1 + 7 / 4) / np.log(1 + 7))
    results = to_sorted_tuples(
        retrieval.hybrid_retrieval(spark, inbox), "doc_id", "keyword_score"
    )
    assert results == [
        (1, 1),
        (2, common_score),
        (2, common_score),
        (3, common_score),
        (3, common_score),
    ]


def test_retrieval_scans_documents_once_and_index_three_times(spark, inbox):
    num_documents = 5000
    append_raw_rows(
        inbox,
        "documents",
        records(
            "doc_id text",
            *[(doc_id, f"word{doc_id % 7}") for doc_id in range(num_documents)],
        ),
    )
    append_raw_rows(inbox, "benchmark", records("item_id text", (1, "word3")))
    append_vectors(inbox, make_blobs(5, 2, 1)[0])
    assert (
        count_rows_read(
            spark, lambda: retrieval.hybrid_retrieval(spark, inbox).collect()
        )
        // num_documents
        == 4
    )
