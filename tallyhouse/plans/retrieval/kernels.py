"""NumPy kernels that tasks run on a single search shard.

They are pickled by value and shipped with the task, so the executors don't need this package installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tallyhouse.functions.union_find import merge_labels

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of scores that a task holds in memory at once.
_TILE_SIZE = 500_000
_DENSE_TERMS = 256


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of non-zero vectors of equal dimension to a float64 matrix with L2-normalised rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype("float64").reshape(len(vectors), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_row_blocks(rows: int, width: int) -> Iterator[slice]:
    """Yield row slices that are small enough for a task to hold ``width`` scores per row."""
    step = max(1, _TILE_SIZE // width)
    return (slice(start, start + step) for start in range(0, rows, step))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype("int32"), values
    )


def true_column_indices(mask: np.ndarray, offset: int) -> pa.ListArray:
    """Return the indices of the true columns in each row, shifted by ``offset``."""
    return to_list_array(
        (np.nonzero(mask)[1] + offset).astype("int32"), mask.sum(axis=1)
    )


def _cosine_tiles(
    members: pa.Table, probes: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (probe indices, member indices, cosines) for each ``cell`` and the probes that list it in ``cells``."""
    member_vectors = to_unit_matrix(members["embedding"])
    probe_vectors = to_unit_matrix(probes["embedding"])
    member_cells = members["cell"].to_numpy()
    probed_cells = pc.list_flatten(probes["cells"]).to_numpy()
    order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[order]
    probes_by_cell = pc.list_parent_indices(probes["cells"]).to_numpy()[order]
    for cell in np.unique(member_cells):
        member_idx = np.flatnonzero(member_cells == cell)
        start, stop = np.searchsorted(probed_cells, [cell, cell + 1])
        step = max(1, _TILE_SIZE // len(member_idx))
        for tile_start in range(start, stop, step):
            probe_idx = probes_by_cell[tile_start : min(tile_start + step, stop)]
            yield probe_idx, member_idx, probe_vectors[probe_idx] @ member_vectors[
                member_idx
            ].T


def find_spanning_edges(
    members: pa.Table, probes: pa.Table, threshold: float
) -> pa.Table:
    """Return a forest connecting the pairs with a cosine of at least ``threshold``. It has fewer edges than vectors."""
    nodes, node_idx = np.unique(
        np.concatenate([members["id"].to_numpy(), probes["id"].to_numpy()]),
        return_inverse=True,
    )
    labels = np.arange(len(nodes))
    for probe_idx, member_idx, cosines in _cosine_tiles(members, probes):
        rows, columns = np.nonzero(cosines >= threshold)
        labels = merge_labels(
            labels,
            node_idx[len(members) + probe_idx[rows]],
            node_idx[member_idx[columns]],
        )
    is_non_root = labels != np.arange(len(nodes))
    return pa.table(
        {"source": nodes[is_non_root], "target": nodes[labels[is_non_root]]}
    )


class _Postings:
    """Sparse row-by-term weight matrix in coordinate (COO) format, with terms indexed by a shared vocabulary."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array) -> None:
        self.row_count = len(rows)
        self.rows = pc.list_parent_indices(rows["terms"]).to_numpy()
        self.terms = (
            pc.index_in(pc.list_flatten(rows["terms"]), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        self.weights = pc.list_flatten(rows["weights"]).to_numpy()
        self.per_term = np.bincount(self.terms, minlength=len(vocabulary) + 1)

    def dense(self, term_mask: np.ndarray) -> np.ndarray:
        """Return the columns selected by ``term_mask`` as a dense matrix."""
        matrix = np.zeros((self.row_count, term_mask.sum()))
        selected = term_mask[self.terms]
        matrix[
            self.rows[selected], (np.cumsum(term_mask) - 1)[self.terms[selected]]
        ] = self.weights[selected]
        return matrix


def _keyword_score_tiles(
    documents: pa.Table, questions: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of questions with the dot products of their term weights against every document.

    The few terms shared by the most pairs use a dense matrix product, and the rest use their posting lists.
    """
    vocabulary = pc.unique(pc.list_flatten(questions["terms"]))
    docs = _Postings(documents, vocabulary)
    queries = _Postings(questions, vocabulary)
    pair_counts = docs.per_term * queries.per_term
    is_common = pair_counts > np.sort(pair_counts)[-min(_DENSE_TERMS, len(pair_counts))]
    dense_docs = docs.dense(is_common)
    dense_queries = queries.dense(is_common)
    term_order = np.argsort(docs.terms, kind="stable")
    term_starts = np.cumsum(docs.per_term) - docs.per_term
    step = max(1, _TILE_SIZE // len(documents))
    for start in range(0, len(questions), step):
        scores = dense_queries[start : start + step] @ dense_docs.T
        rare_entries = np.arange(*np.searchsorted(queries.rows, [start, start + step]))
        rare_entries = rare_entries[~is_common[queries.terms[rare_entries]]]
        counts = docs.per_term[queries.terms[rare_entries]]
        offsets = term_starts[queries.terms[rare_entries]] - (
            np.cumsum(counts) - counts
        )
        doc_entries = term_order[np.arange(counts.sum()) + np.repeat(offsets, counts)]
        query_entries = np.repeat(rare_entries, counts)
        flat_idx = (queries.rows[query_entries] - start) * len(documents) + docs.rows[
            doc_entries
        ]
        np.add.at(
            scores.reshape(-1),
            flat_idx,
            queries.weights[query_entries] * docs.weights[doc_entries],
        )
        yield slice(start, start + step), scores


def best_keyword_scores(documents: pa.Table, questions: pa.Table) -> pa.Table:
    """Return each question's maximum keyword score over the documents as ``best``."""
    max_scores = [
        scores.max(axis=1) for _, scores in _keyword_score_tiles(documents, questions)
    ]
    return pa.table({"id": questions["id"], "best": np.concatenate(max_scores)})


def top_k_documents(
    documents: pa.Table, questions: pa.Table, k: int, decimals: int, dimensions: int
) -> pa.Table:
    """Return each question's top ``k`` documents by the rounded mean of both scores, breaking ties by lowest id."""

    def to_unit_vectors(rows: pa.Table) -> np.ndarray:
        matrix = np.zeros((len(rows), dimensions))
        has_embedding = pc.is_valid(rows["embedding"]).to_numpy()
        if has_embedding.any():
            matrix[has_embedding] = to_unit_matrix(rows["embedding"].drop_null())
        return matrix

    doc_ids = documents["id"].to_numpy()
    item_ids = questions["id"].to_numpy()
    max_scores = questions["best"].to_numpy()
    doc_vectors = to_unit_vectors(documents)
    item_vectors = to_unit_vectors(questions)
    results = []
    for block, keyword_scores in _keyword_score_tiles(documents, questions):
        keyword_scores /= max_scores[block, None]
        vector_scores = item_vectors[block] @ doc_vectors.T
        scores = np.where(
            keyword_scores > 0,
            np.round((keyword_scores + vector_scores) / 2, decimals),
            -np.inf,
        )
        kth = -min(k, len(documents))
        item, doc = np.nonzero(
            (scores >= np.partition(scores, kth, axis=1)[:, [kth]])
            & (keyword_scores > 0)
        )
        doc = doc[np.lexsort((doc_ids[doc], -scores[item, doc], item))]
        is_top_k = np.arange(len(item)) - np.searchsorted(item, item) < k
        item, doc = item[is_top_k], doc[is_top_k]
        results.append(
            (
                item_ids[block][item],
                doc_ids[doc],
                keyword_scores[item, doc],
                vector_scores[item, doc],
            )
        )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["item_id", "doc_id", "keyword_score", "vector_score"])
