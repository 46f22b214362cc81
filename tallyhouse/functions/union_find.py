"""NumPy union-find for computing connected components within a single partition.

The module is pickled by value, so the executors don't need it installed.
"""

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One million edges per chunk at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 100


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components connected by each edge, labeling every node with the smallest node in its component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((roots := labels[labels]) != labels).any():
            labels = roots
    return labels


def local_hubs(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, yield every ``node`` with its ``hub``, the lowest-rank node in its local component."""
    for chunk in batched(edges, _BATCHES_PER_CHUNK):
        table = pa.Table.from_batches(chunk)
        ids, ranks = (
            np.concatenate([table[f"source{suffix}"], table[f"target{suffix}"]])
            for suffix in ("", "_rank")
        )
        nodes, first_indices, endpoints = np.unique(
            ids, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices], kind="stable")
        labels = merge_labels(
            np.arange(len(nodes)), *np.split(np.argsort(rank_order)[endpoints], 2)
        )
        yield pa.record_batch(
            {"node": nodes[rank_order], "hub": nodes[rank_order][labels]}
        )
