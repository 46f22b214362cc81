"""Filter and verification steps of the Jaccard join: a bitmap signature upper bound, then the exact intersection.

Each shingle flips one bit of its set's signature. If two signatures differ at a bit, at least one shingle mapped to
that bit is in only one of the sets, so the Hamming distance gives an upper bound on the overlap.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    positions_in_segment,
    runs,
)
from tallyhouse.llm.rare_shingles import SimilarityConfig

SIGNED_SETS_SCHEMA = "doc_id bigint, shingles binary, signature binary"
CANDIDATES_SCHEMA = "doc_id bigint, component bigint, other_id bigint, other_component bigint, bound double, more boolean"

_BITS_PER_SHINGLE = 4
_FEWEST_BITS = 64
_MOST_BITS = 2**15
_WORDS_PER_CHUNK = 2**18
_BLOCK_MEMBER_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("size", "i8"),
        ("leading", "?"),
        ("component", "i8"),
        ("weight", "i8"),
    ]
)


def sign_sets(
    similarity: SimilarityConfig, ids: np.ndarray, texts: pa.Array
) -> pa.RecordBatch:
    """Compute each text's sorted ``shingles`` and bitmap ``signature``, whose power-of-two width scales with set size."""
    shingles, sizes = similarity.sets(texts)
    widths = 1 << np.ceil(
        np.log2(np.clip(_BITS_PER_SHINGLE * sizes, _FEWEST_BITS, _MOST_BITS))
    ).astype(np.int64)
    offsets = counts_to_offsets(widths)
    bits = np.zeros(offsets[-1], np.uint8)
    np.add.at(
        bits,
        np.repeat(offsets[:-1], sizes)
        + (shingles.view(np.int64) & np.repeat(widths - 1, sizes)),
        1,
    )
    signatures = to_binary_array(np.packbits(bits & 1), offsets // 8)
    return pa.record_batch(
        {
            "doc_id": ids,
            "shingles": to_binary_array(shingles, counts_to_offsets(sizes)),
            "signature": signatures,
        }
    )


def compare_tiles(
    similarity: SimilarityConfig, quota: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pairs from ``tile`` and ``other_tile`` that are in different components and pass the bitmap filter.

    Each pair is assigned to its lower-weight component, which keeps its top ``quota`` candidates per tile pair.
    ``more`` indicates that the component had candidates beyond the quota.
    """
    for batch in batches:
        tile_pairs = zip(
            _iter_tiles(batch["tile"]), _iter_tiles(batch["other_tile"]), strict=True
        )
        candidates = [
            _select_top_candidates(
                *_filter_candidate_pairs(similarity, *tile, *other_tile), quota
            )
            for tile, other_tile in tile_pairs
        ]
        source, target, upper_bound, has_more = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        columns = [
            source["doc_id"],
            source["component"],
            target["doc_id"],
            target["component"],
            upper_bound,
            has_more,
        ]
        yield pa.record_batch(
            columns,
            ["doc_id", "component", "other_id", "other_component", "bound", "more"],
        )


def overlaps(sets: pa.Array, other_sets: pa.Array) -> pa.Array:
    """Return the exact intersection size of each pair of sorted arrays."""
    counts = []
    for pair in zip(sets, other_sets, strict=True):
        left, right = (
            np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in pair
        )
        counts.append(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
    return pa.array(counts, pa.int64())


def _iter_tiles(column: pa.ListArray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    flat = column.flatten()
    members = np.empty(len(flat), _BLOCK_MEMBER_DTYPE)
    signatures = flat.field("signature").to_pylist()
    for name in _BLOCK_MEMBER_DTYPE.names:
        members[name] = flat.field(name).to_numpy(zero_copy_only=False)
    for start, end in pairwise(counts_to_offsets(column.value_lengths().to_numpy())):
        yield members[start:end], signatures[start:end]


def _fold_signatures(signatures: list[bytes], num_words: int) -> np.ndarray:
    """XOR-fold signatures to a common width, which is equivalent to computing them at that width."""
    return np.stack(
        [
            np.bitwise_xor.reduce(
                np.frombuffer(signature, np.uint64).reshape(-1, num_words)
            )
            for signature in signatures
        ]
    )


def _precedes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where(
        left["size"] == right["size"],
        left["doc_id"] < right["doc_id"],
        left["size"] < right["size"],
    )


def _filter_candidate_pairs(
    similarity: SimilarityConfig,
    left: np.ndarray,
    left_signatures: list[bytes],
    right: np.ndarray,
    right_signatures: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both members and the Jaccard upper bound of each pair that cannot be pruned."""
    left_first = _precedes(left[:, None], right)
    is_candidate = np.where(left_first, left["leading"][:, None], right["leading"])
    is_candidate &= left["component"][:, None] != right["component"]
    if left["doc_id"][0] in right["doc_id"]:
        is_candidate &= left_first
    left_idx, right_idx = np.nonzero(is_candidate)

    num_words = min(map(len, left_signatures + right_signatures)) // 8
    left_words = _fold_signatures(left_signatures, num_words)
    right_words = _fold_signatures(right_signatures, num_words)
    hamming_distances = np.empty(len(left_idx), np.int64)
    chunk_size = _WORDS_PER_CHUNK // num_words
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(left_idx), chunk_size)
    ):
        hamming_distances[chunk] = np.bitwise_count(
            left_words[left_idx[chunk]] ^ right_words[right_idx[chunk]]
        ).sum(axis=1)

    left_sizes = left["size"][left_idx]
    right_sizes = right["size"][right_idx]
    total_sizes = left_sizes + right_sizes
    max_overlap = np.minimum(
        (total_sizes - hamming_distances) // 2, np.minimum(left_sizes, right_sizes)
    )
    passed = similarity.reached(max_overlap, total_sizes)
    return (
        left[left_idx[passed]],
        right[right_idx[passed]],
        (max_overlap / (total_sizes - max_overlap))[passed],
    )


def _select_top_candidates(
    left: np.ndarray, right: np.ndarray, upper_bound: np.ndarray, quota: int
) -> tuple[np.ndarray, ...]:
    # On equal weights the later document is the source, so edges point the same way and a cluster merges into few trees.
    left_is_source = np.where(
        left["weight"] == right["weight"],
        _precedes(right, left),
        left["weight"] < right["weight"],
    )
    source = np.where(left_is_source, left, right)
    target = np.where(left_is_source, right, left)
    order = np.lexsort((-upper_bound, source["component"]))
    _, counts = runs(source["component"][order])
    within_quota = positions_in_segment(counts) < quota
    selected = order[within_quota]
    return (
        source[selected],
        target[selected],
        upper_bound[selected],
        np.repeat(counts > quota, counts)[within_quota],
    )
