"""Prefix filtering to generate candidates for the Jaccard similarity join.

Under a global shingle ordering, two sets with enough overlap must share a shingle in their prefixes. Ordering the
rarest shingles first makes most documents' prefix shingles unique, so those documents need no comparison, and widely
quoted passages don't generate candidates. The ordering is built by counting every shingle of every document.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Words,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    positions_in_segment,
    runs,
    shingle_sets,
)
from tallyhouse.llm.corpus import map_texts
from tallyhouse.llm.parcels import (
    PARCELS_SCHEMA,
    ShuffleCapacity,
    ShuffleRoute,
    bucket_of_id,
)

# A shingle is common if it accounts for at least this fraction of all occurrences, which caps the list at 32 MB.
_COMMON_SHINGLE_SHARE = 2**-22
_MIN_REPORTED_REPEATS = 4

# A token is a shingle's global sort key: its frequency class, then its bucket, then its key within the bucket.
_CLASS_SHIFT = 58
_BUCKET_SHIFT = 32
_COMMON_CLASS = 31


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in ``words`` and the minimum Jaccard similarity, in ``percent``, for documents to match."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word at least, and the percentage must be from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit shingle hashes of each ASCII-lowercased text, and the size of each set."""
        words = Words.of(pc.ascii_lower(texts))
        return shingle_sets(words.hashes(), words.counts, self.words)

    def reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether ``overlap`` meets the Jaccard threshold for two sets whose sizes add up to ``size_sum``."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


def profile_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's shingle set ``size`` and ``digest``, with each batch's ``repeated`` shingles on its first row."""

    def profile_batch(ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
        shingles, sizes = similarity.sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(counts_to_offsets(sizes))
        ]
        unique_shingles, doc_counts = np.unique(
            shingles.view(np.int64), return_counts=True
        )
        is_frequent = doc_counts >= _MIN_REPORTED_REPEATS
        list_lengths = np.zeros(len(ids), int)
        list_lengths[0] = is_frequent.sum()
        repeated = to_list_array(
            to_struct_array(
                shingle=unique_shingles[is_frequent], holders=doc_counts[is_frequent]
            ),
            list_lengths,
        )
        return pa.record_batch(
            {"doc_id": ids, "size": sizes, "digest": digests, "repeated": repeated}
        )

    schema = "doc_id bigint, size bigint, digest binary, repeated array<struct<shingle bigint, holders bigint>>"
    return map_texts(docs, profile_batch, schema)


def find_shared_prefix_tokens(
    docs: DataFrame,
    profiles: DataFrame,
    wanted: DataFrame,
    similarity: SimilarityConfig,
    capacity: ShuffleCapacity,
) -> DataFrame:
    """For each ``doc_id`` and ``size`` in ``wanted``, return every prefix ``token`` shared with another document.

    The smaller of two similar sets must have a shared token in an even shorter prefix, whose tokens are flagged ``leading``.
    """
    total_shingles = profiles.agg(F.sum("size")).first()[0] or 0
    num_buckets = capacity.buckets(docs, total_shingles)
    min_common_count = max(
        total_shingles * _COMMON_SHINGLE_SHARE, total_shingles / num_buckets / 8
    )
    common_shingles = docs.sparkSession.sparkContext.broadcast(
        _find_common_shingles(profiles, min_common_count)
    )
    # Common shingles would skew their buckets and need no counting, so route them by document to a second bucket range.
    shingle_route = ShuffleRoute(
        {"key": "u4", "doc_id": "i8"}, 2 * num_buckets, capacity.fan_out
    )
    token_route = ShuffleRoute(
        {"doc_id": "i8", "token": "i8"}, num_buckets, capacity.fan_out
    )

    def emit_shingles(ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
        shingles, sizes = similarity.sets(texts)
        doc_ids = np.repeat(ids, sizes)
        buckets = (shingles >> 32) % num_buckets
        ranks = (
            pc.index_in(shingles.view(np.int64), common_shingles.value)
            .fill_null(-1)
            .to_numpy()
        )
        common_indices = np.flatnonzero(ranks >= 0)
        buckets[common_indices], shingles[common_indices] = (
            num_buckets + bucket_of_id(doc_ids[common_indices], num_buckets),
            ranks[common_indices],
        )
        return shingle_route.send(bucket=buckets, key=shingles, doc_id=doc_ids)

    def emit_tokens(parcels: pa.Table) -> pa.Table:
        records = shingle_route.unpack(parcels)
        bucket = parcels["address"][0].as_py()
        ids, tokens = (
            _shared_tokens(records, bucket)
            if bucket < num_buckets
            else _common_tokens(records)
        )
        return pa.table(
            token_route.send(
                bucket=bucket_of_id(ids, num_buckets), doc_id=ids, token=tokens
            )
        )

    shared_tokens_df = shingle_route.deliver(
        map_texts(docs, emit_shingles, PARCELS_SCHEMA)
    ).applyInArrow(emit_tokens, PARCELS_SCHEMA)
    sizes_df = wanted.select(
        "doc_id", "size", bucket_of_id(F.col("doc_id"), num_buckets).alias("address")
    )
    cogrouped = token_route.deliver(shared_tokens_df).cogroup(
        sizes_df.groupBy("address")
    )
    select_prefix = partial(_select_prefix_tokens, similarity)
    schema = "doc_id bigint, size bigint, token bigint, leading boolean"
    return cogrouped.applyInArrow(
        lambda parcels, doc_sizes: select_prefix(
            token_route.unpack(parcels), doc_sizes
        ),
        schema,
    )


def _find_common_shingles(profiles: DataFrame, min_count: float) -> pa.Array:
    """Return the shingles with a reported count of at least ``min_count``, rarest first."""
    counts_df = (
        profiles.select(F.inline("repeated"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    common_shingles = counts_df.filter(F.col("holders") >= min_count).toArrow()
    return common_shingles.sort_by(
        [("holders", "ascending"), ("shingle", "ascending")]
    )["shingle"].combine_chunks()


def _shared_tokens(records: np.ndarray, bucket: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document id and token of each occurrence of a repeated key. Hash collisions only add candidates."""
    sorted_entries = np.sort(
        records["key"].astype(np.uint64) << 32
        | np.arange(len(records), dtype=np.uint64)
    )
    _, counts = runs(sorted_entries >> 32)
    shared_indices = sorted_entries[np.repeat(counts > 1, counts)].astype(np.uint32)
    counts = counts[counts > 1]
    frequency_classes = np.zeros(len(records), np.int64)
    frequency_classes[shared_indices] = np.repeat(
        np.minimum(2 * np.log2(counts), _COMMON_CLASS - 1), counts
    )
    shared_indices.sort()
    tokens = (
        (frequency_classes[shared_indices] << _CLASS_SHIFT)
        + (bucket << _BUCKET_SHIFT)
        + records["key"][shared_indices]
    )
    return records["doc_id"][shared_indices], tokens


def _common_tokens(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return records["doc_id"], (_COMMON_CLASS << _CLASS_SHIFT) + records["key"].astype(
        np.int64
    )


def _select_prefix_tokens(
    similarity: SimilarityConfig, records: np.ndarray, wanted: pa.Table
) -> pa.Table:
    doc_indices = (
        pc.index_in(records["doc_id"], wanted["doc_id"]).fill_null(-1).to_numpy()
    )
    doc_indices, tokens = (
        doc_indices[doc_indices >= 0],
        records["token"][doc_indices >= 0],
    )
    shared_counts = np.bincount(doc_indices, minlength=len(wanted))
    sizes = wanted["size"].to_numpy()
    is_candidate = similarity.reached(shared_counts, sizes + shared_counts)[doc_indices]
    doc_indices = doc_indices[is_candidate]
    tokens = tokens[is_candidate]
    order = np.lexsort((tokens, doc_indices))
    doc_indices = doc_indices[order]
    tokens = tokens[order]
    # If a token is the first that two sets share, their overlap is at most the number of tokens from that position on.
    max_overlap = shared_counts[doc_indices] - positions_in_segment(
        runs(doc_indices)[1]
    )
    selected, _ = runs(doc_indices, tokens)
    selected = selected[
        similarity.reached(
            max_overlap[selected], sizes[doc_indices[selected]] + max_overlap[selected]
        )
    ]
    is_leading = similarity.reached(
        max_overlap[selected], 2 * sizes[doc_indices[selected]]
    )
    docs = wanted.take(doc_indices[selected])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": docs["size"],
            "token": tokens[selected],
            "leading": is_leading,
        }
    )
