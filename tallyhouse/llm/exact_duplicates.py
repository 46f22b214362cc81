"""Exact deduplication using a tree merge of sorted runs of digests.

Each batch of digests is sorted into a run and assigned to one of ``2 ** bits`` nodes. In each binomial round, nodes
whose ids differ in one bit exchange halves of their runs, so each node ends up with the digests prefixed by its id.
This forms one binomial tree per digest range, and no single root holds all digests. Several rounds are combined into
one shuffle, after which each node merges the runs it received. Duplicates are aggregated into one entry at every
level, so even a text with a billion copies causes no data skew.
"""

import hashlib
import zlib
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    counts_to_offsets,
    runs,
)
from tallyhouse.llm.corpus import deduplicate_by_id, join_by_id, map_texts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_RUNS_SCHEMA = "node bigint, run binary"
_DIGEST_BYTES = 32

# A fingerprint is the SHA-256 digest followed by a collision check: the text length and an independent 64-bit hash.
ENTRY_DTYPE = np.dtype([("fingerprint", "S48"), ("identifier", "i8"), ("copies", "i8")])


def exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    rounds_per_shuffle: int = 3,
    entries_per_node: int = 500_000,
) -> DataFrame:
    """Return each ``doc_id`` with its group's retained ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. Entries with the same
    digest are merged only if their lengths and secondary hashes also match. Input rows first pass through
    ``corpus.deduplicate_by_id``. Extra columns are ignored, and empty input produces no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    fingerprints_df = materialize(
        map_texts(
            deduplicate_by_id(docs),
            _compute_fingerprints,
            "doc_id bigint, fingerprint binary",
        )
    )
    min_nodes = max(
        get_shuffle_partitions(docs), fingerprints_df.count() // entries_per_node
    )
    # The merge keeps the smallest identifier; bitwise NOT reverses the sort order without overflow.
    sort_key = F.col if keep == "smallest" else F.bitwise_not
    entries_df = fingerprints_df.select(
        "fingerprint", sort_key("doc_id").alias("identifier")
    )
    groups_df = _tree_merge(entries_df, min_nodes.bit_length(), rounds_per_shuffle)
    return lookup_join(fingerprints_df, materialize(groups_df), ["fingerprint"]).select(
        "doc_id",
        sort_key("identifier").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("doc_id") == sort_key("identifier")).alias("kept"),
        F.lower(F.hex(F.substring("fingerprint", 1, _DIGEST_BYTES))).alias(
            "text_sha256"
        ),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return one document per group of exact duplicates, preserving all columns."""
    duplicate_ids_df = (
        exact_duplicates(docs, keep).filter(~F.col("kept")).select("doc_id")
    )
    return join_by_id(deduplicate_by_id(docs), materialize(duplicate_ids_df), "anti")


def _compute_fingerprints(ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    fingerprints = [
        hashlib.sha256(text).digest()
        + len(text).to_bytes(8)
        + xxhash.xxh3_64_digest(text)
        for text in pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    ]
    return pa.record_batch({"doc_id": ids, "fingerprint": fingerprints})


def _tree_merge(entries_df: DataFrame, bits: int, rounds_per_shuffle: int) -> DataFrame:
    """Aggregate to one row per ``fingerprint``, with the minimum ``identifier`` and the number of ``copies``."""
    prefix_bits_by_level = [*range(rounds_per_shuffle, bits, rounds_per_shuffle), bits]

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = np.ones(len(batch), ENTRY_DTYPE)
            run["fingerprint"] = to_byte_buffer(batch["fingerprint"])[0].view(
                ENTRY_DTYPE["fingerprint"]
            )
            run["identifier"] = batch["identifier"]
            run = merge_runs(run)
            yield _partition_run(
                run, zlib.crc32(run[:1].tobytes()), bits, prefix_bits_by_level[0]
            )

    def merge_level(runs_df: DataFrame, prefix_bits: int) -> DataFrame:
        def merge_and_partition(node_runs: pa.Table) -> pa.Table:
            return pa.table(
                _partition_run(
                    _merge_received_runs(node_runs),
                    node_runs["node"][0].as_py(),
                    bits,
                    prefix_bits,
                )
            )

        return runs_df.groupBy("node").applyInArrow(merge_and_partition, _RUNS_SCHEMA)

    def merge_root(node_runs: pa.Table) -> pa.Table:
        run = _merge_received_runs(node_runs)
        fingerprints = to_binary_array(run["fingerprint"], np.arange(len(run) + 1))
        return pa.table(
            {
                "fingerprint": fingerprints,
                "identifier": run["identifier"],
                "copies": run["copies"],
            }
        )

    runs_df = entries_df.mapInArrow(build_leaf_runs, _RUNS_SCHEMA)
    for prefix_bits in prefix_bits_by_level[1:]:
        runs_df = merge_level(runs_df, prefix_bits)
    return runs_df.groupBy("node").applyInArrow(
        merge_root, "fingerprint binary, identifier bigint, copies bigint"
    )


def merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs into a single run with one entry per fingerprint.

    NumPy's stable sort detects presorted runs, so it only has to merge them.
    """
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    starts, _ = runs(entries["fingerprint"])
    merged = entries[starts]
    merged["identifier"] = np.minimum.reduceat(entries["identifier"], starts)
    merged["copies"] = np.add.reduceat(entries["copies"], starts)
    return merged


def _merge_received_runs(node_runs: pa.Table) -> np.ndarray:
    return merge_runs(
        np.frombuffer(b"".join(node_runs["run"].to_pylist()), ENTRY_DTYPE)
    )


def _partition_run(
    run: np.ndarray, node: int, bits: int, prefix_bits: int
) -> pa.RecordBatch:
    """Partition a node's run by digest prefix: each target node id starts with the digest's first ``prefix_bits``."""
    prefixes = run["fingerprint"].astype("S8").view(">u8") >> (64 - prefix_bits)
    starts, counts = runs(prefixes)
    suffix_bits = bits - prefix_bits
    target_nodes = prefixes[starts].astype(np.int64) << suffix_bits | node % (
        1 << suffix_bits
    )
    return pa.record_batch(
        {"node": target_nodes, "run": to_binary_array(run, counts_to_offsets(counts))}
    )
