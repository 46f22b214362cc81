"""Bin-pack document pieces into training sequences and report the optimality gap.

Pieces are hash-partitioned into partitions of bounded size, and each partition is packed with best-fit decreasing.
Dual feasible functions give a lower bound on its sequence count, and a partition that meets the bound is final.
Sequences with free space in the remaining partitions are pooled, repartitioned and packed again.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.corpus import (
    materialize_text_result,
    unique_column_name,
    with_struct_fields,
)
from tallyhouse.sources.scratch import materialize

_PLACEMENT_SCHEMA = (
    "item bigint, length bigint, tiebreak bigint, sequence_id bigint, offset bigint, room bigint, "
    "partition bigint, gap bigint, saved bigint"
)
_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items longest first into the fullest bin they fit."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
        bins[item] = bin_id
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual feasible function transforms the lengths so that items that fit in one bin still do, which makes the
    transformed total a valid bound too. Two families are evaluated: threshold functions, which drop items below a
    threshold and round up to a full bin those leaving less free space than that, and Fekete-Schepers step functions.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = counts_to_offsets(sorted_lengths)
    thresholds = np.arange((capacity + 1) // 2 + 1)
    starts = sorted_lengths.searchsorted(thresholds)
    ends = sorted_lengths.searchsorted(capacity - thresholds, "right")
    bounds = [
        -(
            -(
                prefix_sums[ends]
                - prefix_sums[starts]
                + capacity * (len(sorted_lengths) - ends)
            ).max()
            // capacity
        )
    ]
    for steps in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sorted_lengths * (steps + 1), capacity)
        bounds.append(
            -(
                -np.where(
                    remainder == 0, sorted_lengths * steps, quotient * capacity
                ).sum()
                // (steps * capacity)
            )
        )
    return int(max(bounds))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_size: int = 100_000,
    exchange: bool = True,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, laying out each sequence contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 0 to ``capacity``. A null length counts as 0, and an
    out-of-range length is an error. ``gap`` bounds the number of sequences above the optimum in the partition that
    last packed the piece. With ``exchange``, repacking across partitions repeats until it saves no sequences or at
    most one partition has a gap. Empty input returns no rows.

    Every row is assigned, including duplicates, and packing is deterministic. Only lengths are shuffled until the
    final join. Other columns are preserved unless their names collide with an added column.
    """
    item_col = unique_column_name(pieces, "_item")
    indexed_df = materialize_text_result(
        pieces.sparkSession,
        lambda: pieces.withColumn(item_col, F.monotonically_increasing_id()),
    )
    pending_df = indexed_df.select(
        F.col(item_col).alias("item"),
        F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("length"),
        F.xxhash64("doc_id", "piece").alias("tiebreak"),
        F.col(item_col).alias("sequence_id"),
    )
    finished_dfs = []
    partition_offset = 0
    num_pending = indexed_df.count()
    partition_key = F.col("tiebreak")
    can_improve = (F.col("gap") > 0) & (F.col("room") > 0)
    while True:
        num_partitions = max(-(-num_pending // partition_size), 1)
        packed_df = materialize(
            _pack_partitions(
                pending_df,
                partition_offset + F.pmod(partition_key, F.lit(num_partitions)),
                capacity,
            )
        )
        improvable_partition = F.when(can_improve, F.col("partition"))
        num_pending, can_exchange, max_saved = packed_df.agg(
            F.count(improvable_partition),
            F.min(improvable_partition) < F.max(improvable_partition),
            F.max("saved"),
        ).first()
        if not (exchange and can_exchange and max_saved):
            break
        finished_dfs.append(packed_df.filter(~can_improve))
        pending_df = packed_df.filter(can_improve)
        partition_key = F.xxhash64("sequence_id")
        partition_offset += num_partitions

    placement_col = unique_column_name(indexed_df, "_place")
    placements_df = reduce(DataFrame.unionByName, finished_dfs, packed_df).select(
        "item", F.struct("sequence_id", "offset", "gap")
    )
    return with_struct_fields(
        indexed_df.join(placements_df.toDF(item_col, placement_col), item_col),
        F.col(placement_col),
    ).drop(item_col, placement_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, total ``length`` and the positions of its ``pieces``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _pack_partitions(
    pending_df: DataFrame, partition: Column, capacity: int
) -> DataFrame:
    partitioned_df = pending_df.select(
        "item", "length", "tiebreak", "sequence_id", partition.alias("partition")
    )
    repack = partial(_repack_partition, capacity)
    return partitioned_df.groupBy("partition").applyInArrow(
        lambda items: repack(items), _PLACEMENT_SCHEMA
    )


def _repack_partition(capacity: int, items: pa.Table) -> pa.Table:
    """Repack one partition, keeping the existing assignment unless the new one uses fewer sequences."""
    items = items.sort_by([("tiebreak", "ascending"), ("item", "ascending")])
    lengths = items["length"].to_numpy()
    partition = items["partition"][0].as_py()
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"every piece must have a length from 0 to {capacity}")
    _, previous_bins = np.unique(items["sequence_id"], return_inverse=True)
    bins = min(previous_bins, best_fit_decreasing(lengths, capacity), key=np.max)
    bin_loads = np.bincount(bins, lengths).astype(np.int64)
    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(lengths)
    offsets[order] = (
        counts_to_offsets(lengths[order])[:-1]
        - counts_to_offsets(bin_loads)[bins[order]]
    )
    return pa.table(
        {
            "item": items["item"],
            "length": lengths,
            "tiebreak": items["tiebreak"],
            "sequence_id": partition << 32 | bins,
            "offset": offsets,
            "room": capacity - bin_loads[bins],
            "partition": items["partition"],
            "gap": np.full(
                len(items),
                len(bin_loads) - max(bin_count_lower_bound(lengths, capacity), 1),
            ),
            "saved": np.full(len(items), previous_bins.max() - bins.max()),
        }
    )
