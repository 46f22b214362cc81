"""NumPy kernels for nearest-neighbour search. They are pickled by value, like the other kernels."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tallyhouse.plans.retrieval.kernels import iter_row_blocks, to_unit_matrix
from tallyhouse.plans.retrieval.quantiser import update_top_k

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of cosine similarities that the exact search holds in memory at once.
_BLOCK_SIZE = 500_000
_TILE_ROWS = 512
_TILE_QUERIES = 2048
# The same cosine can differ in its last digits from one matrix product to another.
ROUNDING_TOLERANCE = 1e-12


def visit_shards(
    length: int,
    centres: np.ndarray,
    is_held: np.ndarray,
    shard_cells: list[range],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each vector once to every ``shard`` that contains any of its ``length`` nearest non-empty cells.

    Instead of a cell list, each vector carries ``reach``: the minimum cosine with a centroid for its cell to be probed.
    """
    kth = -min(max(length, 1), is_held.sum())
    for batch in batches:
        min_cosines = np.empty(len(batch))
        shard_mask = np.empty((len(shard_cells), len(batch)), bool)
        for block in iter_row_blocks(len(batch), len(centres)):
            cosines = np.where(
                is_held, to_unit_matrix(batch["embedding"][block]) @ centres.T, -np.inf
            )
            min_cosines[block] = (
                np.partition(cosines, kth, axis=1)[:, kth] - ROUNDING_TOLERANCE
            )
            is_probed = cosines >= min_cosines[block, None]
            shard_mask[:, block] = [
                is_probed[:, cells.start : cells.stop].any(axis=1)
                for cells in shard_cells
            ]
        routed = batch.append_column("reach", pa.array(min_cosines))
        for shard in np.flatnonzero(shard_mask.any(axis=1)):
            probes = routed.filter(shard_mask[shard])
            yield probes.append_column(
                "shard", pa.array(np.full(len(probes), shard, "int32"))
            )


def closest_in_cells(
    count: int, centres: np.ndarray, rows: pa.Table, probes: pa.Table
) -> pa.Table:
    """Return each probe's ``count`` nearest rows, from cells whose centroid similarity is at least its ``reach``."""
    rows = rows.sort_by([("cell", "ascending"), ("id", "ascending")])
    results = []
    unit_vectors = to_unit_matrix(rows["embedding"])
    cells = np.unique(rows["cell"], return_index=True, return_counts=True)
    for offset in range(0, len(probes), _TILE_QUERIES):
        block = probes.slice(offset, _TILE_QUERIES)
        queries = to_unit_matrix(block["embedding"])
        min_cosines = block["reach"].to_numpy()
        cosines = np.full((len(block), count), -np.inf)
        top_idx = np.zeros((len(block), count), np.int64)
        for cell, start, size in zip(*cells, strict=True):
            cell_probes = np.flatnonzero(queries @ centres[cell] >= min_cosines)
            for tile_start in (
                range(start, start + size, _TILE_ROWS) if len(cell_probes) else ()
            ):
                members = unit_vectors[
                    tile_start : min(tile_start + _TILE_ROWS, start + size)
                ]
                update_top_k(
                    cosines,
                    top_idx,
                    cell_probes,
                    queries[cell_probes] @ members.T,
                    tile_start,
                )
        probe_idx, slots = np.nonzero(np.isfinite(cosines))
        results.append(
            (
                offset + probe_idx,
                top_idx[probe_idx, slots],
                cosines[probe_idx, slots].clip(-1, 1),
            )
        )
    probe_idx, top_idx, cosines = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {
            "id": probes["id"].take(probe_idx),
            "other": rows["id"].take(top_idx),
            "cosine": cosines,
        }
    )


def closest_rows(count: int, rows: pa.Table, probes: pa.Table) -> pa.Table:
    """Return each probe's ``count`` nearest rows by brute-force cosine search, one block of probes at a time."""
    unit_vectors = to_unit_matrix(rows["embedding"])
    count = min(count, len(rows))
    step = max(1, _BLOCK_SIZE // len(rows))
    results = []
    for start in range(0, len(probes), step):
        cosines = (
            to_unit_matrix(probes["embedding"][start : start + step]) @ unit_vectors.T
        )
        top_idx = np.argpartition(cosines, -count, axis=1)[:, -count:]
        results.append(
            (
                top_idx.flatten(),
                np.take_along_axis(cosines, top_idx, 1).ravel().clip(-1, 1),
            )
        )
    top_idx, cosines = map(np.concatenate, zip(*results, strict=True))
    probe_idx = np.repeat(np.arange(len(probes)), count)
    return pa.table(
        {
            "id": probes["id"].take(probe_idx),
            "other": rows["id"].take(top_idx),
            "cosine": cosines,
        }
    )
