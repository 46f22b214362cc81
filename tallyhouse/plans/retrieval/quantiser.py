"""Product quantisation: encode a vector as a cell id and a short code. Pickled by value, like the other kernels.

Each unit vector is assigned to the cell whose centroid has the highest cosine similarity. Its residual is split into
subvectors, and each subvector is encoded as the index of the nearest of 256 codewords in that subspace's codebook.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tallyhouse.plans.retrieval.kernels import (
    iter_row_blocks,
    true_column_indices,
    to_unit_matrix,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CODEWORDS = 256
_ROWS_PER_CODEBOOK = 16 * _CODEWORDS
_ITERATIONS = 8
_TILE_ROWS = 1024
_QUERIES_PER_PASS = 8 * _TILE_ROWS
# Allow for floating-point error: the same cosine varies slightly with summation order.
_FLOAT32_TOLERANCE = 1e-5


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    offsets = (centres**2).sum(axis=1) / 2
    blocks = iter_row_blocks(len(points), len(centres))
    return np.concatenate(
        [(points[block] @ centres.T - offsets).argmax(axis=1) for block in blocks]
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)


def k_means(
    points: np.ndarray, num_clusters: int, by_angle: bool = False
) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm. The first points seed the centroids, so the input must be shuffled."""
    centres = points[:num_clusters].copy()
    for _ in range(_ITERATIONS):
        labels = _nearest_centroids(
            points, _l2_normalise(centres) if by_angle else centres
        )
        sizes = np.bincount(labels, minlength=len(centres))
        sums = np.stack(
            [np.bincount(labels, values, len(centres)) for values in points.T], axis=1
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid embeddings to a float32 matrix with L2-normalised rows."""
    return to_unit_matrix(embeddings).astype(np.float32)


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser with cell centroids (``centres``) and one codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_cells: int, num_subspaces: int) -> "Quantiser":
        """Train on unit vectors. Small samples are padded with random vectors so the codebooks cover later data."""
        rng = np.random.default_rng(0)
        sample = rng.permutation(np.unique(sample, axis=0))
        centres = k_means(sample, num_cells, by_angle=True)
        padding = _l2_normalise(
            rng.standard_normal(
                (max(2 * _CODEWORDS - len(sample), 0), sample.shape[1]), np.float32
            )
        )
        points = np.concatenate([sample[-_ROWS_PER_CODEBOOK:], padding])
        residuals = points - centres[_nearest_centroids(points, _l2_normalise(centres))]
        return cls(
            centres,
            np.stack(
                [
                    k_means(subvectors, _CODEWORDS)
                    for subvectors in np.split(residuals, num_subspaces, axis=1)
                ]
            ),
        )

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine similarity between each unit vector and each cell centroid."""
        return vectors @ _l2_normalise(self.centres).T

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell id and PQ code of each unit vector."""
        blocks = iter_row_blocks(len(vectors), len(self.centres))
        cells = np.concatenate(
            [self.closeness(vectors[block]).argmax(axis=1) for block in blocks]
        )
        subvectors = np.split(
            vectors - self.centres[cells], len(self.codebooks), axis=1
        )
        return cells.astype(np.int32), np.stack(
            list(map(_nearest_centroids, subvectors, self.codebooks)), axis=1
        ).astype(np.uint8)

    def decode(self, cell: int, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate unit vectors from PQ codes in one cell."""
        return _l2_normalise(
            self.centres[cell]
            + self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
                len(codes), -1
            )
        )

    def route(
        self,
        sizes: np.ndarray,
        min_cells: int,
        min_candidates: int,
        embeddings: pa.Array,
    ) -> pa.StructArray:
        """Return enough ``cells`` per query to meet both minimums, and the centroid similarity threshold (``reach``)."""
        routes = []
        for block in iter_row_blocks(len(embeddings), len(sizes)):
            similarities = self.closeness(to_unit_vectors(embeddings[block]))
            order = np.argsort(-similarities, axis=1)
            query_indices = np.arange(len(similarities))
            last_rank = (
                (sizes[order].cumsum(axis=1) < min_candidates)
                .sum(axis=1)
                .clip(min_cells - 1)
                .clip(max=len(sizes) - 1)
            )
            thresholds = (
                similarities[query_indices, order[query_indices, last_rank]]
                - _FLOAT32_TOLERANCE
            )
            selected_cells = true_column_indices(
                (similarities >= thresholds[:, None]) & (sizes > 0), 0
            )
            routes.append(
                pa.StructArray.from_arrays(
                    [thresholds, selected_cells], ["reach", "cells"]
                )
            )
        return pa.concat_arrays(routes)

    def scan(self, k: int, rows: pa.Table, probes: pa.Table) -> pa.Table:
        """Return each probe's top ``k`` encoded rows from the cells whose centroid similarity is at least its ``reach``."""
        rows = rows.select(["cell", "vec_id", "code"]).sort_by(
            [("cell", "ascending"), ("vec_id", "ascending")]
        )
        packed = (
            rows["code"].cast(pa.binary(width := len(self.codebooks))).combine_chunks()
        )
        codes = np.frombuffer(
            packed.buffers()[1], np.uint8, len(rows) * width, packed.offset * width
        )
        batches = (
            probes.slice(offset, _QUERIES_PER_PASS)
            for offset in range(0, len(probes), _QUERIES_PER_PASS)
        )
        return pa.concat_tables(
            self._scan_once(k, rows, codes.reshape(-1, width), batch)
            for batch in batches
        )

    def _scan_once(
        self, k: int, rows: pa.Table, codes: np.ndarray, probes: pa.Table
    ) -> pa.Table:
        queries = to_unit_vectors(probes["embedding"])
        k = min(k, len(rows))
        thresholds = probes["reach"].to_numpy()
        unit_centroids = _l2_normalise(self.centres)
        scores = np.full((len(queries), k), -np.inf, np.float32)
        top_indices = np.zeros((len(queries), k), np.int64)
        for cell, start, size in zip(
            *np.unique(rows["cell"], return_index=True, return_counts=True), strict=True
        ):
            cell_query_indices = np.flatnonzero(
                queries @ unit_centroids[cell] >= thresholds
            )
            for offset in (
                range(start, start + size, _TILE_ROWS)
                if len(cell_query_indices)
                else ()
            ):
                decoded = self.decode(
                    cell, codes[offset : min(offset + _TILE_ROWS, start + size)]
                )
                for query_indices in np.array_split(
                    cell_query_indices, len(cell_query_indices) // _TILE_ROWS + 1
                ):
                    update_top_k(
                        scores,
                        top_indices,
                        query_indices,
                        queries[query_indices] @ decoded.T,
                        offset,
                    )
        query_indices, slots = np.nonzero(np.isfinite(scores))
        vec_ids = rows["vec_id"].take(top_indices[query_indices, slots])
        return pa.table(
            {
                "id": probes["id"].take(query_indices),
                "vec_id": vec_ids,
                "estimate": scores[query_indices, slots],
            }
        )


def update_top_k(
    scores: np.ndarray,
    top_indices: np.ndarray,
    query_indices: np.ndarray,
    tile: np.ndarray,
    offset: int,
) -> None:
    """Merge scores for consecutive rows into the given queries' top-k buffers in place, keeping each minimum first."""
    improves = tile.max(axis=1) > scores[query_indices, 0]
    k = scores.shape[1]
    query_indices, merged = query_indices[improves], np.hstack(
        [scores[query_indices[improves]], tile[improves]]
    )
    selected = np.argpartition(merged, -k, axis=1)[:, -k:]
    scores[query_indices] = np.take_along_axis(merged, selected, 1)
    top_indices[query_indices] = np.where(
        selected < k,
        top_indices[query_indices[:, None], selected.clip(max=k - 1)],
        selected - k + offset,
    )
