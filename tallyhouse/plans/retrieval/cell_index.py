"""Inverted file (IVF) index that partitions vectors into cells by nearest centroid, so searches can prune cells."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import integer_array
from tallyhouse.operators.sharded_search import search_shards
from tallyhouse.plans.retrieval.kernels import (
    iter_row_blocks,
    true_column_indices,
    to_unit_matrix,
)
from tallyhouse.plans.retrieval.vectors import with_unit_vector, with_features
from tallyhouse.sources.scratch import materialize

MAX_SHARD_VECTORS = 200_000
CELLS_PER_SHARD = 4
SEED = 1

# Added to every angle bound, since arccos magnifies rounding errors near 0.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CellIndex:
    """Indexed vectors and their cell metadata.

    Attributes:
        members: ``id``, ``embedding``, ``cell`` and ``shard`` of every vector.
        sizes: the number of vectors in each cell.
        centres: unit-length centroids, one row per cell.
        radii: per cell, the maximum angle between its centroid and a member.
        shard_cells: per shard, the range of cells that it fully or partly contains.
    """

    members: DataFrame
    sizes: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    shard_cells: list[range]

    @classmethod
    def build(
        cls, vectors: DataFrame, num_vectors: int, centroids: np.ndarray | None = None
    ) -> "CellIndex":
        """Index a materialized table of ``num_vectors`` (at least one) distinct vectors with ``id`` and ``embedding``.

        Vectors are ordered by cell and split into equally sized shards, so small cells share a shard and a large
        cell spans several. If ``centroids`` is omitted, up to ``CELLS_PER_SHARD`` are trained per shard.
        """
        shard_size = min(
            MAX_SHARD_VECTORS,
            math.ceil(
                num_vectors / vectors.sparkSession.sparkContext.defaultParallelism
            ),
        )
        if centroids is None:
            centroids = _train_centroids(
                vectors, CELLS_PER_SHARD * math.ceil(num_vectors / shard_size)
            )
        # Opposite vectors can average to a zero centroid; replace it with an arbitrary direction.
        centroids = np.where(centroids.any(axis=1, keepdims=True), centroids, 1).astype(
            "float64"
        )
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)

        @F.arrow_udf("cell int, angle double")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            cells = np.empty(len(embeddings), "int32")
            angles = np.empty(len(embeddings))
            for block in iter_row_blocks(len(embeddings), len(centroids)):
                cosines = to_unit_matrix(embeddings[block]) @ centroids.T
                cells[block], angles[block] = cosines.argmax(axis=1), np.arccos(
                    cosines.max(axis=1).clip(-1, 1)
                )
            return pa.StructArray.from_arrays([cells, angles], ["cell", "angle"])

        assigned = materialize(
            vectors.withColumn("at", assign_cell("embedding")).select(
                "id", "embedding", "at.*"
            )
        )
        sizes = np.zeros(len(centroids), "int64")
        radii = np.zeros(len(centroids))
        for cell, count, radius in (
            assigned.groupBy("cell").agg(F.count("*"), F.max("angle")).collect()
        ):
            sizes[cell], radii[cell] = count, radius

        ends = np.cumsum(sizes)
        cell_start, cell_size = (
            integer_array(values)[F.col("cell")] for values in (ends - sizes, sizes)
        )
        shard = F.floor(
            (cell_start + F.pmod(F.xxhash64("id"), cell_size)) / shard_size
        ).cast("int")
        shard_cells = [
            range(
                np.searchsorted(ends, start, "right"),
                np.searchsorted(ends, min(start + shard_size, num_vectors)) + 1,
            )
            for start in range(0, num_vectors, shard_size)
        ]
        return cls(
            assigned.select("id", "embedding", "cell", shard.alias("shard")),
            sizes,
            centroids,
            radii,
            shard_cells,
        )

    def compare_within(
        self,
        angle: float,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run ``kernel`` on each shard's rows and probes, covering every pair of members that may be within ``angle``.

        A member probes only its own cell and later ones, so each pair of cells is compared once, and skips cells that
        the triangle inequality rules out. It is sent to a shard at most once, however many cells it probes there.
        """
        centroids = self.centres
        shard_cells = self.shard_cells
        max_angles = self.radii + angle + _ANGLE_TOLERANCE
        min_cosines = np.where(max_angles < math.pi, np.cos(max_angles), -np.inf)

        def route_to_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                unit_vectors = to_unit_matrix(batch["embedding"])
                own_cells = batch["cell"].to_numpy()[:, None]
                for shard, cells in enumerate(shard_cells):
                    mask = (own_cells <= cells) & (
                        unit_vectors @ centroids[cells].T >= min_cosines[cells]
                    )
                    if (rows := np.flatnonzero(mask.any(axis=1))).size:
                        probes = batch.take(rows).append_column(
                            "cells", true_column_indices(mask[rows], cells.start)
                        )
                        yield probes.append_column(
                            "shard", pa.array(np.full(len(rows), shard, "int32"))
                        )

        probes = self.members.select("id", "embedding", "cell").mapInArrow(
            route_to_shards,
            "id bigint, embedding array<float>, cell int, cells array<int>, shard int",
        )
        return search_shards(
            self.members, probes, int(self.sizes.sum()), kernel, schema
        )


def _train_centroids(vectors: DataFrame, num_cells: int) -> np.ndarray:
    """Train up to ``num_cells`` centroids on all vectors. They only affect search cost, so a few iterations suffice."""
    kmeans = KMeans(k=num_cells, initMode="random", maxIter=3, seed=SEED, solver="row")
    return np.array(
        kmeans.fit(with_features(with_unit_vector(vectors))).clusterCenters()
    )
