"""Approximate k-nearest-neighbour search for every vector, using an inverted file (IVF) index.

Vectors are clustered into small cells, and the cells are packed into shards. Each vector is compared with the members
of its nearest cells. It is shuffled to a shard once, however many of its cells that shard holds, so searching more
cells adds computation but never replicates a vector more than once per shard. The number of cells needed depends on how
well the data is clustered, so it is increased until the target recall is met. Recall is measured against an exact
search for a fixed-size sample of the vectors, the probes. The full collection is then searched once.
"""

import math
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.operators.sharded_search import search_all_shards, search_shards
from tallyhouse.plans.retrieval.cell_index import CellIndex
from tallyhouse.plans.retrieval.closest import (
    ROUNDING_TOLERANCE,
    closest_in_cells,
    closest_rows,
    visit_shards,
)
from tallyhouse.plans.retrieval.quantiser import to_unit_vectors, k_means
from tallyhouse.plans.retrieval.vectors import (
    deduplicate_embeddings,
    sample_by_hash,
    read_embeddings,
)
from tallyhouse.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_all,
)

# Target average number of vectors per cell.
MEETING_SIZE = 256

# Centroids are trained on a fixed number of sample rows per cell, at most 65,536 rows in total.
_MAX_CELLS = 4096
_SAMPLE_PER_CELL = 16
_LIST_GROWTH = 1.5

_PROBES = 1000
# The probes' recall must exceed the target by this many standard errors.
_MARGIN = 3

_PAIRS = "id bigint, other bigint, cosine double"


def _top_k_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        pairs.filter("id != other"), ["id"], [F.desc("cosine"), "other"], count
    ).drop("rank")


def _step(index: CellIndex, asking: DataFrame, length: int, count: int) -> DataFrame:
    """Return each query's top neighbours in its ``length`` nearest cells, as ``id``, ``other`` and ``cosine``."""
    route = partial(
        visit_shards, length, index.centres, index.sizes > 0, index.shard_cells
    )
    vectors = asking.select("id", "embedding")
    shard_queries = vectors.mapInArrow(
        route,
        vectors.schema.toNullable().add("reach", "double").add("shard", "integer"),
    )
    search_fn = partial(closest_in_cells, count + 1, index.centres)
    return _top_k_neighbours(
        search_shards(index.members, shard_queries, asking.count(), search_fn, _PAIRS),
        count,
    )


def _exact_nearest(vectors: DataFrame, probes: DataFrame, count: int) -> DataFrame:
    """Return each probe's exact nearest neighbours by brute force, as ``id``, ``other`` and ``cosine``."""
    search_fn = partial(closest_rows, count + 1)
    return _top_k_neighbours(
        search_all_shards(vectors, probes.select("id", "embedding"), search_fn, _PAIRS),
        count,
    )


def _recall_lower_bound(results: DataFrame, targets: DataFrame) -> float:
    """Return the probes' mean recall minus a margin for sampling error."""
    hit_count = F.count_if(F.col("cosine") >= F.col("worst") - ROUNDING_TOLERANCE)
    recalls = (
        targets.join(results, "id", "left")
        .groupBy("id", "wanted")
        .agg((hit_count / F.col("wanted")).alias("share"))
    )
    lower_bound = F.avg("share") - _MARGIN * F.try_divide(
        F.stddev_pop("share"), F.sqrt(F.count("*"))
    )
    return recalls.agg(F.coalesce(lower_bound, F.lit(1.0))).first()[0]


def _train_centroids(vectors: DataFrame, size: int) -> np.ndarray:
    num_cells = min(size // MEETING_SIZE + 1, _MAX_CELLS)
    sample = sample_by_hash(
        vectors.select("id", "embedding"), "id", _SAMPLE_PER_CELL * num_cells
    )
    return k_means(
        to_unit_vectors(sample.toArrow()["embedding"]), num_cells, by_angle=True
    )


def _search_neighbours(vectors: DataFrame, count: int, recall: float) -> DataFrame:
    """Return each distinct vector's approximate nearest neighbours, as ``id``, ``other`` and ``cosine``."""
    if not (size := vectors.count()):
        return vectors.selectExpr("id", "id AS other", "1D AS cosine")
    index = CellIndex.build(vectors, size, _train_centroids(vectors, size))
    length = 4 * count
    probes = materialize(
        vectors.filter(F.pmod(F.hash("id"), F.lit(size // _PROBES + 1)) == 0)
    )
    ground_truth = materialize(_exact_nearest(vectors, probes, count))
    # Whether a true neighbour is found depends only on its cell, so the tuning index can omit all other vectors.
    targets, true_neighbours = materialize_all(
        ground_truth.groupBy("id").agg(
            F.count("*").alias("wanted"), F.min("cosine").alias("worst")
        ),
        lookup_join(
            index.members,
            ground_truth.select(F.col("other").alias("id")),
            ["id"],
            "semi",
        ),
    )
    tuning_index = replace(index, members=true_neighbours)
    while _recall_lower_bound(
        _step(tuning_index, probes, length, count), targets
    ) < recall and length < len(index.centres):
        length = math.ceil(length * _LIST_GROWTH)
    return _step(index, vectors, length, count)


def find_nearest_neighbours(
    embeddings: DataFrame, count: int = 5, recall: float = 0.9, exact: bool = False
) -> DataFrame:
    """Return ``count`` approximate nearest neighbours for every valid vector, by descending cosine similarity.

    The number of cells searched grows until the probes meet the target ``recall``. With ``exact``, all pairs are
    compared instead. Vectors are deduplicated before the search. Duplicates are each other's nearest neighbours, and
    only the first ``count + 1`` by id can appear in any result.
    """
    if not 0 <= recall <= 1:
        raise ValueError(f"recall must be between 0 and 1, not {recall}")
    vectors, id_mapping = deduplicate_embeddings(embeddings)
    neighbour_ids = top_n_per_group(id_mapping, ["id"], ["vec_id"], count + 1).select(
        F.col("id").alias("other"), F.col("vec_id").alias("neighbour_id")
    )
    search = (
        partial(_exact_nearest, vectors, vectors, count)
        if exact
        else partial(_search_neighbours, vectors, count, recall)
    )
    nearest = materialize_and_clean_up(vectors.sparkSession, search)
    candidates = nearest.union(vectors.select("id", "id", F.lit(1.0)))
    ranked = F.sort_array(
        F.collect_list(
            record(negated=-F.col("cosine"), neighbour_id=F.col("neighbour_id"))
        )
    )
    top_candidates = (
        candidates.join(neighbour_ids, "other")
        .groupBy("id")
        .agg(F.slice(ranked, 1, count + 1).alias("best"))
    )
    neighbours = F.slice(
        F.filter("best", lambda candidate: candidate.neighbour_id != F.col("vec_id")),
        1,
        count,
    )
    return (
        lookup_join(id_mapping, top_candidates, ["id"])
        .select("vec_id", F.posexplode(neighbours).alias("index", "neighbour"))
        .select(
            "vec_id",
            (F.col("index") + 1).alias("neighbour_rank"),
            "neighbour.neighbour_id",
            (-F.col("neighbour.negated")).alias("cosine"),
        )
    )


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    recall: float = 0.9,
    exact: bool = False,
) -> DataFrame:
    """Run semantic search over the whole collection, returning the nearest neighbours of every vector."""
    return find_nearest_neighbours(
        read_embeddings(spark, data_dir), count, recall, exact
    )
