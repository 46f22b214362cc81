"""Near-duplicate detection. Groups are the exact connected components of the thresholded cosine similarity graph.

Distant cells are pruned by the triangle inequality, and each remaining pair of cells is compared once. Each task emits
only a spanning forest of its matches, so even a very large group costs about one edge per member.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.retrieval.cell_index import CellIndex
from tallyhouse.plans.retrieval.kernels import find_spanning_edges
from tallyhouse.plans.retrieval.vectors import deduplicate_embeddings, read_embeddings
from tallyhouse.sources.scratch import materialize


def _find_connected_components(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``node`` and ``component`` for the distinct vectors that have at least one edge."""
    num_vectors = vectors.count()
    if num_vectors < 2:
        return vectors.sparkSession.createDataFrame([], "node bigint, component bigint")
    edges = CellIndex.build(vectors, num_vectors).compare_within(
        math.acos(threshold),
        lambda members, probes: find_spanning_edges(members, probes, threshold),
        "source bigint, target bigint",
    )
    return connected_components(edges)


def find_duplicate_groups(embeddings: DataFrame, threshold: float) -> DataFrame:
    """Assign every valid vector to a group. The lowest ``vec_id`` is the ``group_id`` and is flagged ``is_kept``."""
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold must lie between -1 and 1")
    vectors, id_map = deduplicate_embeddings(embeddings)
    joined = lookup_join(
        id_map,
        _find_connected_components(vectors, threshold).toDF("id", "component"),
        ["id"],
        "left",
    )
    members = materialize(
        joined.select("vec_id", F.coalesce("component", "id").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min("vec_id").alias("group_id"), F.count("*").alias("group_size")
    )
    is_kept = F.col("vec_id") == F.col("group_id")
    return (
        lookup_join(members, groups, ["component"])
        .drop("component")
        .withColumn("is_kept", is_kept)
    )


def embedding_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.4
) -> DataFrame:
    """Find semantic duplicates: group vectors linked by high cosine similarity, and flag one per group to keep."""
    return find_duplicate_groups(read_embeddings(spark, data_dir), threshold)
