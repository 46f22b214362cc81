"""K-means clustering of L2-normalised embeddings."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import translate
from tallyhouse.plans.retrieval.kernels import to_unit_matrix
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.plans.retrieval.vectors import (
    norm,
    read_embeddings,
    with_unit_vector,
    with_features,
)
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable

SEED = 1
MAX_ITERATIONS = 20


def _nearest_centroid(centroids: np.ndarray) -> Column:
    @F.arrow_udf("int")
    def find_nearest(embeddings: pa.Array) -> pa.Array:
        scores = 2 * np.einsum("vd,cd->vc", to_unit_matrix(embeddings), centroids) - (
            centroids**2
        ).sum(axis=1)
        return pa.array(scores.argmax(axis=1), pa.int32())

    return find_nearest("embedding")


def _fill_empty_clusters(assigned: DataFrame, num_clusters: int) -> DataFrame:
    """Reassign one unit vector and its duplicates to each empty cluster, without emptying any other cluster."""
    non_empty = {
        cluster for (cluster,) in assigned.select("cluster_id").distinct().collect()
    }
    empty = [cluster for cluster in range(num_clusters) if cluster not in non_empty]
    if not empty:
        return assigned
    vector_hash = F.xxhash64("direction")
    distinct_vectors = assigned.select(
        "cluster_id", vector_hash.alias("identity")
    ).distinct()
    candidates = top_n_per_group(
        distinct_vectors, ["cluster_id"], ["identity"], num_clusters
    ).filter(F.col("rank") > 1)
    moves = dict(
        zip(
            (row.identity for row in candidates.orderBy("rank", "identity").collect()),
            empty,
            strict=False,
        )
    )
    return assigned.withColumn(
        "cluster_id", translate(vector_hash, moves, F.col("cluster_id"))
    )


def train_clusters(
    embeddings: DataFrame, path: str, num_clusters: int = 10
) -> DataFrame:
    """Fit k-means, save the centroids to ``path``, and return each valid vector's cluster and centroid distance."""
    unit_vectors = materialize(
        with_unit_vector(embeddings.select("vec_id", "embedding"))
    )
    assigned = unit_vectors.withColumn("cluster_id", F.lit(0))
    if not unit_vectors.isEmpty():
        # Unlike the default solver, the row solver handles having fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            maxIter=MAX_ITERATIONS,
            seed=SEED,
            solver="row",
            predictionCol="cluster_id",
        )
        points = with_features(unit_vectors)
        assigned = _fill_empty_clusters(
            kmeans.fit(points).transform(points), num_clusters
        )
    means = (
        with_features(assigned)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
        )
    )
    centroids = StoredTable(embeddings.sparkSession, path).overwrite(means)
    distance = norm(F.zip_with("direction", "centre", lambda value, mean: value - mean))
    # Safe to broadcast: there are at most ``num_clusters`` centroids.
    return assigned.join(F.broadcast(centroids), "cluster_id").select(
        "vec_id", "cluster_id", "cluster_size", distance.alias("distance")
    )


def assign_clusters(embeddings: DataFrame, path: str) -> DataFrame:
    """Add the ``cluster_id`` of the nearest saved centroid to valid vectors, without retraining."""
    centroids = (
        StoredTable(embeddings.sparkSession, path)
        .read()
        .orderBy("cluster_id")
        .collect()
    )
    nearest_idx = _nearest_centroid(np.array([row.centre for row in centroids]))
    return embeddings.withColumn(
        "cluster_id", F.lit([row.cluster_id for row in centroids])[nearest_idx]
    )


def embedding_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Cluster the embeddings, return every vector's assignment, and write the ``cluster_centres`` table."""
    path = f"{resolve_output_dir(spark, output_dir)}/cluster_centres"
    return train_clusters(read_embeddings(spark, data_dir), path, count)
