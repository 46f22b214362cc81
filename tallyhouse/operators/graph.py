"""Path algorithms for a directed graph given as an edge list with ``source`` and ``target`` columns.

Each iteration self-joins the paths found so far, doubling the length covered. A graph that is a thousand
levels deep therefore takes ten iterations, not a thousand. Every iteration is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.joins import many_to_many_join, iterative_lookup_join
from tallyhouse.sources.scratch import materialize, materialize_all, create_scratch_dir

# Cap on the length of cyclic walks, so that adding two lengths can't overflow.
_INFINITE_HOPS = 2**30 - 1


def _extend_paths(paths: DataFrame, max_hops: int) -> DataFrame:
    """Return the paths, plus each path of length ``max_hops`` extended by every path that starts at its target."""
    frontier = paths.filter(F.col("hops") == max_hops).select(
        "source", F.col("target").alias("via")
    )
    extended = many_to_many_join(
        frontier, paths.withColumnRenamed("source", "via"), ["via"]
    )
    return paths.union(extended.select("source", "target", F.col("hops") + max_hops))


def _single_hops(edges: DataFrame) -> DataFrame:
    return edges.select("source", "target", F.lit(1).alias("hops")).distinct()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for every pair of nodes connected by one or more edges. Cycles are allowed."""
    spark = edges.sparkSession
    new_paths = _single_hops(edges)
    max_hops = 1
    scratch_dir = create_scratch_dir(spark)
    while True:
        new_paths.write.parquet(f"{scratch_dir}/{max_hops}")
        paths = spark.read.schema(new_paths.schema).parquet(
            scratch_dir, recursiveFileLookup=True
        )
        if not paths.filter(F.col("hops") == max_hops).count():
            return paths
        shortest = (
            _extend_paths(paths, max_hops)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        new_paths = shortest.filter(F.col("hops") > max_hops)
        max_hops = max_hops * 2


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the ``hops`` of the longest path from each ``source``, or null if it reaches a cycle and is unbounded.

    The state is one row per source: its longest walk so far and that walk's ``end``. Each iteration extends every edge
    with its target's walk, and every walk with its end node's walk, which doubles the lengths along a chain.

    A walk has converged if it is shorter than every walk that just grew. Finite lengths are contiguous, so once all
    remaining walks are more than one hop longer than the converged ones, they must be unbounded.
    """
    edges = materialize(_single_hops(edges).withColumnRenamed("target", "end"))
    walks = edges.groupBy("source").agg(
        F.min("end").alias("end"), F.min("hops").alias("hops")
    )
    while True:
        prefixes = edges.withColumn("before", F.lit(None)).union(
            walks.withColumn("before", F.col("hops"))
        )
        candidates = iterative_lookup_join(
            prefixes, walks.toDF("end", "far_end", "far_hops"), ["end"], "left"
        )
        hops = F.least(F.col("hops") + zero_if_null("far_hops"), F.lit(_INFINITE_HOPS))
        next_walks = materialize(
            candidates.groupBy("source").agg(
                F.max_by(F.coalesce("far_end", "end"), hops).alias("end"),
                F.max(hops).alias("hops"),
                F.max("before").alias("before"),
            )
        )
        min_growing_hops = (
            next_walks.filter("hops > before").agg(F.min("before")).first()[0]
            or _INFINITE_HOPS
        )
        is_converged = F.col("before") < min_growing_hops
        max_converged_hops, min_unconverged_hops = next_walks.agg(
            zero_if_null(F.max(F.when(is_converged, F.col("hops")))),
            F.min(F.when(~is_converged, F.col("hops"))),
        ).first()
        if (
            min_unconverged_hops is None
            or min_unconverged_hops > max_converged_hops + 1
        ):
            return next_walks.select(
                "source", F.when(is_converged, F.col("hops")).alias("hops")
            )
        walks = next_walks.drop("before")


def propagate_labels(
    edges: DataFrame, labels: DataFrame, least_only: bool = False
) -> DataFrame:
    """Return every ``label`` on or reachable from each ``node``, or only the minimum with ``least_only``.

    Labels propagate backwards along edges until convergence, without building the transitive closure. Each node also
    has one shortcut that doubles in length per iteration (pointer jumping), so chains don't need an iteration per edge.
    """
    edges = materialize(edges.select("source", "target").distinct())
    shortcuts = edges.groupBy("source").agg(F.min("target").alias("target"))
    current_labels = labels.select("node", "label")
    keys = ["node"] if least_only else ["node", "label"]
    while True:
        propagated = iterative_lookup_join(
            edges.union(shortcuts), current_labels.toDF("target", "label"), ["target"]
        )
        candidates = current_labels.withColumn("is_new", F.lit(False)).union(
            propagated.select("source", "label", F.lit(True))
        )
        next_labels = (
            candidates.groupBy(*keys)
            .agg(F.min(F.struct("label", "is_new")).alias("best"))
            .select("node", "best.*")
        )
        extended = iterative_lookup_join(
            shortcuts, shortcuts.toDF("target", "beyond"), ["target"], "left"
        )
        next_labels, shortcuts = materialize_all(
            next_labels,
            extended.select("source", F.coalesce("beyond", "target").alias("target")),
        )
        current_labels = next_labels.drop("is_new")
        if next_labels.filter("is_new").isEmpty():
            return current_labels
