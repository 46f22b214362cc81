"""Connected components of an undirected graph given as ``source`` and ``target`` columns of integer ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.union_find import local_hubs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame, worth_bytes: int = 0) -> DataFrame:
    """Return every ``node`` in ``edges`` with the smallest reachable node id as its ``component``.

    Each task contracts each of its local components to one representative node, or hub. Hubs that share a node form
    the next, smaller graph. This repeats until no edges remain, then labels are propagated back through the levels.
    Hubs are chosen with a new hash seed at each level, which shrinks even a long chain by a constant factor. A node is
    shuffled once per task that contains it, regardless of its degree. ``worth_bytes`` is passed to ``lookup_join``.
    """
    levels = [_contract(edges, seed=0)]
    while not (hub_edges := _shared_node_edges(levels[-1])).isEmpty():
        levels.append(_contract(hub_edges, seed=len(levels)))
    labels = levels.pop().select("node", F.array_min("hubs").alias("root"))
    for level in reversed(levels):
        members = level.select("node", F.array_min("hubs").alias("hub"))
        propagated = lookup_join(
            members,
            labels.toDF("hub", "root"),
            ["hub"],
            "left",
            worth_bytes=worth_bytes,
        )
        labels = materialize(
            propagated.select("node", F.coalesce("root", "hub").alias("root"))
        )
    component_ids = labels.groupBy("root").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["root"], worth_bytes=worth_bytes).drop(
        "root"
    )


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.select(
        *[F.col(endpoint).cast("bigint") for endpoint in ("source", "target")]
    )
    ranked = endpoints.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in endpoints.columns
        }
    )
    hubs = ranked.mapInArrow(local_hubs, "node bigint, hub bigint")
    return materialize(hubs.groupBy("node").agg(F.collect_set("hub").alias("hubs")))


def _shared_node_edges(node_hubs: DataFrame) -> DataFrame:
    edges = node_hubs.select(
        F.array_min("hubs").alias("source"), F.explode("hubs").alias("target")
    )
    return edges.filter(F.col("source") != F.col("target"))
