"""Host-level link graph construction, and trust and distrust propagation.

Good sites rarely link to bad ones, so trust propagates forward along links from trusted seeds and distrust propagates
backward from blocked seeds. Both are personalised PageRank. A host's score is its seed weight plus a damped, evenly
split share of the score of each host that propagates to it. Scores are not normalized, so a threshold has the same
meaning regardless of crawl size.

Edges are shuffled once into bucketed adjacency lists of bounded length, so each iteration shuffles only scores. The
lists of a very high-degree host are spread over many buckets to avoid skew.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.functions.text import lower_ascii
from tallyhouse.llm.corpus import skew_aware_join, text_or_empty
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.named import bucketed
from tallyhouse.sources.scratch import materialize

SCORES = ("trust", "distrust")
# A host's neighbours are split into adjacency lists of roughly this size.
HOSTS_PER_LIST = 4096

_SENDER = ["host", "kind"]
_LIST = [*_SENDER, "list_no"]

# Comments, scripts and styles are matched only to skip them. Group 2 captures an anchor's attributes.
_ANCHOR = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|a(\s[^<>]*+))"
_LINKED_HOST = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"']+)"""
_DISOWNED = r"""(?i)\srel\s*+=\s*+["']?[\w\s]*?\b(?:nofollow|ugc)\b"""


def extract_linked_hosts(html: str = "html") -> Column:
    """Return the distinct hosts that a page links to, excluding ``nofollow`` and ``ugc`` links."""
    anchors = F.regexp_extract_all(text_or_empty(html), F.lit(_ANCHOR), 2)
    followed_anchors = F.filter(
        anchors, lambda anchor: anchor.contains("//") & ~anchor.rlike(_DISOWNED)
    )
    hosts = F.array_distinct(
        F.transform(
            followed_anchors, lambda anchor: F.regexp_extract(anchor, _LINKED_HOST, 1)
        )
    )
    return F.transform(F.array_remove(hosts, ""), lower_ascii)


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Propagate the seeds' ``trust`` and ``distrust`` weights and return both scores for every ``host`` with either.

    ``edges`` has ``source`` and ``target`` columns. Duplicates, self-loops and null endpoints are ignored. Each
    iteration propagates only the previous delta and is materialized to shared storage. Iteration stops when both deltas
    sum to at most ``tolerance`` times their seed totals, which takes at most ``log(tolerance) / log(damping)`` steps.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError("damping must be between 0 and 1, and tolerance positive")
    weights = F.array(
        *[record(kind=F.lit(kind), mass=F.col(kind).cast("double")) for kind in SCORES]
    )
    deltas = [
        materialize(
            seeds.select("host", F.inline(weights)).filter(
                F.isnotnull("host") & (F.col("mass") > 0)
            )
        )
    ]
    seed_totals = delta_totals = _total_mass_by_kind(deltas[0])
    with stored_graph(edges) as graph:
        while any(
            mass > tolerance * seed_totals[kind] for kind, mass in delta_totals.items()
        ):
            deltas.append(materialize(graph.pass_on(deltas[-1], damping)))
            delta_totals = _total_mass_by_kind(deltas[-1])
    scores = [
        F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind)
        for kind in SCORES
    ]
    return union_all(deltas).groupBy("host").agg(*scores)


@dataclass(frozen=True)
class HostGraph:
    """Adjacency ``lists`` per host and score kind, and the high-degree ``hubs`` that have more than one list."""

    lists: DataFrame
    hubs: DataFrame

    def pass_on(self, masses: DataFrame, damping: float) -> DataFrame:
        """Propagate scores one hop and return the ``mass`` received per ``host`` and ``kind``."""
        replicated = _with_list_count(masses, self.hubs).withColumn(
            "list_no", F.explode(F.sequence(F.lit(1), "lists"))
        )
        mass_per_edge = (damping * F.col("mass") / F.col("fan_out")).alias("mass")
        contributions = self.lists.join(replicated, _LIST).select(
            F.explode("receivers").alias("host"), "kind", mass_per_edge
        )
        return contributions.groupBy(*_SENDER).agg(F.sum("mass").alias("mass"))


@contextmanager
def stored_graph(edges: DataFrame) -> Iterator[HostGraph]:
    """Build a graph from ``edges`` and keep it in shared storage for the duration of the context."""
    distinct_edges = (
        edges.select("source", "target")
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )
    forward = record(host=F.col("source"), kind=F.lit("trust"), next=F.col("target"))
    backward = record(
        host=F.col("target"), kind=F.lit("distrust"), next=F.col("source")
    )
    directed_edges = materialize(
        distinct_edges.select(F.inline(F.array(forward, backward)))
    )
    out_degrees = directed_edges.groupBy(*_SENDER).agg(F.count("*").alias("hub_size"))
    hubs = materialize(
        out_degrees.withColumn(
            "lists", F.ceil(F.col("hub_size") / HOSTS_PER_LIST)
        ).filter("lists > 1")
    )
    adjacency_lists = (
        _with_list_count(directed_edges, hubs)
        .groupBy(*_SENDER, (F.pmod(F.xxhash64("next"), "lists") + 1).alias("list_no"))
        .agg(
            F.collect_list("next").alias("receivers"),
            F.coalesce(F.max("hub_size"), F.count("*")).alias("fan_out"),
        )
    )
    with bucketed(adjacency_lists, _LIST) as bucketed_lists:
        yield HostGraph(bucketed_lists, hubs.drop("hub_size"))


def _with_list_count(senders: DataFrame, hubs: DataFrame) -> DataFrame:
    return skew_aware_join(senders, hubs, _SENDER, "left").fillna({"lists": 1})


def _total_mass_by_kind(masses: DataFrame) -> dict[str, float]:
    return dict(masses.groupBy("kind").sum("mass").collect())
