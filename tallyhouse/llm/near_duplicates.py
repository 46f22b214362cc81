"""Exact Jaccard similarity join on word shingles, using size-banded tiles of bitmap signatures.

Documents are blocked by size band and shared rare shingle (``rare_shingles``). Blocks are split into tiles of bounded
size, which are compared pairwise: signature popcounts prune most document pairs, and the remaining candidates are
verified by intersecting their sorted shingles (``bitmaps``). None of the filters produces false negatives.

Clustering needs only enough edges to connect each component. It makes repeated passes over the blocks with a growing
comparison budget and skips pairs that are already connected, so a million near duplicates cost a few million
comparisons. A block is resolved once a pass covers it completely.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import bitmaps
from tallyhouse.llm.corpus import (
    BROADCAST_THRESHOLD_BYTES,
    deduplicate_by_id,
    join_by_id,
    skew_aware_join,
    map_texts,
    materialize_text_result,
)
from tallyhouse.llm.parcels import ShuffleCapacity
from tallyhouse.llm.rare_shingles import (
    SimilarityConfig,
    profile_shingle_sets,
    find_shared_prefix_tokens,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

TILE_SIZE = 128

_OPENING_BLOCKS = 3
_ALLOWANCE_GROWTH = 30
_ALLOWANCE_PER_LANE = 4
_UNLIMITED = 2**31 - 1
_ENDS = ("doc_id", "component", "other_id", "other_component")


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = TILE_SIZE,
    capacity: ShuffleCapacity = ShuffleCapacity(),
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length forms a single
    shingle. Null texts and texts without words have no shingles and never match. Shingles are compared by their 64-bit
    hashes. Documents are deduplicated with ``corpus.deduplicate_by_id``, other columns are ignored, and empty input
    returns no rows.
    """
    docs = deduplicate_by_id(docs)
    return materialize_text_result(
        docs.sparkSession,
        lambda: _Join.prepare(docs, similarity, tile_size, capacity).groups(),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)

    def find_duplicate_ids() -> DataFrame:
        components = _Join.prepare(
            docs, similarity, TILE_SIZE, ShuffleCapacity()
        ).groups()
        return components.filter(F.col("doc_id") != F.col("component_id")).select(
            "doc_id"
        )

    return join_by_id(
        docs, materialize_text_result(docs.sparkSession, find_duplicate_ids), "anti"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = TILE_SIZE,
    capacity: ShuffleCapacity = ShuffleCapacity(),
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    Each pair has ``set_id`` < ``other_set_id`` and a ``jaccard`` index. The second DataFrame maps each ``doc_id`` to
    its ``n_shingles`` and ``set_id``, the smallest id with the same non-empty set. The output can be quadratic in the
    number of near duplicates, so prefer ``near_duplicates`` if you only need the clusters.
    """
    join = _Join.prepare(deduplicate_by_id(docs), similarity, tile_size, capacity)
    matches, _ = join.sweep(join.seats, join.singletons(), _UNLIMITED)
    id_cols = [
        F.least("doc_id", "other_id").alias("set_id"),
        F.greatest("doc_id", "other_id").alias("other_set_id"),
    ]
    return matches.select(*id_cols, "jaccard"), join.membership


@dataclass(frozen=True)
class _Join:
    """Join state shared by all passes. Identical sets are deduplicated; ``membership`` gives their representative."""

    similarity: SimilarityConfig
    tile_size: int
    membership: DataFrame
    seats: DataFrame
    sets: DataFrame
    signatures: DataFrame

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        similarity: SimilarityConfig,
        tile_size: int,
        capacity: ShuffleCapacity,
    ) -> "_Join":
        profiles = materialize(profile_shingle_sets(docs, similarity))
        non_empty = profiles.filter(F.col("size") > 0)
        distinct_sets = materialize(
            non_empty.groupBy("digest", "size").agg(F.min("doc_id").alias("doc_id"))
        )
        set_ids = distinct_sets.select("digest", F.col("doc_id").alias("set_id"))
        membership = skew_aware_join(
            profiles.drop("repeated"), set_ids, ["digest"], "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("set_id", "doc_id").alias("set_id"),
        )
        prefixes = materialize(
            find_shared_prefix_tokens(
                docs, profiles, distinct_sets, similarity, capacity
            )
        )
        assignments = materialize(_assign_blocks(prefixes, similarity))
        assigned_docs = join_by_id(
            docs,
            materialize(assignments.filter(F.col("choice") == 1).select("doc_id")),
            "semi",
        )
        sets = materialize(
            map_texts(
                assigned_docs,
                partial(bitmaps.sign_sets, similarity),
                bitmaps.SIGNED_SETS_SCHEMA,
            )
        )
        return cls(
            similarity,
            tile_size,
            membership,
            assignments,
            sets.drop("signature"),
            materialize(sets.drop("shingles")),
        )

    def singletons(self) -> DataFrame:
        """Return the initial labels, with one component per set. A component's ``weight`` is its number of sets."""
        return self.signatures.selectExpr(
            "doc_id", "doc_id AS component", "1L AS weight"
        )

    def groups(self) -> DataFrame:
        """Run passes until all blocks are resolved, and return each document with its ``component_id``."""
        # Near duplicates share most of their blocks, so a few blocks per document are enough to connect most of them.
        initial_assignments = self.seats.filter(F.col("choice") <= _OPENING_BLOCKS)
        labels = self.singletons()
        assignments = self.seats
        budget = 1
        labels = _merge_components(
            labels, self.sweep(initial_assignments, labels, budget)[0]
        )
        while not assignments.isEmpty():
            budget = min(budget * _ALLOWANCE_GROWTH, _UNLIMITED)
            matches, unresolved = self.sweep(assignments, labels, budget)
            labels = _merge_components(labels, matches)
            assignments = skew_aware_join(
                assignments, materialize(unresolved), ["block"], "semi"
            )
        labelled = skew_aware_join(
            self.membership,
            labels.withColumnRenamed("doc_id", "set_id"),
            ["set_id"],
            "left",
        )
        return labelled.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "set_id").alias("component_id"),
        )

    def sweep(
        self, assignments: DataFrame, labels: DataFrame, budget: int
    ) -> tuple[DataFrame, DataFrame]:
        """Run one pass and return the verified cross-component matches, and each ``block`` that may contain more.

        Each tile is compared with the first ``budget`` tiles of each strip in its block. At least the top ``budget``
        candidate pairs per component are verified. Pairs are salted into buckets, which are ranked independently.
        """
        large_component = F.when(F.col("weight") > self.tile_size, F.col("component"))
        assignments = join_by_id(assignments, labels).withColumn(
            "strip", F.xxhash64("block", large_component)
        )
        strips = materialize(_unresolved_strips(assignments, self.tile_size))
        compare = partial(bitmaps.compare_tiles, self.similarity, budget)
        filtered_pairs = self._paired_tiles(assignments, strips, budget).mapInArrow(
            compare, bitmaps.CANDIDATES_SCHEMA
        )
        num_buckets = min(
            budget // _ALLOWANCE_PER_LANE + 1, get_shuffle_partitions(assignments)
        )
        salt = F.pmod(F.xxhash64("doc_id", "other_id"), F.lit(num_buckets))
        # With a lower limit, pairs that happen to hash to the same bucket would force an extra pass.
        bucket_limit = max(-(-budget // num_buckets), min(budget, _ALLOWANCE_GROWTH))
        rank_window = Window.partitionBy("component", salt).orderBy(
            F.desc("bound"), "doc_id", "other_id"
        )
        candidates = materialize(
            filtered_pairs.withColumn("rank", F.dense_rank().over(rank_window))
            .filter(F.col("rank") <= bucket_limit + 1)
            .groupBy(*_ENDS)
            .agg(
                F.min("rank").alias("rank"),
                F.bool_or(F.col("more") | (F.col("rank") > bucket_limit)).alias("more"),
            )
        )
        truncated_components = materialize(
            candidates.filter("more").select("component")
        )
        unverified_blocks = skew_aware_join(
            assignments, truncated_components, ["component"], "semi"
        ).select("block")
        over_budget_blocks = _strip_pairs(
            strips.filter(F.col("tiles") > budget)
        ).select("block")
        matches = materialize(
            self._verified(candidates.filter(F.col("rank") <= bucket_limit))
        )
        return matches, unverified_blocks.union(over_budget_blocks).distinct()

    def _paired_tiles(
        self, assignments: DataFrame, strips: DataFrame, budget: int
    ) -> DataFrame:
        """Return the ``tile`` and ``other_tile`` pairs to compare. Most blocks have a single tile and need no join."""
        with_strips = skew_aware_join(
            assignments, strips.select("strip", "tiles", "alone"), ["strip"]
        )
        with_signatures = join_by_id(with_strips, self.signatures)
        tile_id = F.xxhash64(
            "strip", F.pmod(F.xxhash64("doc_id", "block"), "tiles")
        ).alias("tile_id")
        member = F.struct(
            "doc_id", "size", "leading", "component", "weight", "signature"
        ).alias("seat")
        # Repartition first: map-side aggregation wouldn't shrink the shuffle, and would sort all the signatures.
        partitioned = with_signatures.select(tile_id, "alone", member).repartition(
            "tile_id"
        )
        tiles = materialize(
            partitioned.groupBy("tile_id", "alone").agg(
                F.collect_list("seat").alias("tile")
            )
        )
        tiles_to_join = materialize(tiles.filter(~F.col("alone")).drop("alone"))
        # One task generates all tile pairs of a multi-tile block, so at least one of these joins must shuffle them.
        pairs = _tile_pairs(strips.filter(~F.col("alone")), budget).join(
            tiles_to_join.hint("merge"), "tile_id"
        )
        pairs = skew_aware_join(
            pairs, tiles_to_join.toDF("other_tile_id", "other_tile"), ["other_tile_id"]
        )
        return pairs.select("tile", "other_tile").union(
            tiles.filter("alone").select("tile", "tile")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        sets = self.sets
        candidates = candidates.select(*_ENDS)
        other_sets = join_by_id(
            sets, candidates.select(F.col("other_id").alias("doc_id")), "semi"
        )
        other_sets = other_sets.toDF("other_id", "other_shingles")
        # Shingle sets are large, so always use a sort-merge join rather than a broadcast. AQE splits skewed keys.
        pairs = join_by_id(sets, candidates).join(other_sets.hint("merge"), "other_id")
        overlap = F.arrow_udf(bitmaps.overlaps, "bigint").asNondeterministic()(
            "shingles", "other_shingles"
        )
        total_size = F.expr("length(shingles) div 8 + length(other_shingles) div 8")
        with_overlap = pairs.select(
            *_ENDS, overlap.alias("overlap"), total_size.alias("both_sizes")
        )
        union_size = F.col("both_sizes") - F.col("overlap")
        matches = with_overlap.filter(
            100 * F.col("overlap") >= self.similarity.percent * union_size
        )
        return matches.select(*_ENDS, (F.col("overlap") / union_size).alias("jaccard"))


def _size_band(size: Column) -> Column:
    """Return the size band, defined as the bit length of ``size``."""
    return F.length(F.bin(size))


def _assign_blocks(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each document to every ``block`` that may contain a match. ``choice`` ranks its blocks, largest first.

    A pair is compared in the smaller document's size band, so documents are also assigned to bands below their own.
    Blocks with identical members are deduplicated.
    """
    own_band = _size_band(F.col("size"))
    lowest_band = _size_band(F.expr(f"(size * {similarity.percent} + 99) div 100"))
    assignments = prefixes.withColumn(
        "band", F.explode(F.sequence(lowest_band, own_band))
    ).select(
        F.xxhash64("token", "band").alias("block"),
        "doc_id",
        "size",
        (F.col("leading") & (F.col("band") == own_band)).alias("leading"),
    )
    fingerprint_cols = [
        F.bit_xor(F.xxhash64(F.lit(half), "doc_id", "leading")).alias(half)
        for half in ("high", "low")
    ]
    blocks = (
        assignments.groupBy("block")
        .agg(
            F.count("*").alias("seats"),
            F.count_if("leading").alias("crowd"),
            *fingerprint_cols,
        )
        .filter((F.col("seats") > 1) & (F.col("crowd") > 0))
        .groupBy("high", "low", "crowd")
        .agg(F.min("block").alias("block"))
    )
    block_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("crowd"), "block")
    )
    return skew_aware_join(
        assignments, materialize(blocks.select("block", "crowd")), ["block"]
    ).withColumn("choice", block_rank)


def _unresolved_strips(assignments: DataFrame, tile_size: int) -> DataFrame:
    """Return the strips (sub-blocks) of blocks that still span multiple components, with their number of ``tiles``.

    A large component gets its own strip in a block, which needs no self-comparison. The rest share a ``mixed`` strip.
    """
    strips = assignments.groupBy("block", "strip").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    block_window = Window.partitionBy("block")
    flags = {
        "open": F.min("low").over(block_window) < F.max("high").over(block_window),
        "alone": F.sum("tiles").over(block_window) == 1,
        "mixed": F.col("low") < F.col("high"),
    }
    return (
        strips.withColumns(flags)
        .filter("open")
        .select("block", "strip", "tiles", "alone", "mixed")
    )


def _strip_pairs(strips: DataFrame) -> DataFrame:
    other_strips = strips.select(
        "block",
        F.col("strip").alias("other_strip"),
        F.col("tiles").alias("other_tiles"),
    )
    return skew_aware_join(strips, other_strips, ["block"]).filter(
        (F.col("strip") != F.col("other_strip")) | F.col("mixed")
    )


def _tile_pairs(strips: DataFrame, budget: int) -> DataFrame:
    """Return the unique tile pairs in which at least one tile is among the first ``budget`` of its strip."""
    first_tiles = F.sequence(
        F.lit(0), F.least("tiles", "other_tiles", F.lit(budget)) - 1
    )
    return (
        _strip_pairs(strips)
        .withColumn("number", F.explode(first_tiles))
        .withColumn(
            "other_number", F.explode(F.sequence("number", F.col("other_tiles") - 1))
        )
        .filter(
            (F.col("number") < F.col("other_number"))
            | (F.col("strip") <= F.col("other_strip"))
        )
        .select(
            F.xxhash64("strip", "number").alias("tile_id"),
            F.xxhash64("other_strip", "other_number").alias("other_tile_id"),
        )
    )


def _merge_components(labels: DataFrame, matches: DataFrame) -> DataFrame:
    """Merge the components connected by ``matches`` and return the updated labels."""
    if matches.isEmpty():
        return labels
    edges = matches.select("component", "other_component").toDF("source", "target")
    component_mapping = connected_components(edges, BROADCAST_THRESHOLD_BYTES)
    relabelled = skew_aware_join(
        labels, component_mapping.toDF("component", "merged"), ["component"], "left"
    )
    relabelled = relabelled.select(
        "doc_id", F.coalesce("merged", "component").alias("component")
    )
    weights = materialize(
        relabelled.groupBy("component").agg(F.count("*").alias("weight"))
    )
    return materialize(skew_aware_join(relabelled, weights, ["component"]))
