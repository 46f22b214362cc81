from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tallyhouse.llm import near_duplicates as module
from tallyhouse.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicates,
    find_similar_pairs,
)
from tallyhouse.llm.parcels import ShuffleCapacity
from tallyhouse.llm.rare_shingles import SimilarityConfig
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    numbered,
    generate_random_words,
)
from tests.support import assert_same_rows, to_sorted_tuples


def shingles(text, width):
    words = support.split_words(support.ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    ) - {()}


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    nonempty_ids = sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id])
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(nonempty_ids, 2)
    }
    return {
        pair: jaccard
        for pair, jaccard in similarities.items()
        if 100 * jaccard >= threshold_percent
    }


def brute_force_groups(texts, similarity):
    shingle_sets = {
        doc_id: shingles(text, similarity.words) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in brute_force_similar_pairs(shingle_sets, similarity.percent):
        groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id])) for doc_id in texts
    )


def build_near_duplicate_corpus():
    """Build a corpus of exact duplicates and dense, star and chain clusters of near duplicates.

    Also includes a shared passage and shingle set sizes at the similarity threshold and band boundaries.
    """
    rng = Random(1)
    cluster_base, star_center, passage, long_text, source_words = (
        generate_random_words(rng, count) for count in (90, 70, 50, 30_000, 400)
    )
    texts = [cluster_base] * 20 + [
        apply_random_edits(rng, cluster_base, rng.randint(1, 4)) for _ in range(120)
    ]
    texts += [
        star_center,
        *(apply_random_edits(rng, star_center, 2) for _ in range(40)),
    ]
    texts += [source_words[start : start + 60] for start in range(100, 300, 7)]
    texts += [
        passage + generate_random_words(rng, rng.randint(1, 30)) for _ in range(60)
    ]
    texts += [source_words[: size + 4] for size in (3, 4, 24, 32, 47, 63, 64, 86)]
    texts += [long_text, apply_random_edits(rng, long_text, 300), long_text[:22_000]]
    return numbered(
        [
            *map(" ".join, texts),
            " ".join(cluster_base).upper(),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )


def test_groups_match_brute_force_with_forced_splitting(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(module, "_ALLOWANCE_GROWTH", 8)
    texts = build_near_duplicate_corpus()
    result_df = near_duplicates(
        documents(spark, texts),
        tile_size=8,
        capacity=ShuffleCapacity(records=500, fan_out=20),
    )
    assert to_sorted_tuples(result_df) == brute_force_groups(texts, SimilarityConfig())


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=30)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    texts = build_near_duplicate_corpus()
    min_id_by_set = {
        shingles(texts[doc_id], similarity.words): doc_id
        for doc_id in sorted(texts, reverse=True)
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()},
        similarity.percent,
    )
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, texts), similarity, tile_size=32
    )
    assert_same_rows(
        pairs_df.collect(),
        [(*pair, float(jaccard)) for pair, jaccard in expected.items()],
    )
    for doc_id, size, set_id in membership_df.collect():
        assert set_id == (
            min_id_by_set[shingles(texts[doc_id], similarity.words)] if size else doc_id
        )


def test_keeps_smallest_id_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b c d e f g h"),
        (3, "A b c d e f g"),
        (3, "A b c d e f g"),
        (None, "a"),
        (8, None),
        (9, None),
    ]
    deduped_rows = drop_near_duplicates(
        support.with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [3, 8, 9]
    support.assert_conflicting_columns_preserved(deduped_rows)


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="percentage"):
        SimilarityConfig(percent=0)
