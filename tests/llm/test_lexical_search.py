"""Test BM25 search against a brute-force reference that scores every document for every query."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import arrays, lexical_search
from tallyhouse.llm.lexical_search import BM25Config, rank_documents
from tallyhouse.llm.presence_masks import TopKDocuments, IndexShard
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    numbered,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def count_terms(text):
    return Counter(
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
    )


def reference_ranking(texts, query, config):
    docs = {
        doc_id: terms for doc_id, text in texts.items() if (terms := count_terms(text))
    }
    total_length = sum(terms.total() for terms in docs.values())
    doc_freqs = Counter(term for terms in docs.values() for term in terms)
    scores, query_terms = [], count_terms(query)
    for doc_id, terms in docs.items():
        length_norm = (
            100 - config.b + config.b * terms.total() * len(docs) // total_length
        )
        term_stats = [
            (math.log((2 * len(docs) + 2) / (2 * doc_freqs[t] + 1)), terms[t])
            for t in query_terms
            if t in terms
        ]
        score = sum(
            int(1000 * idf) * (10**9 * tf // (1000 * tf + config.k1 * length_norm))
            for idf, tf in term_stats
        )
        scores.append((-score, doc_id))
    return [
        (rank, doc_id, -score)
        for rank, (score, doc_id) in enumerate(sorted(scores)[: config.count], 1)
        if score
    ]


def items(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id bigint, text string").coalesce(1)
    )


@pytest.mark.parametrize(
    "ranking", [BM25Config(), BM25Config(k1=0, b=100, count=3, block_bytes=2000)]
)
def test_ranking_matches_brute_force(spark, as_if_large, monkeypatch, ranking):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 100)
    monkeypatch.setattr(arrays, "_SLICE_TEXTS", 70)
    rng = Random(0)
    bodies = [
        " ".join(["the", *generate_random_words(rng, rng.randrange(80), 300)])
        for _ in range(900)
    ]
    texts = numbered(
        [
            *bodies,
            *[bodies[0]] * 450,
            *EDGE_CASE_TEXTS,
            "w1 " * 100_000,
            "snake_case É—x",
        ]
    )
    queries = [
        *bodies[:8],
        " ".join(generate_random_words(rng, 400, 300)),
        "THE",
        "w1, W1!",
        "É",
        "Case",
        "unknown",
        "",
        None,
    ]
    query_rows = [(None, "one"), *enumerate(queries)]
    result_df = rank_documents(
        with_conflicting_columns(documents(spark, texts)),
        items(spark, query_rows),
        ranking,
    )
    assert to_sorted_tuples(result_df) == [
        (item_id, *hit)
        for item_id, text in query_rows
        for hit in reference_ranking(texts, text, ranking)
    ]


def test_ignores_duplicate_rows_and_returns_no_hits_for_empty_input(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (2, "b"), (None, "a")])
    queries_df = items(spark, [(5, "b"), (5, "b"), (5, "a")])
    expected = reference_ranking({1: "a b", 2: "b"}, "b", BM25Config())
    assert to_sorted_tuples(rank_documents(docs, queries_df)) == [
        (5, *hit) for hit in expected
    ]
    assert rank_documents(docs, queries_df.limit(0)).isEmpty()
    assert rank_documents(docs.limit(0), queries_df).isEmpty()


def test_prunes_masks_that_cannot_reach_top_k():
    all_doc_ids = np.arange(5000)
    rare_term_doc_ids = np.arange(0, 5000, 250)
    common_term_keys = [
        term * 5000 + all_doc_ids[all_doc_ids >> term & 1 > 0] for term in range(10)
    ]
    keys = np.concatenate([*common_term_keys, 10 * 5000 + rare_term_doc_ids])
    top_k = TopKDocuments(10)
    assert (
        IndexShard(all_doc_ids, keys, np.where(keys < 50_000, 1, 100), 11).search(
            np.arange(11), top_k
        )
        < 100
    )
    assert (
        top_k.doc_ids.tolist()
        == sorted(
            rare_term_doc_ids.tolist(), key=lambda doc_id: -(doc_id % 2**10).bit_count()
        )[:10]
    )
