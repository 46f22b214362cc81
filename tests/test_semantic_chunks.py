"""Test lexical-cohesion chunking against a brute-force search, using synthetic texts."""

import re
from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

from tallyhouse.plans.retrieval import semantic_chunks
from tests.support import (
    connect_duckdb,
    append_raw_rows,
    plan_of,
    records,
    to_sorted_tuples,
)


def brute_force_chunks(text, max_size):
    sentences = re.split(r"(?<=\n)|(?<=[.!?] )", text)
    segments = [
        sentence[offset : offset + max_size]
        for sentence in sentences
        for offset in range(0, len(sentence), max_size)
    ]
    terms = [set(re.findall(r"[^\W_]+", segment.lower())) for segment in segments]

    def compute_cohesion(boundary):
        before = set().union(*terms[max(boundary - 3, 0) : boundary])
        after = set().union(*terms[boundary : boundary + 3])
        return 1000 * len(before & after) // max(len(before | after), 1)

    def get_spans(boundaries):
        return list(pairwise([0, *boundaries, len(segments)]))

    candidates = [
        boundaries
        for count in range(len(segments))
        for boundaries in combinations(range(1, len(segments)), count)
    ]
    valid_candidates = [
        boundaries
        for boundaries in candidates
        if all(
            len("".join(segments[start:end])) <= max_size
            for start, end in get_spans(boundaries)
        )
    ]
    best_boundaries = min(
        valid_candidates,
        key=lambda boundaries: (
            sum(map(compute_cohesion, boundaries)),
            len(boundaries),
            [-boundary for boundary in boundaries],
        ),
    )
    return [
        (
            chunk_no,
            len("".join(segments[:start])),
            "".join(segments[start:end]),
            compute_cohesion(end) if end < len(segments) else None,
        )
        for chunk_no, (start, end) in enumerate(get_spans(best_boundaries), start=1)
    ]


def test_chunk_boundaries_match_brute_force(spark, inbox):
    rng = Random(0)
    words = ["Été", "été", "sea", "42", "a_b", "😀", "e.g", "-"]

    def make_sentence():
        ending = rng.choice([". ", "?  ", "\n", "! \n"])
        return " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 3, 9]))) + ending

    texts = [
        "".join(make_sentence() for _ in range(rng.randint(1, 7))) for _ in range(300)
    ]
    texts += ["x" * 19 + ". y", "x" * 18 + ". y", "😀" * 41, "\n" * 12, " ", "no end"]
    append_raw_rows(
        inbox, "documents", records("doc_id text", *enumerate([*texts, "", None]))
    )
    expected = [
        (doc_id, *chunk)
        for doc_id, text in enumerate(texts)
        for chunk in brute_force_chunks(text, 20)
    ]
    assert to_sorted_tuples(semantic_chunks(spark, inbox, size=20)) == expected


def test_chunks_respect_size_limit_and_reconstruct_original_text(spark, data_dir):
    chunks_df = semantic_chunks(spark, data_dir)
    reconstructed = defaultdict(str)
    assert [dtype for _, dtype in chunks_df.dtypes] == [
        "bigint",
        "int",
        "int",
        "string",
        "int",
    ]
    assert plan_of(chunks_df).count("regexp_extract_all") == 2
    for doc_id, _, start, text, _ in to_sorted_tuples(chunks_df):
        assert (start, 0 < len(text) <= 500) == (len(reconstructed[doc_id]), True)
        reconstructed[doc_id] += text
    assert reconstructed == dict(
        connect_duckdb(data_dir)
        .sql("SELECT doc_id, text FROM documents WHERE text <> ''")
        .fetchall()
    )


def test_long_text_is_split_at_topic_boundaries(spark, inbox):
    topics = [f"Topic{n} is{n}. " * 12 for n in range(10_000, 15_000)]
    chunks_df = semantic_chunks(
        spark,
        append_raw_rows(
            inbox, "documents", records("doc_id text", (1, "".join(topics)))
        ),
        size=400,
    )
    assert [
        text for _, text in to_sorted_tuples(chunks_df, "chunk_no", "chunk_text")
    ] == topics
