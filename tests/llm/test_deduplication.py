import hashlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.exact_duplicates import (
    ENTRY_DTYPE,
    drop_exact_duplicates,
    exact_duplicates,
    merge_runs,
)
from tallyhouse.llm.parcels import ShuffleCapacity
from tallyhouse.llm.repeated_lines import drop_repeated_lines
from tallyhouse.llm.repeated_passages import difference_cover, drop_repeated_passages
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    numbered,
    generate_random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_tuples


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (2, 2), (7, 3), (13, 4), (25, 6), (31, 6)]
)
def test_difference_cover_covers_every_distance(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert all(
        any((offset + distance) % period in cover for offset in cover)
        for distance in range(period)
    )


def brute_force_passages(texts, window):
    seen, results = set(), []
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, passage in enumerate(windows)
            if passage in seen
            for offset in range(window)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, deduped_text, len(words), len(removed)))
        seen.update(windows)
    return results


@pytest.mark.parametrize(
    ("window", "capacity"),
    [(13, ShuffleCapacity(500, 8)), (50, ShuffleCapacity()), (2, ShuffleCapacity())],
)
def test_passage_dedup_matches_brute_force_at_every_alignment(
    spark, as_if_large, window, capacity
):
    rng, texts = Random(window), []
    for first, second in ((first, second) for first in range(8) for second in range(8)):
        for length in (window - 1, window, window + 3):
            passage = generate_random_words(rng, length)
            texts += [
                generate_random_words(rng, offset)
                + passage
                + generate_random_words(rng, rng.randrange(3))
                for offset in (first, second)
            ]
    shared_passage = generate_random_words(rng, 60)
    single_doc_passage = generate_random_words(rng, 60)
    long_text = generate_random_words(rng, 20_000)
    texts += [
        generate_random_words(rng, rng.randrange(9)) + shared_passage
        for _ in range(100)
    ]
    texts += [
        single_doc_passage * 3,
        ["again"] * 90,
        ["again"] * 70,
        long_text,
        long_text[-500:],
    ]
    texts += [generate_random_words(rng, 300, vocabulary=2) for _ in range(8)]
    texts = numbered(
        [
            *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )
    result_df = drop_repeated_passages(documents(spark, texts), window, capacity)
    assert to_sorted_tuples(
        result_df, "doc_id", "text", "n_words", "n_removed"
    ) == brute_force_passages(texts, window)


def test_passage_dedup_reports_removed_spans_and_preserves_columns(spark):
    rows = [
        (1, "a b c . d e f"),
        (1, "a b c . d e f"),
        (2, "x a b c y A b c d e f"),
        (None, "a b c"),
    ]
    first, second = sorted(
        drop_repeated_passages(
            with_conflicting_columns(documents(spark, rows)), window=3
        ).collect()
    )
    assert (first.text, first.removed_spans) == ("a b c . d e f", [])
    assert (second.text, second.removed_spans) == ("x y A b c", [(1, 4), (8, 11)])
    support.assert_conflicting_columns_preserved([first, second])


def test_line_dedup_at_length_and_document_count_thresholds(spark, as_if_large):
    notice = "é" * 38 + "ab"
    short = "s" * 39
    rare = "r" * 40
    upper_accented = "É" * 38 + "ab"
    rows = [
        (1, f"{notice}\n{short}\n{rare}\n{rare}"),
        (2, f" \t{notice[:-2]}AB\r\n{short} \n{rare}\n\n{notice}"),
        (3, notice),
        (3, notice),
        (4, f"{short}\n{notice}\n{rare}\n{upper_accented}\n"),
        (9, f"{notice}\n{short}\n{rare}\n{notice}"),
        (7, f"{short}\n{'long ' * 50_000}"),
        (10, None),
        (11, ""),
        (None, rare),
    ]
    deduped_rows = drop_repeated_lines(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in deduped_rows
    ) == [
        (1, f"{short}\n{rare}\n{rare}", 4, 1),
        (2, f"{short} \n{rare}\n", 5, 2),
        (3, "", 1, 1),
        (4, f"{short}\n{rare}\n{upper_accented}\n", 5, 1),
        (7, rows[6][1], 2, 0),
        (9, rows[5][1], 4, 0),
        (10, "", 1, 0),
        (11, "", 1, 0),
    ]
    support.assert_conflicting_columns_preserved(deduped_rows)


@pytest.mark.parametrize(
    ("keep", "choose", "rounds_per_shuffle"),
    [("smallest", min, 1), ("largest", max, 4)],
)
def test_exact_duplicates_match_brute_force(
    spark, as_if_large, keep, choose, rounds_per_shuffle
):
    texts = numbered(
        ["Hot", "hOT"] * 200
        + generate_random_words(Random(0), 800, vocabulary=500)
        + ["É", "é", *EDGE_CASE_TEXTS]
    )
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[ascii_lower(text)].append(doc_id)
    expected = [
        (
            doc_id,
            choose(ids),
            len(ids),
            doc_id == choose(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    result_df = exact_duplicates(
        documents(spark, texts), keep, rounds_per_shuffle, entries_per_node=30
    )
    assert to_sorted_tuples(result_df) == sorted(expected)


def test_merge_runs_keeps_hash_collisions_separate():
    digest = b"d" * 32
    entries = np.array(
        [(digest + b"one", 7, 2), (digest + b"two", 1, 1), (digest + b"one", 4, 3)],
        ENTRY_DTYPE,
    )
    assert merge_runs(entries).tolist() == [
        (digest + b"one", 4, 5),
        (digest + b"two", 1, 1),
    ]


def test_exact_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [(2, "a"), (2, "a"), (1, "A"), (4, None), (3, ""), (None, "b")]
    deduped_rows = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted(row[:2] for row in deduped_rows) == [(1, "A"), (3, "")]
    support.assert_conflicting_columns_preserved(deduped_rows)


def test_line_dedup_matches_brute_force(spark):
    rng, doc_ids_by_key = Random(0), defaultdict(set)
    lines = [
        "",
        "ab",
        *(
            template.format(n)
            for n in range(40)
            for template in ("line é{}", " LINE é{}\r", "LINE É{}")
        ),
    ]
    texts = numbered(
        [*EDGE_CASE_TEXTS, *("\n".join(rng.choices(lines, k=4)) for _ in range(60))]
    )
    keyed_lines = {
        doc_id: [
            (line, ascii_lower(line).strip(" \t\v\f\r"))
            for line in (text or "").split("\n")
        ]
        for doc_id, text in texts.items()
    }
    for doc_id, doc_lines in keyed_lines.items():
        for _, key in doc_lines:
            doc_ids_by_key[key].add(doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 3 and len(ids) >= 4
    }
    expected = {
        n: "\n".join(line for line, key in doc_lines if canonical_ids.get(key, n) == n)
        for n, doc_lines in keyed_lines.items()
    }
    assert (
        dict(
            to_sorted_tuples(
                drop_repeated_lines(documents(spark, texts), 3, 4), "doc_id", "text"
            )
        )
        == expected
    )
