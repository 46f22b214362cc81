"""Test benchmark leak detection against a brute-force reference, using synthetic benchmark items and edits."""

from random import Random

import pytest

from tallyhouse.llm import benchmark_leaks
from tallyhouse.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_words,
)
from tests.support import connect_duckdb

BENCHMARK_QUESTION = "Which of the rivers of the old kingdom runs through Überlingen before it reaches the sea?"


def benchmark(spark, *items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def min_substring_edit_distance(item, words):
    costs = [0] * (len(words) + 1)
    for item_word in item:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, word in enumerate(words):
            costs.append(
                min(
                    prev_costs[i] + (word != item_word),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


def test_detects_edited_items_at_target_recall_without_false_positives(spark):
    rng = Random(0)
    items = [
        generate_random_words(rng, length, vocabulary=300)
        for length in (5, 8, 13, 14, 20, 31, 45, 60, 110)
    ]
    injected = []
    for item_id, item in list(enumerate(items)) * 80:
        edits = rng.choice([0, len(item) // 5, len(item) // 5, len(item) // 3 + 1])
        prefix, suffix = (
            generate_random_words(rng, rng.choice([0, 0, 25]), vocabulary=300)
            for _ in range(2)
        )
        injected.append(
            (item_id, prefix + apply_random_edits(rng, item, edits) + suffix)
        )
    docs = documents(
        spark, {doc_id: " ".join(words) for doc_id, (_, words) in enumerate(injected)}
    )

    match_counts = []
    for row in find_leaks(
        docs, benchmark(spark, *enumerate(map(" ".join, items)))
    ).collect():
        item_id, words = injected[row.doc_id]
        distance = min_substring_edit_distance(items[item_id], words)
        for leak in row.leaks:
            assert (leak.item_id, leak.edits) == (item_id, distance)
            assert (
                min_substring_edit_distance(
                    items[item_id], words[leak.start : leak.end]
                )
                == distance
            )
        if distance == 0 or distance > len(items[item_id]) // 5:
            assert len(row.leaks) == (distance == 0)
        else:
            match_counts.append(len(row.leaks))
    assert sum(match_counts) >= 0.97 * len(match_counts) > 300


def test_detects_leaks_regardless_of_case_punctuation_and_position(spark):
    reformatted = "“" + BENCHMARK_QUESTION.upper().replace(" ", " —\n") + "”"
    texts = [
        reformatted,
        "filler " * 100_000 + BENCHMARK_QUESTION,
        BENCHMARK_QUESTION[:45],
        BENCHMARK_QUESTION[45:],
        "yes",
        *EDGE_CASE_TEXTS,
    ]
    items = benchmark(
        spark,
        (1, f"{BENCHMARK_QUESTION}\nA long answer follows here."),
        (2, "yes"),
        (3, None),
        (None, BENCHMARK_QUESTION),
    )
    rows = find_leaks(
        support.with_conflicting_columns(
            documents(spark, [(None, text) for text in texts])
        ),
        items,
    ).collect()
    assert [row.leaks for row in rows[:2]] == [
        [(item_id, 16, 0, start, start + 16) for item_id in (-1, 1)]
        for start in (0, 100_000)
    ]
    assert [(row.text, row.leaks) for row in rows[2:] if row.leaks] == [
        ("yes", [(2, 1, 0, 0, 1)])
    ]
    support.assert_conflicting_columns_preserved(rows)


def test_detects_short_and_unsegmented_items_in_longer_text(spark):
    chinese = "小明有三个苹果，又买了5个，现在一共有几个？"
    items = benchmark(
        spark, (1, chinese), (2, "Who wrote Silent Harbour?"), (3, "ทะเล")
    )
    texts = [
        chinese,
        f"练习题{chinese.replace('苹果', '橘子').replace('，', ', ')}答案如下",
        "so who wrote silent harbour, then",
    ]
    texts += [texts[2], "ไปทะเลกัน", "Who wrote Silent Spring?", "小明有三个朋友"]
    docs = documents(spark, [(7, text) for text in texts])
    assert [row.leaks for row in find_leaks(docs, items).collect()] == [
        [(1, 19, 0, 0, 19)],
        [(1, 19, 2, 3, 22)],
        *[[(2, 4, 0, 1, 5)]] * 2,
        [(3, 4, 0, 2, 6)],
        *[[]] * 2,
    ]
    assert drop_contaminated(docs, items, MatchConfig(min_item_words=5)).count() == 5


def test_matches_very_long_items_in_full(spark):
    rng = Random(0)
    items = [
        generate_random_words(rng, 5000, vocabulary=300),
        generate_random_words(rng, 200, vocabulary=300),
    ]
    edited_items = [
        apply_random_edits(rng, item, len(item) // 5)
        for item in [*items * 3, *[items[1]] * 40]
    ]
    texts = [
        " ".join(generate_random_words(rng, 500) + words)
        for words in [*edited_items, items[0][:3500], items[1][60:]]
    ]
    result_df = find_leaks(
        documents(spark, dict(enumerate(texts))),
        benchmark(spark, *enumerate(map(" ".join, items))),
    )
    leaks = [row.leaks for row in result_df.orderBy("doc_id").collect()]
    assert [[leak.words for leak in doc_leaks] for doc_leaks in leaks] == [
        [5000],
        [200],
    ] * 3 + [[200]] * 40 + [[], []]
    assert [doc_leaks[0].edits for doc_leaks in leaks[6:46]] == [
        min_substring_edit_distance(items[1], words) for words in edited_items[6:]
    ]


def test_handles_multi_block_and_empty_benchmarks(spark):
    items = [" ".join(generate_random_words(Random(seed), 20)) for seed in range(6)]
    docs = documents(spark, dict(enumerate([*items, " ".join(items), "clean"])))
    benchmark_df = benchmark(spark, *enumerate(items))
    config = MatchConfig(block_bytes=400)
    leaked_ids = [
        [leak.item_id for leak in row.leaks]
        for row in find_leaks(docs, benchmark_df, config).orderBy("doc_id").collect()
    ]
    assert leaked_ids == [[0], [1], [2], [3], [4], [5], [0, 1, 2, 3, 4, 5], []]
    assert drop_contaminated(
        docs, benchmark_df.union(benchmark_df), config
    ).collect() == [(7, "clean")]
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 8


def test_sample_leaks_equal_verbatim_matches(spark, sample_dir):
    verbatim_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(upper(d.text), upper(b.text))"
    rows = benchmark_leaks(spark, sample_dir).collect()
    actual = {
        (row.doc_id, int(item_id))
        for row in rows
        for item_id in row.leaked_items.split(",")
        if item_id
    }
    assert actual == set(connect_duckdb(sample_dir).sql(verbatim_sql).fetchall())
    assert all(row.contaminated == bool(row.leaked_items) for row in rows)


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="recall"):
        MatchConfig(recall=1)
