"""Compare the pattern join with brute-force matching of every pattern against every text."""

import re
from collections import Counter
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.wildcards import covers
from tallyhouse.operators import patterns
from tallyhouse.operators.patterns import (
    find_candidate_pairs,
    build_pattern_index,
    join_on_like,
    with_best_pattern,
)
from tests.support import to_sorted_tuples


def matches_like_pattern(text, pattern):
    if text is None or pattern is None:
        return False
    return bool(
        re.fullmatch(
            re.escape(pattern).replace("%", ".*").replace("_", "."), text, re.DOTALL
        )
    )


@settings(max_examples=2000, database=None, deadline=None)
@given(st.text("ab\n", max_size=8), st.text("ab%_", max_size=7))
def test_wildcard_matching_agrees_with_regex(text, pattern):
    assert covers(pattern, text) == matches_like_pattern(text, pattern)


def test_thousands_of_wildcards_do_not_backtrack():
    assert covers("%,_" * 5000 + "%", ",1" * 6000)
    assert not covers("%,_" * 5000 + "%;%", ",1" * 6000)


def test_like_join_matches_nested_loop(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(patterns, "BLOCK_BYTES", 500)
    rng = Random(0)
    texts = [
        "".join(rng.choices("aAbé😀\\\n%_", k=rng.randrange(20))) for _ in range(150)
    ]
    like_patterns = [
        "".join(rng.choice([char] * 5 + ["%", "_"]) for char in text) for text in texts
    ]
    texts, like_patterns = [*texts, *[texts[0]] * 70, None], [
        *like_patterns,
        "%",
        "%",
        "",
        "__%",
        "%a%b%",
        "%\\%",
        None,
    ]
    joined = join_on_like(
        spark.createDataFrame(enumerate(texts), "n int, body string").coalesce(2),
        "body",
        spark.createDataFrame(enumerate(like_patterns), "m int, shape string").coalesce(
            2
        ),
        "shape",
    )
    expected = [
        (n, text, m, pattern)
        for n, text in enumerate(texts)
        for m, pattern in enumerate(like_patterns)
        if matches_like_pattern(text, pattern)
    ]
    assert Counter(map(tuple, joined.collect())) == Counter(expected)


def test_best_pattern_has_most_literals_and_breaks_ties_lexicographically(spark):
    texts_df = spark.createDataFrame(
        [("abc",), ("éé",), ("x",), (None,)], "text string"
    )
    patterns_df = spark.createDataFrame(
        [(pattern,) for pattern in ("a_c", "a_c", "%bc", "a%%%_", "__")],
        "pattern string",
    )
    assert to_sorted_tuples(
        with_best_pattern(texts_df, "text", patterns_df, "pattern")
    ) == [
        (None, 0, None),
        ("abc", 3, "%bc"),
        ("x", 0, None),
        ("éé", 1, "__"),
    ]


def test_index_prunes_candidates_among_thousands_of_similar_patterns(spark):
    names_df = spark.range(5000).selectExpr("id", "left(md5(string(id)), 7) AS name")
    patterns_df = names_df.selectExpr(
        "id AS pattern_id",
        "concat('SELECT count(*) AS total FROM % ', name, ' %') AS pattern",
    )
    texts_df = names_df.selectExpr(
        "id AS text_id",
        "concat('SELECT count(*) AS total FROM t AS ', name, ' LIMIT 1') AS text",
    )
    pairs = to_sorted_tuples(
        find_candidate_pairs(texts_df, build_pattern_index(patterns_df))
    )
    assert {(n, n) for n in range(5000)} <= set(pairs)
    assert len(pairs) < 2 * 5000
