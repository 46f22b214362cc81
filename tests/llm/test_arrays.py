from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Words, iter_slices
from tallyhouse.llm.corpus import deduplicate_by_id
from tallyhouse.llm.parcels import bucket_of_id
from tallyhouse.llm.rare_shingles import SimilarityConfig
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    ascii_lower,
    with_conflicting_columns,
    split_words,
)

TEXTS_STRATEGY = st.lists(
    st.text("aAb\0é \t\n\x1c ", max_size=60), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes(), strict=True)))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_distinct_long_words_have_distinct_hashes():
    long_words = [
        "".join(parts) for parts in product(["aaaaaaaa", "bbbbbbbb"], repeat=6)
    ]
    long_words += ["a" * length for length in (7, 8, 9)]
    assert len(set(Words.of(pa.array(long_words)).hashes())) == len(long_words)


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingle_set_sizes_match_reference(texts, width):
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    expected_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in tokenized
    ]
    shingles, sizes = SimilarityConfig(width).sets(pa.array(texts))
    assert sizes.tolist() == list(map(len, expected_sets))
    assert len(set(shingles)) == len(set().union(*expected_sets))


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["", "a" * 25, "b", "", "c" * 9, "d"])
    assert [texts[chunk].to_pylist() for chunk in iter_slices(texts, 10)] == [
        ["", "a" * 25],
        ["b", "", "c" * 9],
        ["d"],
    ]


def test_ids_get_the_same_bucket_in_spark_and_numpy(spark):
    ids = [-(2**63), -(2**31) + 1, -7, 0, 1024, 2**31, 2**63 - 1]
    spark_buckets = (
        documents(spark, dict.fromkeys(ids))
        .select(bucket_of_id(F.col("doc_id"), 100))
        .collect()
    )
    assert [bucket for (bucket,) in spark_buckets] == bucket_of_id(
        np.array(ids), 100
    ).tolist()


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    rows = deduplicate_by_id(with_conflicting_columns(docs)).collect()
    assert sorted(row[:2] for row in rows) == [(1, "b"), (2, None)]
    assert_conflicting_columns_preserved(rows)
