import os
import zlib
from collections import defaultdict
from itertools import accumulate, permutations
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import packed_sequences
from tallyhouse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_pieces,
)
from tallyhouse.llm.tokens import TokenEncoder, tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import connect_duckdb

TEXT_FRAGMENTS = [
    *" \n\t\r.,'\u00a0\u2003\u3000\u0085é中😀1!",
    "  ",
    "the",
    "s",
    "ll",
    "Word",
    "<|endoftext|>",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return TokenEncoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


def assert_same_token_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for offsets, lengths in (
        zip(*sorted(pieces), strict=True) for pieces in sequences.values()
    ):
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_segmented_encoding_matches_reference_tokenizer(encoders, texts):
    assert_same_token_ids(*encoders, texts)


def test_encoding_matches_reference_tokenizer_across_code_points(encoders):
    assert_same_token_ids(
        *encoders,
        [" a{0}b 1{0}2 !{0}? {0}{0} x".format(chr(code)) for code in range(0x900)]
    )


@given(st.lists(st.integers(1, 11), min_size=1, max_size=6), st.sampled_from([11, 12]))
@settings(deadline=None, database=None)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    def count_next_fit_bins(ordered_lengths):
        loads = accumulate(
            ordered_lengths,
            lambda load, length: load + length if load + length <= capacity else length,
        )
        return sum(
            load == length for load, length in zip(loads, ordered_lengths, strict=True)
        )

    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        bin_count_lower_bound(np.array(lengths), capacity)
        <= min(map(count_next_fit_bins, permutations(lengths)))
        <= bins.max() + 1
    )


@pytest.mark.parametrize(
    ("lengths", "bound"),
    [([51] * 4, 4), ([34] * 7, 4), ([70] * 3 + [35] * 2, 4), ([50] * 4, 2)],
)
def test_lower_bound_improves_on_total_length_bound(lengths, bound):
    assert bin_count_lower_bound(np.array(lengths), 100) == bound


def test_best_fit_assigns_item_to_fullest_bin_with_space():
    assert best_fit_decreasing(np.array([1, 7, 5, 4]), 10).tolist() == [1, 0, 1, 1]


def test_cross_partition_exchange_reduces_sequence_count(spark, as_if_large):
    rng = Random(0)
    rows = [(doc_id, 0, rng.randint(20, 60)) for doc_id in range(1500)] + [
        (None, None, None),
        (3, 0, 100),
    ] * 2
    pieces = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint")
    )
    without_exchange, with_exchange = (
        pack_pieces(pieces, 100, partition_size=100, exchange=enabled).collect()
        for enabled in (False, True)
    )
    assert len(with_exchange) == len(rows)
    assert validate_and_count_sequences(
        with_exchange, 100
    ) < validate_and_count_sequences(without_exchange, 100)
    assert_conflicting_columns_preserved(with_exchange)


def test_packing_equal_length_pieces_is_order_independent(spark):
    pieces = spark.range(200).selectExpr(
        "id AS doc_id", "0 AS piece", "3 + id % 2 AS length"
    )
    original, repartitioned = (
        sorted(pack_pieces(df, 10).collect()) for df in (pieces, pieces.repartition(3))
    )
    assert original == repartitioned


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="length from 0 to 10"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 11)], "doc_id bigint, piece int, length bigint"
            ),
            10,
        )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(" the" * count for count in (62, 63, 64, 127, 128))]
        )
    )
    docs = with_conflicting_columns(
        documents(spark, [*texts.items(), (3, texts[3]), (None, "no id")])
    )
    pieces_by_doc = defaultdict(dict)
    for row in assemble_sequences(
        pack_pieces(tokenize_into_pieces(docs, get_tokenizer_path(), 64), 64)
    ).collect():
        for offset, length, doc_id, piece in row.pieces:
            pieces_by_doc[doc_id][piece] = np.frombuffer(row.ids, "<u4")[
                offset : offset + length
            ].tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    decoded = {}
    for doc_id, pieces in pieces_by_doc.items():
        *ids, eos_id = (
            token for index in range(len(pieces)) for token in pieces[index]
        )
        assert eos_id == 0
        assert all(len(pieces[index]) == 64 for index in range(1, len(pieces)))
        decoded[doc_id] = tokenizer.decode(ids)
    assert decoded == {doc_id: text or "" for doc_id, text in texts.items()}


def test_packs_sample_documents_near_optimally(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in (
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.01 * sum(row.length for row in rows) / 2048
    )
