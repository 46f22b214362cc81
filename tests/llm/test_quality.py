import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import document_quality
from tallyhouse.llm.quality import (
    STATISTICS,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
    compute_text_statistics,
)
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_random_words
from tests.support import connect_duckdb, append_raw_rows, records, to_sorted_tuples


def test_text_statistics_match_hand_computed_values():
    _, row, _ = compute_text_statistics(pa.array(["é", "é é é é\nAB, 1%", ""]))
    assert dict(zip(STATISTICS, row, strict=True)) == pytest.approx(
        {
            "length": np.log(7),
            "word_length": np.log(2.9),
            "capitals": 2 / 29,
            "digits": 1 / 29,
            "punctuation": 1 / 29,
            "symbols": 1 / 29,
            "line_breaks": np.log(1.1),
            "words_ending_in_symbols": 0.1,
            "doubled_words": 0.3,
            "repeated_words": 0.3,
            "repeated_trigrams": 0.1,
        }
    )


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    positions, values = fit_isotonic_curve(
        np.arange(4.0), np.array([0, 0.9, 0.1, 1]), np.array([1, 1, 3, 1])
    )
    assert (positions.tolist(), values.tolist()) == (
        [0, 1.75, 3],
        pytest.approx([0, 0.3, 1]),
    )


def test_kernel_model_learns_nonlinear_boundary_and_scores_edge_cases(
    spark, as_if_large
):
    """Synthetic texts are labelled high quality only if about half their words are uppercase."""
    rng = Random(0)
    uppercase_ratios = [0, 0.5, 1] * 100
    texts = [
        " ".join(
            f"{'WORD' if n < 60 * ratio else 'word'}{w}"
            for n, w in enumerate(generate_random_words(rng, 60))
        )
        for ratio in uppercase_ratios
    ]
    docs = documents(
        spark, [*enumerate(texts), *[(None, text) for text in EDGE_CASE_TEXTS]]
    )
    labels = [
        *((n, int(uppercase_ratios[n] == 0.5)) for n in range(240)),
        (1, 1),
        (None, 0),
        (250, None),
        (251, 7),
    ]
    model = fit_quality_model(
        support.with_conflicting_columns(docs),
        spark.createDataFrame(labels, "doc_id bigint, quality int"),
    )

    scored = score_quality(docs, model).collect()
    assert [row.predicted for row in scored[240:300]] == [0, 1, 0] * 20
    assert all(0 <= row.score <= 1 for row in scored)
    assert scored[300].score == scored[301].score == 0
    filtered = drop_low_quality(support.with_conflicting_columns(docs), model).collect()
    assert [row[:2] for row in filtered] == [row[:2] for row in scored if row.predicted]
    support.assert_conflicting_columns_preserved(filtered)


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    labels = dict(
        connect_duckdb(sample_dir).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    rows = document_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out_rows]) < 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, inbox):
    held_out_ids = [n for n in range(30) if zlib.crc32(b"%d" % n) % 3 == 1]
    append_raw_rows(
        inbox,
        "documents",
        records("doc_id text", *[(n, "some words") for n in range(30)]),
    )
    append_raw_rows(
        inbox, "labels", records("doc_id quality", *[(n, 0) for n in held_out_ids])
    )
    assert set(
        to_sorted_tuples(document_quality(spark, inbox), "score", "predicted")
    ) == {(0.5, 1)}
