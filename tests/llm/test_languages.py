import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm import document_languages
from tallyhouse.llm.languages import viterbi_decode, fit_language_model, label_languages
from tests.llm.support import documents, with_conflicting_columns
from tests.support import connect_duckdb, append_raw_rows, records, to_sorted_tuples

# Synthetic test sentences.
SENTENCES_BY_LANGUAGE = {
    "en": "the quick children walked through the town with their mother and they thought about the weather",
    "de": "die schnellen kinder gingen mit ihrer mutter durch die stadt und sie dachten über das wetter nach",
    "ru": "быстрые дети шли по городу со своей матерью и думали о погоде",
    "ja": "こどもたちは まちを あるいた 天気の ことを かんがえた",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *SENTENCES_BY_LANGUAGE.items(),
        (None, "unlabelled"),
        ("xx", None),
        ("yy", "123"),
    ]
    return fit_language_model(spark.createDataFrame(rows, "lang string, text string"))


def collect_language_labels(spark, model, *texts):
    return label_languages(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts])),
        model,
    ).collect()


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    lengths = np.array([5, 0, 1, 7, 7, 2, 6])
    scores = rng.normal(size=(lengths.sum(), 3))
    expected = []
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = product(range(3), repeat=len(emissions))
        path_scores = {
            p: sum(map(np.take, emissions, p))
            - 0.7 * sum(a != b for a, b in pairwise(p))
            for p in paths
        }
        expected += max(path_scores, key=path_scores.get)
    assert viterbi_decode(scores, lengths, 0.7).tolist() == expected


def test_spans_split_on_sentences_and_scripts_but_not_single_words(spark, model):
    english = SENTENCES_BY_LANGUAGE["en"].replace("town", "stadt")
    parts = [
        ("de", SENTENCES_BY_LANGUAGE["de"]),
        ("ru", "Жук"),
        ("en", f"{english}, 42 {english}"),
    ]
    [row] = collect_language_labels(
        spark, model, " 😀 " + " – ".join(text for _, text in parts)
    )
    assert [(lang, row.text[start:end]) for start, end, lang in row.spans] == parts
    assert (row.lang_pred, row.score) == ("en", pytest.approx(0.66, abs=0.02))


def test_script_change_is_a_word_boundary(spark):
    chinese = "孩子们和母亲一起穿过小镇想着明天的天气" * 8
    rows = [("en", SENTENCES_BY_LANGUAGE["en"]), ("zh", chinese)]
    model = fit_language_model(spark.createDataFrame(rows, "lang string, text string"))
    word_prefix, letter_prefix, tie = collect_language_labels(
        spark, model, f"iPhone{chinese}", f"A{chinese}，the", "孩子们the"
    )
    assert word_prefix.spans == [(0, 6, "en"), (6, 6 + len(chinese), "zh")]
    assert [row.lang_pred for row in (word_prefix, letter_prefix, tie)] == [
        "zh",
        "zh",
        "en",
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_language_labels(
        spark, model, None, "", " \n", "12 ½ ... 😀", "", None
    )
    assert [(row.lang_pred, row.score, row.spans, row.key) for row in rows] == [
        ("und", 0, [], "key")
    ] * 6


def test_predicts_known_language_for_any_text_with_letters(spark, model):
    assert model.languages == ("de", "en", "ja", "ru")
    uppercase, long_text, kana, greek = collect_language_labels(
        spark, model, "ÜBER", "the weather " * 30_000, "ゑ", "αβγ"
    )
    assert (uppercase.lang_pred, long_text.lang_pred, kana.lang_pred) == (
        "de",
        "en",
        "ja",
    )
    assert greek.lang_pred in model.languages
    assert 0 < greek.score < 0.9


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert [
        row.lang_pred
        for row in collect_language_labels(spark, empty_model, "some words")
    ] == ["und"]


def test_held_out_accuracy(spark, sample_dir):
    true_labels = dict(
        connect_duckdb(sample_dir).sql("SELECT doc_id, lang FROM documents").fetchall()
    )
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_held_out_documents_are_excluded_from_training(spark, inbox):
    rows = [
        (
            n,
            SENTENCES_BY_LANGUAGE["de"],
            "de" if zlib.crc32(b"%d" % n) % 5 == 0 else None,
        )
        for n in range(30)
    ]
    append_raw_rows(inbox, "documents", records("doc_id text lang", *rows))
    assert set(to_sorted_tuples(document_languages(spark, inbox), "lang_pred")) == {
        ("und",)
    }
