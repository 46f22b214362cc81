"""Test the language and quality classifiers against single-node reference implementations, using synthetic texts."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.languages import fit_language_model, label_languages
from tallyhouse.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from tests.llm.support import documents, generate_random_words
from tests.llm.test_languages import SENTENCES_BY_LANGUAGE

TRAINING_TEXTS = {
    language: SENTENCES_BY_LANGUAGE[language] for language in ("de", "en", "ru")
}
LANGUAGE_SWITCH_PENALTY = 10


def ngrams(word):
    padded = f" {word} "
    return [
        padded[start : start + length]
        for length in range(1, 5)
        for start in range(len(padded) - length + 1)
    ]


def get_unicode_script(text):
    return unicodedata.name(text[0]).split()[0]


def compute_word_scores(word, counts):
    def log_probability(ngram, language):
        frequencies = {
            name: ngram_counts[ngram] / ngram_counts.total()
            for name, ngram_counts in counts.items()
        }
        return math.log(
            frequencies[language]
            + 0.001 * sum(frequencies.values()) / len(frequencies)
            + 1e-9
        )

    candidates = [
        language
        for language, text in TRAINING_TEXTS.items()
        if get_unicode_script(text) == get_unicode_script(word)
    ]
    scores = {
        name: sum(log_probability(ngram, name) for ngram in ngrams(word)) / 4
        for name in candidates
    }
    return {
        name: max(scores[name] - max(scores.values()), -6) if name in scores else -32
        for name in TRAINING_TEXTS
    }


def compute_best_path_score(emissions):
    path_scores = dict.fromkeys(TRAINING_TEXTS, 0)
    for scores in emissions:
        path_scores = {
            name: scores[name]
            + max(
                path_scores[name], max(path_scores.values()) - LANGUAGE_SWITCH_PENALTY
            )
            for name in TRAINING_TEXTS
        }
    return max(path_scores.values())


def test_language_labels_match_unhashed_ngram_reference(spark):
    rng, texts = Random(0), []
    for _ in range(60):
        sentences = rng.choices(list(TRAINING_TEXTS.values()), k=rng.randint(1, 4))
        words = [
            word
            for sentence in sentences
            for word in rng.choices(sentence.split(), k=rng.randint(1, 7))
        ]
        texts.append(" ".join(word[: rng.randint(1, 9)] for word in words))
    model = fit_language_model(
        spark.createDataFrame(list(TRAINING_TEXTS.items()), "lang string, text string"),
        cells=2**21,
    )
    counts = {
        name: Counter(ngram for word in text.split() for ngram in ngrams(word))
        for name, text in TRAINING_TEXTS.items()
    }

    rows = label_languages(
        documents(spark, list(enumerate(texts))), model, LANGUAGE_SWITCH_PENALTY
    ).collect()
    assert sum(len(row.spans) > 1 for row in rows) > 20
    for row in rows:
        words = list(re.finditer(r"\S+", row.text))
        emissions = [compute_word_scores(word[0], counts) for word in words]
        path = [
            next(
                span.lang for span in row.spans if span.start <= word.start() < span.end
            )
            for word in words
        ]
        path_score = sum(
            map(dict.get, emissions, path)
        ) - LANGUAGE_SWITCH_PENALTY * sum(a != b for a, b in pairwise(path))
        assert path_score == pytest.approx(compute_best_path_score(emissions), abs=1e-3)

        letter_counts = Counter(
            language
            for word, language in zip(words, path, strict=True)
            for _ in word[0]
        )
        main_lang = max(TRAINING_TEXTS, key=letter_counts.__getitem__)
        main_emissions = [
            scores
            for scores, language in zip(emissions, path, strict=True)
            if language == main_lang
        ]
        likelihoods = {
            name: math.exp(sum(scores[name] for scores in main_emissions))
            for name in TRAINING_TEXTS
        }
        score = (
            letter_counts[main_lang]
            / letter_counts.total()
            * likelihoods[main_lang]
            / sum(likelihoods.values())
        )
        assert (row.lang_pred, row.score) == (main_lang, pytest.approx(score, abs=1e-3))


def fit_ridge_regression(design, targets):
    """Fit ridge regression by least squares, adding an L2 penalty row for each weight except the intercept."""
    penalty_rows = math.sqrt(0.1) * np.eye(design.shape[1])[:-1]
    return np.linalg.lstsq(
        np.vstack([design, penalty_rows]),
        np.append(targets, np.zeros(len(penalty_rows))),
    )[0]


def fit_isotonic_regression(scores, targets):
    bins = defaultdict(list)
    for score, target in sorted(zip(scores, targets, strict=True)):
        bins[math.floor(500 * score)].append((score, target))
    blocks = list(bins.values())
    while True:
        means = np.array([np.mean(block, axis=0) for block in blocks])
        violations = np.flatnonzero(np.diff(means[:, 1]) < 0)
        if not len(violations):
            return means.T
        blocks[violations[0]] += blocks.pop(violations[0] + 1)


def test_quality_scores_match_least_squares_reference(spark):
    """Texts with more uppercase words are more likely to be labelled low quality. Some rows are duplicated."""
    rng = Random(0)
    uppercase_rates = [rng.random() for _ in range(200)]
    texts = [
        " ".join(
            f"{word.upper()}!" if rng.random() < rate else word
            for word in generate_random_words(rng, 10 + n % 50, 80)
        )
        for n, rate in enumerate(uppercase_rates)
    ]
    labels = [int(rng.random() > rate) for rate in uppercase_rates]
    ids = [*range(200), *range(20)]
    docs = documents(spark, [(n, texts[n]) for n in ids])
    model = fit_quality_model(
        docs,
        spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, quality int"),
    )

    statistics = compute_text_statistics(pa.array(texts))[ids]
    targets = np.array(labels)[ids]
    design = model.features(statistics)
    scaled = statistics / (3 * statistics.std(axis=0).clip(0.1))
    kernel = np.exp(-((scaled[:, None] - scaled) ** 2).sum(axis=2) / 2)
    assert np.abs(design[:, :-1] @ design[:, :-1].T - kernel).mean() < 0.1

    statistics_df = spark.createDataFrame(
        [(row,) for row in statistics.tolist()], "statistics array<double>"
    )
    folds = np.ravel(
        statistics_df.selectExpr("pmod(xxhash64(statistics), 5)").collect()
    )
    out_of_fold_weights = np.array(
        [
            fit_ridge_regression(design[folds != fold], targets[folds != fold])
            for fold in range(5)
        ]
    )
    calibration_curve = fit_isotonic_regression(
        (design * out_of_fold_weights[folds]).sum(axis=1).clip(-1, 2), targets
    )
    expected = np.interp(
        design @ fit_ridge_regression(design, targets), *calibration_curve
    )
    assert np.ptp(expected) > 0.5
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        expected.tolist(), abs=1e-6
    )
