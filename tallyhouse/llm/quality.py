"""A quality classifier: kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel, which reduces training to a fixed-size linear system. Each
partition computes partial sums of the normal equations, and only those sums reach the solver. Keeping them per fold
gives every labelled row an out-of-fold score, and isotonic regression on those scores calibrates the model.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Words,
    to_list_array,
    distinct_per_segment,
    segment_sums,
    shingle_sets,
)
from tallyhouse.llm.corpus import (
    VECTORS_SCHEMA,
    apply_text_kernel,
    sum_vectors,
    to_vector_batches,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

STATISTICS = (
    "length",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "words_ending_in_symbols",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
)

_PUNCTUATION = ".,;:?'\"-()"
_IS_SYMBOL = np.isin(
    np.arange(256),
    [ord(char) for char in string.punctuation if char not in _PUNCTUATION],
)

# Smooth the ratios with this many extra plain words. Otherwise a short text like "No." would be half uppercase.
_PRIOR_WORDS = 4
_NUM_FOLDS = 5
_CALIBRATION_BINS = 500
_ROWS_PER_CHUNK = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features of standardised statistics. Their dot product approximates a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the features of each row, followed by a constant 1 for the intercept."""
        features = np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and an isotonic calibration curve that maps ``raw_scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality. Texts with no words score 0."""
        statistics = compute_text_statistics(texts)
        calibrated = np.interp(
            self.features(statistics) @ self.weights,
            self.raw_scores,
            self.probabilities,
        )
        return pa.array(calibrated * (statistics[:, STATISTICS.index("length")] > 0))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the language-independent ``STATISTICS`` over each full text."""
    words = Words.of(texts)
    counts, hashes = words.counts, words.hashes()
    bytes_per_text = np.split(words.data, words.text_bounds[1:-1])
    histogram = np.stack(
        [np.bincount(text_bytes, minlength=256) for text_bytes in bytes_per_text]
    )
    char_counts = histogram[:, 0x21:0x80].sum(axis=1) + histogram[:, 0xC0:].sum(axis=1)
    per_word = 1 / (counts + _PRIOR_WORDS)
    per_character = 1 / (char_counts + 5 * _PRIOR_WORDS)

    def count_chars(chars: str) -> np.ndarray:
        return histogram[:, list(chars.encode())].sum(axis=1)

    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.bounds[:-1][counts > 0]] = False
    trigram_counts = np.maximum(counts - 2, counts > 0)
    columns = {
        "length": np.log1p(counts),
        "word_length": np.log(per_word / per_character),
        "capitals": count_chars(string.ascii_uppercase) * per_character,
        "digits": count_chars(string.digits) * per_character,
        "punctuation": count_chars(_PUNCTUATION) * per_character,
        "symbols": histogram[:, _IS_SYMBOL].sum(axis=1) * per_character,
        "line_breaks": np.log1p(count_chars("\n") * per_word),
        "words_ending_in_symbols": segment_sums(
            _IS_SYMBOL[words.data[words.ends - 1]], words.bounds
        )
        * per_word,
        "doubled_words": segment_sums(repeats_previous, words.bounds) * per_word,
        "repeated_words": (counts - distinct_per_segment(hashes, counts)[1]) * per_word,
        "repeated_trigrams": (trigram_counts - shingle_sets(hashes, counts, 3)[1])
        * per_word,
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    bandwidth: float = 3.0,
    ridge_penalty: float = 0.1,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Null ids and other label values are
    ignored, and multiple labels for one id are averaged. With no labels, every text that contains words scores 0.5.
    """
    valid_labels_df = labels.filter(F.col("quality").isin(0, 1))
    targets_df = valid_labels_df.groupBy("doc_id").agg(F.avg("quality").alias("target"))
    statistics_df = materialize(
        docs.select(
            "doc_id",
            apply_text_kernel(_compute_statistics_lists, "array<double>").alias(
                "statistics"
            ),
        )
    )
    fold = F.pmod(F.xxhash64("statistics"), F.lit(_NUM_FOLDS)).alias("fold")
    examples_df = materialize(
        lookup_join(statistics_df, targets_df, ["doc_id"]).select(
            "statistics", "target", fold
        )
    )

    features = _sample_fourier_features(examples_df, num_features, bandwidth)
    fold_equations = _build_normal_equations(examples_df, features)
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.stack(
        [
            _solve_ridge(total_equations - held_out, ridge_penalty)
            for held_out in fold_equations
        ]
    )
    return QualityModel(
        features,
        _solve_ridge(total_equations, ridge_penalty),
        *_fit_calibration(examples_df, features, out_of_fold_weights)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each ``text``, and ``predicted``: 1 if the score is at least 0.5, else 0.

    Null texts and texts with no words score 0. Rows are scored independently, including duplicates, and empty input
    returns no rows. Other columns are preserved unless their names collide with an added column.
    """
    scored_df = docs.withColumn("score", apply_text_kernel(model.score, "double"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, unchanged."""
    return docs.filter(apply_text_kernel(model.score, "double") >= min_score)


def fit_isotonic_curve(
    positions: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on sorted points and return each block's weighted mean position and value."""
    blocks: list[np.ndarray] = []
    for block in np.column_stack([positions * weights, values * weights, weights]):
        while blocks and blocks[-1][1] * block[2] > block[1] * blocks[-1][2]:
            block = block + blocks.pop()
        blocks.append(block)
    position_sums, value_sums, weight_sums = np.transpose(blocks)
    return position_sums / weight_sums, value_sums / weight_sums


def _compute_statistics_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        compute_text_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
    )


def _sample_fourier_features(
    examples_df: DataFrame, num_features: int, bandwidth: float
) -> FourierFeatures:
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    moments = examples_df.agg(
        F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
    ).first()
    mean, stddev = np.nan_to_num(np.array(moments, float))
    # Floor the standard deviation so that a statistic with little training variance can't dominate distances on new texts.
    scale = bandwidth * np.maximum(stddev, 0.1)
    rng = np.random.default_rng(0)
    frequencies = rng.normal(size=(len(STATISTICS), num_features)) / scale[:, None]
    return FourierFeatures(mean, frequencies, rng.uniform(0, 2 * np.pi, num_features))


def _iter_example_arrays(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, ...]]:
    for chunk in (
        batch.slice(start, _ROWS_PER_CHUNK)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_CHUNK)
    ):
        statistics = chunk["statistics"].flatten().to_numpy().reshape(len(chunk), -1)
        yield features(statistics), chunk["target"].to_numpy(), chunk["fold"].to_numpy()


def _build_normal_equations(
    examples_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix ``[Z'Z | Z'y]`` for each fold."""
    shape = (len(features.phases) + 1, len(features.phases) + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(shape))
        for design, targets, folds in _iter_example_arrays(batches, features):
            for fold in np.unique(folds):
                in_fold = folds == fold
                sums[str(fold)] += design[in_fold].T @ np.column_stack(
                    [design[in_fold], targets[in_fold]]
                )
        yield from to_vector_batches(sums)

    equations = np.zeros((_NUM_FOLDS, *shape))
    for fold, total in sum_vectors(
        examples_df.mapInArrow(sum_partition, VECTORS_SCHEMA)
    ).items():
        equations[int(fold)] = total.reshape(shape)
    return equations


def _solve_ridge(equations: np.ndarray, ridge_penalty: float) -> np.ndarray:
    penalties = np.append(np.full(len(equations) - 1, ridge_penalty), 1e-9)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _fit_calibration(
    examples_df: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve from out-of-fold scores to labels, using a fixed-size histogram."""

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for design, targets, folds in _iter_example_arrays(batches, features):
            yield pa.record_batch(
                {
                    "raw": (design * out_of_fold_weights[folds])
                    .sum(axis=1)
                    .clip(-1, 2),
                    "target": targets,
                }
            )

    scores_df = examples_df.mapInArrow(score_out_of_fold, "raw double, target double")
    histogram_df = scores_df.groupBy(F.floor(F.col("raw") * _CALIBRATION_BINS)).agg(
        F.avg("raw"), F.avg("target"), F.count("*")
    )
    _, *points = np.array(sorted(histogram_df.collect()) or [(0, 0, 0.5, 1)], float).T
    return fit_isotonic_curve(*points)
