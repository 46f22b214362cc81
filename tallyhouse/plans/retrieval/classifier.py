"""One-vs-rest classification of embeddings using kernel ridge regression.

The features are the unit vector and multi-scale random Fourier features of it, so labels need not be linearly
separable. Each task computes partial sums of the normal equations. The Gram matrix has a fixed size and is shared by
all labels; the right-hand side has one row per label and stays distributed. The model is the table ``label_weights``.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label, present
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.plans.retrieval.kernels import to_list_array, to_unit_matrix
from tallyhouse.plans.retrieval.vectors import read_embeddings
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable, write_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEST_EVERY = 5
WAVES = 512
RIDGE = 0.01
# Number of labels that a task scores at once. Their weights take 5 MB.
LABELS_PER_BLOCK = 1000

# Down-weight the Fourier features relative to the unit vector, so that they fit only the nonlinear residual.
_WAVE_STRENGTH = 0.3
# Search grid for the majority label's offset: the step size, and the number of steps on each side of 0.
_OFFSET_STEP, _OFFSET_STEPS = 1e-4, 10_000
_GUESS = "struct<score double, label int>"


def with_split(embeddings: DataFrame) -> DataFrame:
    """Add ``data_split``: unlabelled, test or train. The train/test split is based on the id, so it is stable."""
    splits = {
        "unlabelled": F.col("label").isNull(),
        "test": F.col("vec_id") % TEST_EVERY == 0,
    }
    return embeddings.withColumn("data_split", first_matching_label(splits, "train"))


def _build_features(embeddings: pa.Array) -> np.ndarray:
    unit_vectors = to_unit_matrix(embeddings)
    rng = np.random.RandomState(0)
    frequencies = rng.normal(size=(unit_vectors.shape[1], WAVES)) * np.geomspace(
        1, 64, WAVES
    )
    fourier = np.cos(unit_vectors @ frequencies + rng.uniform(0, 2 * np.pi, WAVES))
    return np.column_stack(
        [
            np.ones(len(unit_vectors)),
            unit_vectors,
            fourier * _WAVE_STRENGTH * np.sqrt(2 / WAVES),
        ]
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _partial_normal_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial feature sums for each ``label``, then each ``row`` of the partition's Gram matrix."""

    def to_batch(matrix: np.ndarray, **keys: np.ndarray) -> pa.RecordBatch:
        nulls = pa.nulls(len(matrix), pa.int32())
        return pa.record_batch(
            {"label": nulls, "row": nulls, "sums": _matrix_to_list_array(matrix)} | keys
        )

    gram = 0
    for batch in batches:
        batch = batch.sort_by("label")
        features, (labels, starts) = _build_features(batch["embedding"]), np.unique(
            batch["label"], return_index=True
        )
        gram += features.T @ features
        yield to_batch(np.add.reduceat(features, starts), label=labels)
    if np.ndim(gram):
        yield to_batch(gram, row=np.arange(len(gram), dtype="int32"))


def train_classifier(train: DataFrame, model_dir: str) -> int | None:
    """Train on valid, labelled vectors, save the model, and return the majority label."""
    equations = materialize(
        train.select("label", "embedding")
        .mapInArrow(_partial_normal_equations, "label int, row int, sums array<double>")
        .groupBy("label", "row")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
                "sums"
            )
        )
    )
    gram = [
        sums
        for _, sums in sorted(
            equations.filter(present("row")).select("row", "sums").collect()
        )
    ]
    # The intercept isn't penalised, so that the scores of all labels add up to 1.
    inverse = np.linalg.inv(gram + np.diag(RIDGE * (np.arange(len(gram)) > 0)))

    @F.arrow_udf("array<double>")
    def solve_weights(sums: pa.Array) -> pa.Array:
        return _matrix_to_list_array(
            sums.flatten().to_numpy().reshape(len(sums), -1) @ inverse
        )

    # The first feature is the constant 1, so its sum is the label's row count.
    model = equations.filter(present("label")).select(
        "label", F.col("sums")[0], solve_weights("sums")
    )
    model = materialize(model.toDF("label", "rows", "weights"))
    majority_label = model.agg(
        F.min_by("label", F.struct(-F.col("rows"), "label"))
    ).first()[0]
    is_majority = F.col("label") == F.lit(majority_label)
    offset = F.when(
        is_majority,
        _fit_majority_offset(
            train, model.filter(is_majority), model.filter(~is_majority)
        ),
    )
    shifted = F.transform(
        "weights",
        lambda weight, index: weight + zero_if_null(F.when(index == 0, offset)),
    )
    write_tables(model_dir, label_weights=model.withColumn("weights", shifted))
    return majority_label


def _fit_majority_offset(
    train: DataFrame, majority: DataFrame, others: DataFrame
) -> float:
    """Return the smallest-magnitude offset to the majority label's score that maximises training accuracy.

    Least squares shrinks the scores towards the class priors, so without the offset a rare label may never win.
    """
    scored = _with_prediction(
        _with_prediction(train, majority).withColumnRenamed("guess", "usual"), others
    )
    margin = F.ceil((F.col("guess.score") - F.col("usual.score")) / _OFFSET_STEP).alias(
        "lead"
    )
    gain = F.count_if(F.col("usual.label") == F.col("label")) - F.count_if(
        F.col("guess.label") == F.col("label")
    )
    gains = np.zeros(2 * _OFFSET_STEPS + 1)
    for steps, net_correct in (
        scored.groupBy(margin)
        .agg(gain)
        .filter(F.abs("lead") <= _OFFSET_STEPS)
        .collect()
    ):
        gains[steps + _OFFSET_STEPS] = net_correct
    totals = gains.cumsum()
    return float(
        min(np.flatnonzero(totals == totals.max()) - _OFFSET_STEPS, key=abs)
        * _OFFSET_STEP
    )


def _best_prediction(block: DataFrame) -> Column:
    """Return the highest score and its label within one block of the model's labels."""
    model = (
        block.select("label", "weights").toArrow().sort_by([("label", "descending")])
    )
    arrays = model["label"].to_numpy(), np.array(model["weights"].to_pylist())
    broadcast_model = block.sparkSession.sparkContext.broadcast(arrays)

    @F.arrow_udf(_GUESS)
    def predict(embeddings: pa.Array) -> pa.Array:
        labels, weights = broadcast_model.value
        # Round off floating-point noise, which depends on a vector's position in its batch.
        scores = (_build_features(embeddings) @ weights.T).round(6)
        return pa.StructArray.from_arrays(
            [scores.max(axis=1), labels[scores.argmax(axis=1)]], ["score", "label"]
        )

    return predict("embedding") if len(model) else F.lit(None)


def _with_prediction(embeddings: DataFrame, model: DataFrame) -> DataFrame:
    num_blocks = -(-model.count() // LABELS_PER_BLOCK)
    scored = embeddings.withColumn("guess", F.lit(None).cast(_GUESS))
    for block in range(num_blocks):
        candidate = _best_prediction(
            model.filter(F.pmod(F.hash("label"), F.lit(num_blocks)) == block)
        )
        scored = (materialize(scored) if block else scored).withColumn(
            "guess", F.greatest("guess", candidate)
        )
    return scored


def classify(embeddings: DataFrame, model_dir: str) -> DataFrame:
    """Score valid vectors with a saved model, adding ``predicted_label`` and ``confidence`` (estimated probability)."""
    scored = _with_prediction(
        embeddings,
        StoredTable(embeddings.sparkSession, f"{model_dir}/label_weights").read(),
    )
    confidence = F.when(
        present("guess"), F.least(F.greatest("guess.score", F.lit(0.0)), F.lit(1.0))
    )
    return scored.withColumns(
        {"predicted_label": F.col("guess.label"), "confidence": confidence}
    ).drop("guess")


def compute_holdout_accuracy(
    scored: DataFrame, majority_label: int | None
) -> DataFrame:
    """Compute test accuracy and the majority-class baseline, per label and overall (under a null label)."""
    return (
        scored.filter((F.col("data_split") == "test") & present("label"))
        .rollup("label")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg((F.col("predicted_label") == F.col("label")).cast("int")).alias(
                "accuracy"
            ),
            F.avg((F.lit(majority_label) == F.col("label")).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
    )


def embedding_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a label classifier, score every vector with the saved model, and write the ``test_accuracy`` table."""
    model_dir = resolve_output_dir(spark, output_dir)
    embeddings = with_split(read_embeddings(spark, data_dir))
    majority_label = train_classifier(
        embeddings.filter(F.col("data_split") == "train"), model_dir
    )
    scored = materialize(classify(embeddings, model_dir).drop("embedding"))
    write_tables(
        model_dir, test_accuracy=compute_holdout_accuracy(scored, majority_label)
    )
    return scored
