"""Shared helpers for corpus operators: deduplicating documents, applying text kernels, and joining results back."""

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import SLICE_BYTES, iter_slices
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import can_broadcast, get_shuffle_partitions
from tallyhouse.session import settings
from tallyhouse.sources.scratch import materialize_and_clean_up

VECTORS_SCHEMA = "name string, vector binary"

# Shuffling a corpus to add a few bytes per document costs far more than broadcasting a materialized table of this size.
BROADCAST_THRESHOLD_BYTES = 16 * 1024**2


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "_record")
    with_struct = df.withColumn(temp_col, struct_col)
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents with each other.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is kept. Checking for
    duplicates shuffles only the ids.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if not docs.groupBy("doc_id").count().filter(F.col("count") > 1).count():
        return docs
    rank_col = unique_column_name(docs, "_rank")
    window = Window.partitionBy("doc_id").orderBy(
        F.desc("text"), F.struct("*").cast("string")
    )
    return (
        docs.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join a materialized table on ``doc_id``, broadcasting it if its files are small and shuffling otherwise."""
    return docs.join(
        (
            F.broadcast(lookup_df)
            if can_broadcast(lookup_df, BROADCAST_THRESHOLD_BYTES)
            else lookup_df
        ),
        "doc_id",
        how,
    )


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_by_id``, on keys that may be skewed in ``df``. Hot keys are split if a shuffle is needed."""
    return lookup_join(df, lookup_df, keys, how, worth_bytes=BROADCAST_THRESHOLD_BYTES)


def broadcast[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a value of bounded size together with its classes, which the executors may not have installed."""
    return broadcast_pickled(spark, cloudpickle.dumps(value))


def broadcast_pickled(spark: SparkSession, pickled: bytes) -> Broadcast:
    """Broadcast an already pickled value. Each worker unpickles it once."""

    class PickledValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (pickled,)

    return spark.sparkContext.broadcast(PickledValue())


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def materialize_text_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``materialize_and_clean_up`` with Arrow batch bytes capped, as 10,000 full texts make an oversized batch."""
    with settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * SLICE_BYTES}
    ):
        return materialize_and_clean_up(spark, compute)


def _release_arrow_memory() -> None:
    """Release Arrow's unused buffers so that a reused worker does not hold them between tasks."""
    pa.default_memory_pool().release_unused()


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel as an Arrow UDF. It receives slices of non-null, valid UTF-8 texts and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in iter_slices(texts, slice_bytes)]
        )
        _release_arrow_memory()
        return values

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.make_valid_utf8(text_or_empty(column))
    )


def map_texts(
    docs: DataFrame,
    kernel: Callable[[np.ndarray, pa.Array], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to each slice of ids and non-null texts, and return the rows it produces."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], slice_bytes):
                yield kernel(batch["doc_id"][chunk].to_numpy(), batch["text"][chunk])
        _release_arrow_memory()

    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(apply, schema)


def to_vector_batches(vectors: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Serialize a task's partial sums as input rows for ``sum_vectors``."""
    for name, vector in vectors.items():
        yield pa.record_batch(
            {"name": [name], "vector": [vector.astype(np.float64).tobytes()]}
        )


def sum_vectors(partial_sums: DataFrame) -> dict[str, np.ndarray]:
    """Sum per-task vectors by name with a two-stage aggregation, collecting only the totals to the driver."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, vector in zip(
                batch["name"].to_pylist(), batch["vector"], strict=True
            ):
                totals[name] = totals.get(name, 0) + np.frombuffer(vector.as_buffer())
        yield from to_vector_batches(totals)

    salted = partial_sums.withColumn(
        "lane",
        F.spark_partition_id() % math.isqrt(get_shuffle_partitions(partial_sums)),
    )
    totals = (
        salted.groupBy("name", "lane")
        .applyInArrow(sum_batches, VECTORS_SCHEMA)
        .groupBy("name")
        .applyInArrow(sum_batches, VECTORS_SCHEMA)
    )
    return {name: np.frombuffer(vector) for name, vector in sorted(totals.collect())}
