"""Helpers to validate, deduplicate, sample and normalise embeddings."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize

DIMENSIONS = 64


def norm(vector: ColumnOrName) -> Column:
    """Return the L2 norm in double precision, or null if any element is null."""
    return F.sqrt(
        F.aggregate(
            vector, F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )
    )


def filter_valid_embeddings(
    embeddings: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Keep rows whose embedding has exactly ``dimensions`` finite values, not all zero, and so can be normalised."""
    is_complete = (F.size("embedding") == dimensions) & F.forall("embedding", is_finite)
    return embeddings.filter(
        is_complete & F.exists("embedding", lambda value: value != 0)
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the embeddings table."""
    return filter_valid_embeddings(read_table(spark, data_dir, "embeddings"))


def deduplicate_embeddings(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct embeddings, each with its lowest ``vec_id`` as ``id``, and the ``vec_id`` to ``id`` mapping."""
    # Sorting by whole arrays is slow. With a hash as the leading key, arrays are compared only when hashes match.
    hashed = embeddings.select(
        "vec_id", F.xxhash64("embedding").alias("hash"), "embedding"
    )
    vectors = materialize(
        hashed.groupBy("hash", "embedding").agg(F.min("vec_id").alias("id"))
    )
    id_mapping = lookup_join(hashed, vectors, ["hash", "embedding"])
    return vectors.drop("hash"), materialize(id_mapping.select("vec_id", "id"))


def sample_by_hash(df: DataFrame, id_column: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by the hash of ``id_column``."""
    candidates = df.filter(
        F.pmod(F.xxhash64(id_column), F.lit(max(df.count() // (2 * max_rows), 1))) == 0
    )
    return candidates.orderBy(F.xxhash64(id_column)).limit(max_rows)


def with_unit_vector(embeddings: DataFrame) -> DataFrame:
    """Add a ``direction`` column holding the L2-normalised embedding."""
    norms = F.array_repeat(norm("embedding"), F.size("embedding"))
    return embeddings.withColumn(
        "direction",
        F.zip_with("embedding", norms, lambda value, l2_norm: value / l2_norm),
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add the ``direction`` as the ``features`` column that MLlib expects."""
    return df.withColumn("features", array_to_vector(F.col("direction")))
