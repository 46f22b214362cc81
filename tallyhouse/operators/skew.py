"""Hot key detection and salting to mitigate data skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, integer_array
from tallyhouse.operators.sizing import get_shuffle_partitions


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, indexed by key hash."""

    parts_by_hash: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect keys that would fill over half a shuffle partition, using a single-pass top-k sketch.

        There are fewer such keys than twice the partition count, and the sketch is sized accordingly. Approximation
        error affects only how work is distributed, never the results.
        """
        num_partitions = get_shuffle_partitions(df)
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        sketch = F.expr(
            f"approx_top_k(key_hash, {2 * num_partitions}, {4 * num_partitions + 256})"
        )
        # A single task merges the sketches, so coalesce to build one per core rather than one per file of a huge table.
        hashes = df.select(F.xxhash64(*keys).alias("key_hash")).coalesce(num_cores)
        total_rows, top_keys = hashes.agg(F.count("*"), sketch).first()
        buckets = {
            key_hash: math.ceil(2 * num_partitions * count / total_rows)
            for key_hash, count in top_keys or []
        }
        return cls(
            {key_hash: count for key_hash, count in buckets.items() if count > 1}
        )

    def parts(self, *keys: ColumnOrName) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        if not self.parts_by_hash:
            return F.lit(1)
        bucket_map = F.map_from_arrays(
            integer_array(self.parts_by_hash),
            integer_array(self.parts_by_hash.values()),
        )
        return F.coalesce(
            F.try_element_at(bucket_map, F.xxhash64(*keys)).cast("int"), F.lit(1)
        )


def row_salt(df: DataFrame) -> Column:
    """Return a salt from the row's values and partition ID, which separates duplicates in different partitions.

    The salt is independent of row order within a partition, so unlike ``rand()`` it is deterministic across task
    retries.
    """
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def stored_row_salt(df: DataFrame) -> Column:
    """Return a salt that also separates adjacent duplicates in a direct Parquet scan, falling back to ``row_salt``."""
    try:
        salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        df.select(salt)
    except AnalysisException:
        return row_salt(df)
    return salt
