"""Compute each row's Hilbert curve index over multiple columns. The UDF is pickled by value and shipped with the task.

The curve is built on column ranks rather than raw values, so it supports any sortable type and is robust to outliers
and skew. Unlike a Z-order curve it is continuous, so any index range preserves locality in every column.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate sample size for estimating ranks. It only affects how evenly rows are distributed along the curve.
SAMPLE_ROWS = 100_000

_MAX_BITS = 12


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``points``, using Skilling's algorithm (2004)."""
    axes = points.astype(np.int64)
    bit_masks = [1 << bit for bit in reversed(range(bits))]
    for mask in bit_masks:
        for axis in axes:
            is_bit_set = axis & mask > 0
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & mask - 1)
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_bits)
            axis ^= swap_bits
    gray_code = np.zeros(axes.shape[1], np.int64)
    for mask in bit_masks:
        for axis in axes:
            gray_code = gray_code << 1 | (axis & mask > 0)
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code


def hilbert_position(df: DataFrame, columns: Sequence[str], salt: Column) -> Column:
    """Return each row's Hilbert index. Nulls rank first, and ``salt`` distributes ties across their rank range."""
    bits = min(_MAX_BITS, 63 // len(columns))
    sample = (
        df.select(*columns)
        .sample(min(SAMPLE_ROWS / max(df.count(), 1), 1.0), seed=0)
        .toArrow()
    )
    cut_indices = np.arange(1, 2 ** bits if len(sample) else 1) * len(sample) // 2**bits
    quantiles = [
        sample[name].combine_chunks().sort(null_placement="at_start").take(cut_indices)
        for name in columns
    ]

    def compute_position(values: pa.Array, salts: pa.Array) -> pa.Array:
        ranks = list(map(_ranks, values.flatten(), salts.flatten(), quantiles))
        return pa.array(hilbert_index(np.stack(ranks), bits))

    salts = [F.xxhash64(salt, F.lit(name)).alias(name) for name in columns]
    return F.arrow_udf(compute_position, "bigint")(F.struct(*columns), F.struct(*salts))


def _ranks(values: pa.Array, salts: pa.Array, quantiles: pa.Array) -> np.ndarray:
    combined = pa.concat_arrays([quantiles.cast(values.type), values])
    dense_ranks = pc.rank(
        combined, null_placement="at_start", tiebreaker="dense"
    ).to_numpy()
    quantile_ranks, value_ranks = np.split(dense_ranks, [len(quantiles)])
    min_rank = quantile_ranks.searchsorted(value_ranks)
    max_rank = quantile_ranks.searchsorted(value_ranks, "right")
    return min_rank + salts.to_numpy() % (max_rank - min_rank + 1)
