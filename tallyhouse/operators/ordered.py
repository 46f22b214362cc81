"""Window functions for groups that may be too large for one task, including a whole table.

A standard window sends all rows of a group to one task. Here rows are range-partitioned into blocks of similar
size, regardless of group, and the window runs within each block. A group that spans blocks is then adjusted
with a carry from its other blocks. Only a block's first and last groups can span blocks, so there are at most two
carries per block, which makes them safe to broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.numbers import null_safe_add, zero_if_null
from tallyhouse.operators.joins import key_join, lookup_join
from tallyhouse.operators.sizing import count_input_files
from tallyhouse.sources.scratch import materialize

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """A window function evaluated in three steps.

    ``summary`` aggregates a group's rows within one block. ``carry`` computes each block's carry from those
    summaries, over a window of the group's blocks. ``finish`` combines that carry (null if there is none) with
    a window over the rows of the block.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(_START, -1))


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        F.count("*"),
        _sum_preceding,
        lambda carry, rows: zero_if_null(carry) + F.row_number().over(rows),
    )


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row; null until the first non-null value."""
    return WindowMeasure(
        F.sum(value),
        _sum_preceding,
        lambda carry, rows: null_safe_add(
            carry, F.sum(value).over(rows.rowsBetween(_START, 0))
        ),
    )


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum over the entire group."""
    return WindowMeasure(
        F.sum(value),
        lambda summary, blocks: F.sum(summary).over(blocks.rowsBetween(_START, _END)),
        lambda carry, rows: F.coalesce(
            carry, F.sum(value).over(rows.rowsBetween(_START, _END))
        ),
    )


def previous(value: ColumnOrName) -> WindowMeasure:
    """Return a lag measure. ``value`` must be non-null and ascend in row order, like a struct of the sort columns."""
    return WindowMeasure(
        F.max(value),
        lambda summary, blocks: F.lag(summary).over(blocks),
        lambda carry, rows: F.coalesce(F.lag(value).over(rows), carry),
    )


def next_value(value: ColumnOrName) -> WindowMeasure:
    """Return a lead measure. ``value`` has the same requirements as in ``previous``."""
    return WindowMeasure(
        F.min(value),
        lambda summary, blocks: F.lead(summary).over(blocks),
        lambda carry, rows: F.coalesce(F.lead(value).over(rows), carry),
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    keep_block: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure, computed over a window partitioned by ``keys`` and sorted by ``order``.

    With ``keep_block``, the result includes the ``_block`` number, which increases with the sort order.
    """
    # Range boundaries are sampled, so materialize the blocks to give both passes the same partitioning.
    blocks = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    block_keys = [*keys, "_block"]
    carry_columns = {name: f"_carry_{name}" for name in measures}
    carries = _compute_block_carries(blocks, keys, measures).withColumnsRenamed(
        carry_columns
    )
    if count_input_files(blocks) == 1:
        # A single file means a single block, so no group can span blocks.
        carries = carries.limit(0)
    row_window = Window.partitionBy(*block_keys).orderBy(*order)
    measure_columns = {
        name: measure.finish(F.col(carry_columns[name]), row_window)
        for name, measure in measures.items()
    }
    joined = key_join(blocks, F.broadcast(carries), block_keys, "left", null_safe=True)
    result = joined.withColumns(measure_columns).drop(*carry_columns.values())
    return result if keep_block else result.drop("_block")


def _compute_block_carries(
    blocks: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute each measure's per-block carry for groups that span multiple blocks."""
    block_window = Window.partitionBy(*keys).orderBy("_block")
    return (
        blocks.groupBy(*keys, "_block")
        .agg(*[measure.summary.alias(name) for name, measure in measures.items()])
        .withColumns(
            {
                name: measure.carry(F.col(name), block_window)
                for name, measure in measures.items()
            }
        )
        .withColumn(
            "_spans", F.count("*").over(block_window.rowsBetween(_START, _END)) > 1
        )
        .filter("_spans")
        .drop("_spans")
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value: str,
    output_column: str,
) -> DataFrame:
    """Add a running total of ``value`` per key, ordered by ``time_column`` with nulls last.

    Rows with the same timestamp share a total, so they are pre-aggregated and only distinct timestamps are sorted.
    """
    subtotals = rows.groupBy(*keys, time_column).agg(F.sum(value).alias("_step"))
    totals = with_window_measures(
        subtotals,
        keys,
        [F.asc_nulls_last(time_column)],
        **{output_column: running_sum("_step")},
    )
    return lookup_join(rows, totals.drop("_step"), [*keys, time_column], null_safe=True)


def exact_quantile(
    rows: DataFrame, keys: Sequence[str], value: str, probability: float
) -> DataFrame:
    """Return the number of non-null ``values`` and their exact, linearly interpolated ``quantile`` for each key.

    Unlike Spark's ``percentile``, this doesn't hold all of a group's distinct values in one task's memory.
    """
    counts = rows.groupBy(*keys, value).agg(F.count(value).alias("_count"))
    ranked = with_window_measures(
        counts,
        keys,
        [value],
        _through=running_sum("_count"),
        _total=group_sum("_count"),
    )
    quantile_index = (F.col("_total") - 1) * probability

    def get_value_at(index: Column) -> Column:
        contains_index = (F.col("_through") - F.col("_count") <= index) & (
            index < F.col("_through")
        )
        return F.max(F.when(contains_index, F.col(value)))

    lower = get_value_at(F.floor(quantile_index))
    upper = get_value_at(F.ceil(quantile_index))
    return ranked.groupBy(*keys).agg(
        F.max("_total").alias("values"),
        (lower + (upper - lower) * F.max(quantile_index % 1)).alias("quantile"),
    )
