"""Measure how many blocks a filter must scan when pruning relies only on per-block min/max statistics."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_of, record
from tallyhouse.functions.dates import timestamp_ntz_literal, in_time_range
from tallyhouse.functions.numbers import zero_if_null, percent
from tallyhouse.operators.reshape import with_placeholder_rows
from tallyhouse.plans.layout.blocks import FILE_LAYOUT, read_orders_with_blocks


@dataclass(frozen=True)
class EqualsPredicate:
    """An equality predicate on a single column."""

    column: str
    value: Any

    def matches(self) -> Column:
        """Return the row-level filter condition."""
        return F.col(self.column) == self.value

    def may_match(self) -> Column:
        """Return an aggregate expression that checks whether a block's min/max range could contain a match."""
        return F.lit(self.value).between(F.min(self.column), F.max(self.column))


@dataclass(frozen=True)
class TimeRangePredicate:
    """A predicate that restricts a timestamp column to the half-open interval ``[start, end)``."""

    column: str
    start: datetime
    end: datetime

    def matches(self) -> Column:
        """Return the row-level filter condition."""
        return in_time_range(self.column, self.start, self.end)

    def may_match(self) -> Column:
        """Return an aggregate expression that checks whether a block's min/max range could contain a match."""
        return (F.max(self.column) >= timestamp_ntz_literal(self.start)) & (
            F.min(self.column) < timestamp_ntz_literal(self.end)
        )


Probes = Mapping[str, Sequence[EqualsPredicate | TimeRangePredicate]]

_MARCH_PREDICATE = TimeRangePredicate(
    "order_ts", datetime(2026, 3, 1), datetime(2026, 4, 1)
)
_SKU_PREDICATE = EqualsPredicate("product_sku", "P-0000017")
ORDER_PROBES: Probes = {
    "march": [_MARCH_PREDICATE],
    "sku": [_SKU_PREDICATE],
    "shipped": [EqualsPredicate("order_status", "shipped")],
    "cancelled": [EqualsPredicate("order_status", "cancelled")],
    "march_sku": [_MARCH_PREDICATE, _SKU_PREDICATE],
}


def build_pruning_report(
    blocked_df: DataFrame, probes: Probes, layouts: Iterable[str] = (FILE_LAYOUT,)
) -> DataFrame:
    """Compare the number of blocks scanned with the number that contain matches, per layout and probe.

    A probe is a list of predicates combined with AND. For a stored table, pass ``assign_file_blocks(table)``.
    """
    probe_stats = [
        record(
            probe=F.lit(name),
            is_scanned=all_of(predicate.may_match() for predicate in predicates),
            matches=F.count_if(all_of(predicate.matches() for predicate in predicates)),
        )
        for name, predicates in probes.items()
    ]
    block_stats_df = blocked_df.groupBy("layout", "block").agg(
        F.array(*probe_stats).alias("outcomes")
    )
    return (
        with_placeholder_rows(
            block_stats_df.select("layout", F.inline("outcomes")),
            layout=layouts,
            probe=probes,
        )
        .groupBy("layout", "probe")
        .agg(
            F.count("matches").alias("blocks_total"),
            F.count_if("is_scanned").alias("blocks_scanned"),
            F.count_if(F.col("matches") > 0).alias("blocks_matching"),
            zero_if_null(F.sum("matches")).alias("rows_matching"),
        )
        .withColumn("pct_scanned", percent("blocks_scanned", "blocks_total"))
    )


def block_pruning_report(
    spark: SparkSession,
    data_dir: str,
    probes: Probes = ORDER_PROBES,
    real_files: bool = False,
) -> DataFrame:
    """Count the blocks that typical order filters scan before and after time clustering, or the physical files scanned."""
    blocked_df, layouts = read_orders_with_blocks(spark, data_dir, real_files)
    return build_pruning_report(blocked_df, probes, layouts)
