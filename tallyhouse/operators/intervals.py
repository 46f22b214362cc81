"""Compute overlaps between closed ranges with a sweep line instead of pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    group_sum,
    with_window_measures,
    position,
    running_sum,
)
from tallyhouse.sources.scratch import materialize


def range_endpoints(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each range into two events: the ``point`` where it ``opens`` (``low``) and ``closes`` (``high``)."""
    endpoints = F.array(
        record(point=F.col("low"), opens=F.lit(1), closes=F.lit(0)),
        record(point=F.col("high"), opens=F.lit(0), closes=F.lit(1)),
    )
    return ranges.select(*keys, F.inline(endpoints))


def sweep(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the event columns per distinct point, and add the number of ranges ``covering`` it.

    Also adds the point's ``rank`` among all ``points``, and the number of ranges ``opened`` at or before it.
    """
    counters = [name for name in events.columns if name not in (*keys, "point")]
    points = events.groupBy(*keys, "point").agg(
        *[F.sum(name).alias(name) for name in counters]
    )
    running_totals = with_window_measures(
        points,
        keys,
        ["point"],
        rank=position(),
        points=group_sum(F.lit(1)),
        opened=running_sum("opens"),
        closed=running_sum("closes"),
    )
    return running_totals.withColumn(
        "covering", F.col("opened") - F.col("closed") + F.col("closes")
    )


def overlaps_and_depths(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct range's number of ``copies``, number of other ranges it ``overlaps``, and ``depth``.

    Depth is the maximum number of ranges covering any of its points: a range maximum query over the sweep. As in a
    segment tree, maxima are precomputed for aligned segments of 1, 2, 4... points; a range needs at most two per size.
    """
    points = materialize(sweep(range_endpoints(ranges, keys), keys))
    closed_before = F.col("opened") - F.col("covering")
    lows = points.select(
        *keys,
        F.col("point").alias("low"),
        F.col("rank").alias("first"),
        closed_before.alias("gone")
    )
    highs = points.select(
        *keys, F.col("point").alias("high"), F.col("rank").alias("last"), "opened"
    )
    distinct_ranges = ranges.groupBy(*keys, "low", "high").agg(
        F.count("*").alias("copies")
    )
    ranked_ranges = lookup_join(
        lookup_join(distinct_ranges, lows, [*keys, "low"]), highs, [*keys, "high"]
    )

    length = F.col("length")
    segment_maxima = (
        points.withColumn("length", F.explode(_powers_of_two(F.col("points"))))
        .groupBy(*keys, "length", F.floor(F.col("rank") / length).alias("stretch"))
        .agg(F.max("covering").alias("peak"))
    )
    first_segment = F.ceil(F.col("first") / length)
    last_segment = F.floor((F.col("last") + 1) / length) - 1
    range_segments = ranked_ranges.withColumn(
        "length", F.explode(_powers_of_two(F.col("last") - F.col("first") + 1))
    ).withColumn(
        "stretch",
        F.explode(
            F.when(first_segment <= last_segment, F.array(first_segment, last_segment))
        ),
    )
    return (
        range_segments.join(segment_maxima, [*keys, "length", "stretch"])
        .groupBy(
            *keys,
            "first",
            "last",
            "copies",
            (F.col("opened") - F.col("gone") - 1).alias("overlaps")
        )
        .agg(F.max("peak").alias("depth"))
        .drop("first", "last")
    )


def _powers_of_two(limit: Column) -> Column:
    exponents = F.sequence(F.lit(0), F.length(F.bin(limit)) - 1)
    return F.transform(
        exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("bigint")
    )
