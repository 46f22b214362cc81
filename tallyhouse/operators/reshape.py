"""Helpers for unioning DataFrames and for labeling and exploding rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def explode_by_conditions(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's label in ``label_col``, in a single scan."""
    labels = F.array(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
    return df.withColumn(label_col, F.explode(labels.cast("array<string>"))).filter(
        F.col(label_col).isNotNull()
    )


def explode_lines(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a text column into one row per non-empty ``line``. ``line_no`` is 1-based and counts empty lines."""
    other_cols = [name for name in df.columns if name != text_col]
    lines = df.select(
        *other_cols, F.posexplode(F.split(text_col, r"\r?\n")).alias("line_no", "line")
    )
    return lines.withColumn("line_no", F.col("line_no") + 1).filter(F.col("line") != "")


def with_placeholder_rows(df: DataFrame, **labels: Iterable[str]) -> DataFrame:
    """Add a null-padded row for each combination of labels so that aggregations include empty groups."""
    placeholders = df.sparkSession.range(0, 1, 1, 1).drop("id")
    for name, values in labels.items():
        placeholders = placeholders.withColumn(name, F.explode(F.lit(list(values))))
    return df.unionByName(placeholders, allowMissingColumns=True)
