"""Top-N selection and deduplication per group.

Spark also applies rank limits of up to 1,000 on the map side (``WindowGroupLimit`` in the plan). Regardless of group
size, each task shuffles only its local top rows, so no task ever holds the whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, present
from tallyhouse.operators.joins import lookup_join


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return rows ranked at most ``n`` in their group by descending value, adding ``rank`` and ``dense_rank``.

    Ties are unbounded, so only distinct values are ranked. The input is read twice.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_tied"))
    top_values = top_n_per_group(
        value_counts, keys, [F.desc(value_col)], n, "dense_rank"
    )
    preceding_count = F.sum("_tied").over(
        Window.partitionBy(*keys).orderBy("dense_rank")
    ) - F.col("_tied")
    ranks = top_values.select(
        *keys,
        value_col,
        (preceding_count + 1).try_cast("int").alias("rank"),
        "dense_rank"
    )
    return lookup_join(
        df, ranks.filter(F.col("rank") <= n), [*keys, value_col], null_safe=True
    )


def get_max_row_per_key(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the row with the greatest value for each key, including null keys."""
    return top_n_per_group(df, keys, [value.desc()], 1, "_rank").drop("_rank")


def get_latest_versions(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version, by feed sequence, of each non-null key in a landing table."""
    return get_max_row_per_key(df.filter(present(*keys)), keys, F.col("_seq"))


def get_first_versions(df: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest ingested version of each non-null key in a landing table."""
    return top_n_per_group(
        df.filter(present(*keys)), keys, ["_ingested_at", "_seq"], 1, "_rank"
    ).drop("_rank")
