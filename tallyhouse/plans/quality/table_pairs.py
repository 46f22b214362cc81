"""Generic source-to-target reconciliation, for example of a copied table, a migration or a rebuilt data mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.differences import DIFF_TYPES, diff_rows
from tallyhouse.operators.reshape import union_all, with_placeholder_rows
from tallyhouse.sources.stored import write_tables


def side_totals(df: DataFrame, side: str, measures: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and a ``<measure>_total`` per measure. Bigints are cast to decimal to avoid overflow."""
    dtypes = dict(df.dtypes)
    measure_exprs = {
        name: df[name].cast("decimal(38,0)") if dtypes[name] == "bigint" else df[name]
        for name in measures
    }
    totals = [
        F.sum(expr).alias(f"{name}_total") for name, expr in measure_exprs.items()
    ]
    return df.agg(F.lit(side).alias("side"), F.count("*").alias("row_count"), *totals)


def reconcile(
    source_df: DataFrame,
    target_df: DataFrame,
    key_cols: Sequence[str],
    output_dir: str,
    measures: Sequence[str] = (),
    ignore_cols: Sequence[str] = (),
    trust_source_key: bool = False,
) -> DataFrame:
    """Compare two stored tables by key, excluding ``ignore_cols``, and return the differences.

    Three tables are written: ``differences``, with the source and target values returned by ``diff_rows``;
    ``difference_counts`` per ``diff_type``; and ``side_totals``.
    """
    diff_df = diff_rows(
        source_df.drop(*ignore_cols),
        target_df.drop(*ignore_cols),
        key_cols,
        trust_source_key,
    )
    by_type = with_placeholder_rows(diff_df, diff_type=DIFF_TYPES).groupBy("diff_type")
    return write_tables(
        output_dir,
        differences=diff_df,
        difference_counts=by_type.agg(F.count("key").alias("row_count")),
        side_totals=union_all(
            [
                side_totals(source_df, "source", measures),
                side_totals(target_df, "target", measures),
            ]
        ),
    )["differences"]
