"""Remove boilerplate lines shared by many documents, such as notices and licence text, using only Spark built-ins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import lower_ascii, strip_ascii
from tallyhouse.llm.corpus import (
    deduplicate_by_id,
    join_by_id,
    skew_aware_join,
    text_or_empty,
    unique_column_name,
)
from tallyhouse.sources.scratch import materialize_and_clean_up, materialize

_KEY_COLUMNS = ["key_high", "key_low"]


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines repeated across documents. ``with_counts`` adds ``n_lines`` (before removal) and ``n_dropped``.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key
    has at least ``min_length`` code points and occurs in at least ``min_documents`` documents, its lines are removed
    from all of them except the one with the largest id. Keys are compared by a 128-bit hash.

    A null or empty text counts as one empty line and is returned empty, as is a text whose lines are all removed. Rows
    are first deduplicated with ``corpus.deduplicate_by_id``, and empty input returns no rows. Other columns are
    preserved unless their names collide with a count column.
    """
    docs = deduplicate_by_id(docs)
    lines_to_drop_df = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_lines_to_drop(docs, min_length, min_documents)
    )
    lines_col = unique_column_name(docs, "_lines")
    dropped_col = unique_column_name(docs, "_dropped")
    joined_df = join_by_id(
        docs, lines_to_drop_df.toDF("doc_id", dropped_col), "left"
    ).withColumns(
        {
            lines_col: _lines(),
            dropped_col: F.coalesce(dropped_col, F.array().cast("array<int>")),
        }
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    output_columns = {
        "text": F.array_join(
            F.transform(retained_positions, lambda pos: F.get(lines_col, pos)), "\n"
        )
    }
    if with_counts:
        output_columns |= {
            "n_lines": F.size(lines_col).cast("bigint"),
            "n_dropped": F.size(dropped_col).cast("bigint"),
        }
    return joined_df.withColumns(output_columns).drop(lines_col, dropped_col)


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _find_lines_to_drop(
    docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return the line positions to drop per affected document. Only hashes and positions are shuffled, never text."""
    keys_df = (
        docs.select("doc_id", F.posexplode(_lines()).alias("place", "line"))
        .withColumn("line", strip_ascii("line"))
        .filter(F.length("line") >= min_length)
        .withColumn("key", lower_ascii("line"))
    )
    hash_columns = [F.xxhash64(F.lit(name), "key").alias(name) for name in _KEY_COLUMNS]
    occurrences_df = materialize(keys_df.select("doc_id", "place", *hash_columns))
    repeated_keys_df = (
        occurrences_df.groupBy(*_KEY_COLUMNS)
        .agg(
            F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper")
        )
        .filter(F.col("holders") >= min_documents)
    )
    duplicates_df = skew_aware_join(
        occurrences_df, repeated_keys_df.drop("holders"), _KEY_COLUMNS
    ).filter(F.col("doc_id") != F.col("keeper"))
    return duplicates_df.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
