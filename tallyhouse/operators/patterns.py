"""Join text values to a table of wildcard patterns without a cross join.

A text can match a pattern only if it contains every literal byte sequence in the pattern. Each pattern is therefore
indexed by one such sequence: the n-gram it shares with the fewest other patterns. An equi-join of the texts' n-grams
with that index yields a few candidates per text, which are then matched exactly. Either table may be of any size.

In a pattern, ``%`` matches any sequence of code points and ``_`` matches exactly one. There is no escape character,
matching is case-sensitive, and nulls never match.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present, record
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.wildcards import covers
from tallyhouse.operators.joins import lookup_join, many_to_many_join
from tallyhouse.operators.sizing import spread
from tallyhouse.sources.scratch import materialize, materialize_all

# Each literal is split into n-grams of the largest length that fits. The empty n-gram matches every text.
GRAM_LENGTHS = (0, 1, 2, 3, 4, 6, 8, 12)
# A text's candidates are matched in blocks, which stay around this size even if every pattern is a candidate.
BLOCK_BYTES = 4 * 1024**2


def join_on_like(
    texts: DataFrame, text: str, patterns: DataFrame, pattern: str
) -> DataFrame:
    """Inner join on ``text LIKE pattern``. The tables must not share any column names."""
    matches = _match_patterns(texts.select(text), patterns.select(pattern))
    pairs = materialize(
        matches.select(F.col("text").alias(text), F.explode("patterns").alias(pattern))
    )
    joined = many_to_many_join(
        materialize(many_to_many_join(texts, pairs, [text])), patterns, [pattern]
    )
    return joined.select(*texts.columns, *patterns.columns)


def with_best_pattern(
    texts: DataFrame, text: str, patterns: DataFrame, pattern: str
) -> DataFrame:
    """Add the distinct match count (``patterns_matched``) and most specific match (``best_pattern``) to ``texts``.

    The most specific pattern has the most literal code points, with ties broken by ascending sort order. Matches are
    aggregated without being exploded into rows.
    """

    def specificity_key(match: Column) -> Column:
        return record(vagueness=-F.length(F.translate(match, "%_", "")), pattern=match)

    summaries = (
        _match_patterns(texts.select(text), patterns.select(pattern))
        .groupBy(F.col("text").alias(text))
        .agg(
            F.sum(F.size("patterns")).alias("patterns_matched"),
            F.min(F.array_min(F.transform("patterns", specificity_key))).pattern.alias(
                "best_pattern"
            ),
        )
    )
    joined = lookup_join(texts, materialize(summaries), [text], "left")
    return joined.withColumn("patterns_matched", zero_if_null("patterns_matched"))


def build_pattern_index(patterns: DataFrame) -> DataFrame:
    """Return the rarest ``gram`` and its ``length`` per ``pattern_id``. Expects materialized, distinct patterns."""
    literals = patterns.select(
        "pattern_id",
        F.explode(F.array_distinct(F.split("pattern", "[%_]"))).alias("literal"),
    )
    valid_lengths = F.filter(
        F.lit(list(GRAM_LENGTHS)), lambda length: length <= F.octet_length("literal")
    )
    ngrams = materialize(
        _hash_ngrams(
            literals.withColumn("length", F.array_max(valid_lengths)), "literal"
        ).distinct()
    )
    ngram_counts = lookup_join(ngrams, ngrams.groupBy("gram").count(), ["gram"])
    rarest = F.min_by(
        F.struct("gram", "length"), F.struct("count", -F.col("length"), "gram")
    )
    return materialize(
        ngram_counts.groupBy("pattern_id")
        .agg(rarest.alias("rarest"))
        .select("pattern_id", "rarest.*")
    )


def find_candidate_pairs(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Return distinct (``text_id``, ``pattern_id``) pairs that share an indexed n-gram. Expects materialized texts."""
    lengths = index.agg(F.collect_set("length")).first()[0]
    ngrams = _hash_ngrams(
        spread(texts, "text_id").withColumn(
            "length", F.explode(F.lit(lengths).cast("array<int>"))
        ),
        "text",
    )
    hits = lookup_join(
        ngrams.drop("length"), index.select("gram"), ["gram"], "semi"
    ).distinct()
    return many_to_many_join(materialize(hits), index.drop("length"), ["gram"]).drop(
        "gram"
    )


def _hash_ngrams(rows: DataFrame, text: str) -> DataFrame:
    """Explode a text column into hashed n-grams of ``length`` bytes. Unlike code points, bytes allow O(1) indexing."""
    last_start = F.when(
        F.col("length") > 0, F.length(text) - F.col("length") + 1
    ).otherwise(1)
    return (
        rows.withColumn(text, F.col(text).cast("binary"))
        .filter(last_start > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn("gram", F.xxhash64(F.substring(text, "start", "length")))
        .drop(text, "start")
    )


def _numbered(df: DataFrame, name: str) -> DataFrame:
    distinct_df = df.toDF(name).filter(present(name)).distinct()
    return distinct_df.withColumn(f"{name}_id", F.monotonically_increasing_id())


def _match_patterns(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with an array of its distinct matching ``patterns``, one row per block."""
    texts, patterns = materialize_all(
        _numbered(texts, "text"), _numbered(patterns, "pattern")
    )
    num_blocks = (
        patterns.agg(F.sum(F.octet_length("pattern"))).first()[0] or 0
    ) // BLOCK_BYTES + 1
    candidates = (
        lookup_join(
            find_candidate_pairs(texts, build_pattern_index(patterns)),
            patterns,
            ["pattern_id"],
        )
        .groupBy("text_id", F.pmod(F.xxhash64("pattern_id"), F.lit(num_blocks)))
        .agg(F.collect_list("pattern").alias("patterns"))
    )

    @F.arrow_udf("array<string>")
    def filter_matching_patterns(
        text_batch: pa.Array, pattern_blocks: pa.Array
    ) -> pa.Array:
        pairs = zip(text_batch.to_pylist(), pattern_blocks, strict=True)
        return pa.array(
            [[p for p in block.as_py() if covers(p, text)] for text, block in pairs],
            pattern_blocks.type,
        )

    matched = filter_matching_patterns(F.make_valid_utf8("text"), "patterns").alias(
        "patterns"
    )
    return candidates.join(texts, "text_id").select("text", matched)
