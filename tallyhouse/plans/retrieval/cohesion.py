"""Semantic chunking: split documents where lexical cohesion is lowest, keeping related sentences together.

Text is divided into units: sentences, or fragments of an overlong sentence. The cohesion of a boundary between units is
the Jaccard similarity of the terms in the windows before and after it. Dynamic programming then selects the split
points with the lowest total cohesion. Each document is processed within its own row, in time linear in its length,
and only the unit lengths and cohesion scores leave the JVM.
"""

import sys
from collections import deque
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.operators.sizing import spread
from tallyhouse.sources.raw import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first", "end", "start_offset")]
)


def split_sentences(text_col: str, size: int) -> Column:
    """Split text after a newline, after a space that follows ``.!?``, or after ``size`` code points."""
    return F.regexp_extract_all(
        text_col, F.lit(rf"(?s).{{0,{size - 1}}}?(?:\n| (?<=[.!?] ))|.{{1,{size}}}"), 0
    )


def unit_terms(unit: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens in a unit."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(unit), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def compute_boundary_cohesion(terms_col: str, window_size: int) -> Column:
    """Compute the Jaccard similarity (0-1000) of the windows before and after each unit's end. The last is 0."""

    def get_windows(_: Column, index: Column) -> Column:
        before = F.slice(
            terms_col,
            F.greatest(index + 2 - window_size, F.lit(1)),
            F.least(index + 1, F.lit(window_size)),
        )
        return record(
            before=F.flatten(before),
            after=F.flatten(F.slice(terms_col, index + 2, window_size)),
        )

    def compute_jaccard(windows: Column) -> Column:
        intersection, union = (
            F.size(op(windows.before, windows.after))
            for op in (F.array_intersect, F.array_union)
        )
        return F.floor(1000 * intersection / F.greatest(union, F.lit(1))).cast("int")

    return F.transform(F.transform(terms_col, get_windows), compute_jaccard)


def find_optimal_chunks(
    lengths: Sequence[int], cohesions: Sequence[int], size: int
) -> list[tuple[int, int, int]]:
    """Return (start unit, end unit, offset) spans, preferring lowest cohesion, fewest chunks, then longest first."""
    offsets = [0, *accumulate(lengths)]
    num_units = len(lengths)
    # Monotonic deque of (total cohesion, chunk count, negated end) candidates, with the best on the right.
    candidates = deque([(0, 0, -num_units)])
    ends = [num_units] * num_units
    for start in reversed(range(num_units)):
        while offsets[-candidates[-1][2]] - offsets[start] > size:
            candidates.pop()
        cost, num_chunks, neg_end = candidates[-1]
        ends[start], candidate = -neg_end, (
            cost + cohesions[start - 1],
            num_chunks + 1,
            -start,
        )
        while candidates and candidates[0] > candidate:
            candidates.popleft()
        candidates.appendleft(candidate)
    spans, start = [], 0
    while start < num_units:
        spans.append((start, ends[start], offsets[start]))
        start = ends[start]
    return spans


def chunk_by_cohesion(
    documents: DataFrame, size: int = 500, reach: int = 3
) -> DataFrame:
    """Split each non-empty document into chunks of at most ``size`` code points that concatenate to the original text.

    ``cut_cohesion`` scores a chunk's end boundary over ``reach`` units on each side, and is null for the last chunk.
    """
    if min(size, reach) < 1:
        raise ValueError("the size and the reach must be positive")

    @F.arrow_udf("array<struct<first int, end int, start_offset int>>")
    def find_spans(lengths: pa.Array, cohesions: pa.Array) -> pa.Array:
        docs = zip(lengths, cohesions, strict=True)
        spans = [
            find_optimal_chunks(
                *(field.values.to_numpy().tolist() for field in doc), size
            )
            for doc in docs
        ]
        return pa.array(spans, pa.list_(_CHUNK_TYPE))

    def build_chunk(span: Column) -> Column:
        return record(
            start_offset=span.start_offset,
            chunk_text=F.array_join(
                F.slice("units", span.first + 1, span.end - span.first), ""
            ),
            cut_cohesion=F.when(
                span.end < F.size("units"), F.get("cohesions", span.end - 1)
            ),
        )

    return (
        documents.filter(F.col("text") != "")
        .select("doc_id", split_sentences("text", size).alias("units"))
        .select(
            "doc_id",
            "units",
            _prevent_inlining(F.transform("units", unit_terms)).alias("terms"),
        )
        .select(
            "doc_id",
            "units",
            _prevent_inlining(compute_boundary_cohesion("terms", reach)).alias(
                "cohesions"
            ),
        )
        .withColumn(
            "spans",
            _prevent_inlining(find_spans(F.transform("units", F.length), "cohesions")),
        )
        .select(
            "doc_id",
            F.posexplode(F.transform("spans", build_chunk)).alias("index", "chunk"),
        )
        .select("doc_id", (F.col("index") + 1).alias("chunk_no"), "chunk.*")
    )


def _prevent_inlining(expr: Column) -> Column:
    """Wrap an expression so that the optimizer won't inline it, which could recompute it for every unit."""
    return F.explode_outer(F.array(expr))


def semantic_chunks(
    spark: SparkSession, data_dir: str, size: int = 500, reach: int = 3
) -> DataFrame:
    """Split every document into size-limited retrieval chunks at the boundaries with the lowest lexical cohesion."""
    documents = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
    return chunk_by_cohesion(documents, size, reach)
