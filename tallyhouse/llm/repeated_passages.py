"""Cross-document passage deduplication using difference-cover sampling.

A difference cover modulo a period is a set of residues whose pairwise differences include every residue. For any two
copies of a window, some shift smaller than the period therefore moves both start positions onto the cover. It is enough
to hash the shorter n-grams (anchors) that start on the cover: every repeated window contains one at the same offset in
both copies. Full windows are hashed only around repeated anchors, and candidate pairs are never generated.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    GOLDEN,
    Words,
    to_list_array,
    to_struct_array,
    segment_ids,
    positions_in_segment,
    runs,
    iter_slices,
    window_hashes,
)
from tallyhouse.llm.corpus import (
    deduplicate_by_id,
    join_by_id,
    map_texts,
    materialize_text_result,
    text_or_empty,
    unique_column_name,
)
from tallyhouse.llm.parcels import (
    PARCELS_SCHEMA,
    ShuffleCapacity,
    ShuffleRoute,
    bucket_of_id,
)
from tallyhouse.sources.scratch import materialize

_SPANS_SCHEMA = "array<struct<start int, end int>>"
_BYTES_PER_WORD = 6
_MAX_PERIOD = 31


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose pairwise differences cover every residue modulo ``period``."""
    candidates = (
        (0, *residues)
        for size in range(period)
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = 13, capacity: ShuffleCapacity = ShuffleCapacity()
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. ``text`` is replaced by the remaining words
    joined with single spaces. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based, half-open word ranges).
    Windows are matched against the original input, and repeats within a single document are ignored.

    Null text has no words and becomes an empty string; text shorter than the window keeps all its words. Input rows
    follow the rules of ``corpus.deduplicate_by_id``, and empty input returns no rows. Other columns are preserved
    unless their names collide with an added column.
    """
    docs = deduplicate_by_id(docs)
    repeated_spans = materialize_text_result(
        docs.sparkSession, lambda: _find_repeated_spans(docs, window, capacity)
    )
    words_col = unique_column_name(docs, "_words")
    spans_col = unique_column_name(docs, "_spans")
    docs_with_spans = join_by_id(
        docs, repeated_spans.toDF("doc_id", spans_col), "left"
    ).withColumns(
        {
            words_col: F.regexp_extract_all(
                text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"), 0
            ),
            spans_col: F.coalesce(spans_col, F.array().cast(_SPANS_SCHEMA)),
        }
    )
    gap_starts = F.array_prepend(f"{spans_col}.end", 0)
    gap_ends = F.array_append(f"{spans_col}.start", F.size(words_col))
    retained_slices = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.slice(words_col, start + 1, end - start),
    )
    output_columns = {
        "text": F.array_join(
            F.when(F.size(spans_col) == 0, F.col(words_col)).otherwise(
                F.flatten(retained_slices)
            ),
            " ",
        ),
        "n_words": F.size(words_col).cast("bigint"),
        "n_removed": F.aggregate(
            spans_col,
            F.lit(0).cast("bigint"),
            lambda total, span: total + span.end - span.start,
        ),
        "removed_spans": F.col(spans_col),
    }
    return docs_with_spans.withColumns(output_columns).drop(words_col, spans_col)


def _find_repeated_spans(
    docs: DataFrame, window: int, capacity: ShuffleCapacity
) -> DataFrame:
    """Return the word ``spans`` to remove for each document that contains repeated passages."""
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # A longer period yields fewer anchors, but they are shorter and more likely to match by chance.
    period = min((window + 1) // 2, _MAX_PERIOD)
    cover = difference_cover(period)
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD

    # A 32-bit key is enough: a false positive on an anchor only costs an extra full-window check.
    route = _route(
        "u4",
        capacity.buckets(docs, estimated_words * len(cover) // period),
        capacity,
        earlier_only=False,
    )
    anchors = map_texts(
        _in_deterministic_order(texts),
        partial(_emit_anchors, route, window, period, cover),
        PARCELS_SCHEMA,
    )
    candidates = materialize(
        _merge_hit_spans(anchors, route, before=period - 1, after=1)
    )

    windows_per_doc = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    n_windows = candidates.agg(F.sum(windows_per_doc)).first()[0] or 0
    route = _route("u8", capacity.buckets(docs, n_windows), capacity, earlier_only=True)
    windows = _in_deterministic_order(join_by_id(texts, candidates)).mapInArrow(
        partial(_emit_candidate_windows, route, window), PARCELS_SCHEMA
    )
    return _merge_hit_spans(windows, route, before=0, after=window)


def _in_deterministic_order(texts: DataFrame) -> DataFrame:
    """Sort within partitions so task retries produce the same slices; routing depends on which texts share a slice."""
    return texts.sortWithinPartitions("doc_id")


def _route(
    key_dtype: str, buckets: int, capacity: ShuffleCapacity, earlier_only: bool
) -> ShuffleRoute:
    fields = {"key": key_dtype, "doc_id": "i8", "place": "i4", "hit": "?"}
    return ShuffleRoute(
        fields,
        buckets,
        capacity.fan_out,
        partial(_mark_hits, buckets=buckets, earlier_only=earlier_only),
    )


def _mark_hits(records: np.ndarray, buckets: int, earlier_only: bool) -> np.ndarray:
    """Set ``hit`` on records whose key is duplicated or, with ``earlier_only``, occurs in an earlier document.

    Only occurrences in a key's earliest document are forwarded to that key's bucket. The rest are known hits and are
    repartitioned by document id, so a very common passage does not cause bucket skew.
    """
    keys = records["key"] + records["bucket"] * GOLDEN
    order = np.argsort(keys)
    starts, counts = runs(keys[order])
    doc_ids = records["doc_id"][order]
    duplicate_indices = order[
        doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), counts)
    ]
    records["hit"][
        duplicate_indices if earlier_only else order[np.repeat(counts > 1, counts)]
    ] = True
    records["bucket"][duplicate_indices] = bucket_of_id(
        records["doc_id"][duplicate_indices], buckets
    )
    records["key"][duplicate_indices] = 0
    return records


def _emit_anchors(
    route: ShuffleRoute,
    window: int,
    period: int,
    cover: tuple[int, ...],
    ids: np.ndarray,
    texts: pa.Array,
) -> pa.RecordBatch:
    words = Words.of(texts)
    anchor_width = window - period + 1
    period_counts = np.where(
        words.counts >= window, (words.counts - anchor_width) // period + 1, 0
    )
    doc_indices = np.repeat(segment_ids(period_counts), len(cover))
    positions = np.add.outer(
        period * positions_in_segment(period_counts), cover
    ).ravel()
    in_bounds = positions + anchor_width <= words.counts[doc_indices]
    doc_indices = doc_indices[in_bounds]
    positions = positions[in_bounds]
    hashes = window_hashes(words.hashes(), anchor_width)[
        words.bounds[doc_indices] + positions
    ]
    return route.send(
        bucket=(hashes >> 32) % route.buckets,
        key=hashes,
        doc_id=ids[doc_indices],
        place=positions,
        hit=False,
    )


def _emit_candidate_windows(
    route: ShuffleRoute, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the windows that start in candidate spans. Bucket and key are independent hashes, and both must match."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        words, spans = Words.of(chunk["text"]), chunk["spans"].flatten()
        doc_indices = segment_ids(pc.list_value_length(chunk["spans"]).to_numpy())
        starts = spans.field("start").to_numpy()
        counts = np.maximum(
            np.minimum(
                spans.field("end").to_numpy(), words.counts[doc_indices] - window + 1
            )
            - starts,
            0,
        )
        doc_indices, positions = np.repeat(doc_indices, counts), np.repeat(
            starts, counts
        ) + positions_in_segment(counts)
        hashes = words.hashes()
        key_hashes, bucket_hashes = (
            window_hashes(hashes, window, seed)[words.bounds[doc_indices] + positions]
            for seed in (0, 1)
        )
        ids = chunk["doc_id"].to_numpy()[doc_indices]
        yield route.send(
            bucket=bucket_hashes % route.buckets,
            key=key_hashes,
            doc_id=ids,
            place=positions,
            hit=False,
        )


def _merge_hit_spans(
    packed_records: DataFrame, route: ShuffleRoute, before: int, after: int
) -> DataFrame:
    """Expand each hit to ``[place - before, place + after)`` and merge the ranges into ``spans`` per document."""
    doc_route = ShuffleRoute(
        {"doc_id": "i8", "place": "i4"}, route.buckets, route.fan_out
    )

    def emit_hits(group: pa.Table) -> pa.Table:
        records = route.combine(route.unpack(group))
        ids = records["doc_id"][records["hit"]]
        positions = records["place"][records["hit"]]
        return pa.table(
            doc_route.send(
                bucket=bucket_of_id(ids, doc_route.buckets), doc_id=ids, place=positions
            )
        )

    def merge_spans(group: pa.Table) -> pa.Table:
        hits = doc_route.unpack(group)
        ids, doc_indices = np.unique(hits["doc_id"], return_inverse=True)
        hit_keys = np.sort(doc_indices << 32 | hits["place"])
        first_hit_indices = np.flatnonzero(
            np.diff(hit_keys, prepend=-(1 << 32)) > before + after
        )
        positions = hit_keys.astype(np.int32)
        starts = np.maximum(positions[first_hit_indices] - before, 0)
        ends = np.maximum.reduceat(positions, first_hit_indices) + after
        spans = to_list_array(
            to_struct_array(start=starts, end=ends),
            np.bincount(hit_keys[first_hit_indices] >> 32),
        )
        return pa.table({"doc_id": ids, "spans": spans})

    packed_hits = route.deliver(packed_records).applyInArrow(emit_hits, PARCELS_SCHEMA)
    return doc_route.deliver(packed_hits).applyInArrow(
        merge_spans, f"doc_id bigint, spans {_SPANS_SCHEMA}"
    )
