"""Detect benchmark items that have leaked into documents, verbatim or with a few edits.

Items are indexed by CGK embeddings and bit-sampling hashes (``edit_index``). The index is broadcast, and each task
looks up item-sized windows of its documents and verifies every collision by exact edit distance. The corpus is never
shuffled. Windows with too many short word n-grams that appear in no item are skipped before embedding. This filter
does not reduce recall, because one edit can introduce at most n such n-grams.

Long items are indexed in chunks of bounded length and verified in full wherever a chunk matches. This also preserves
recall: if an item is within the edit rate, so is at least one of its chunks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Words,
    to_list_array,
    to_struct_array,
    segment_ids,
    positions_in_segment,
    runs,
    window_hashes,
)
from tallyhouse.llm.corpus import (
    broadcast_pickled,
    skew_aware_join,
    apply_text_kernel,
    text_or_empty,
    unique_column_name,
)
from tallyhouse.llm.edit_index import EditIndex, HashSet, align, max_allowed_edits
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id bigint, words bigint, edits bigint, start bigint, end bigint>>"

# Chunks are bucketed by length into size classes that span this factor. Each class shares one window width.
_SIZE_CLASS_RATIO = 1.25
_MAX_PIECE_LENGTH = 64
_NGRAM_LENGTHS = (3, 2, 1)

# Half-open code point ranges of scripts written without spaces: Thai to Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x10A0),
        (0x1780, 0x1800),
        (0x3040, 0xA000),
        (0xF900, 0xFB00),
        (0x20000, 0x40000),
    ]
)


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection thresholds, and how much of the benchmark is held in memory at once.

    A leak is a document span within ``max_edit_rate`` word edits per word of a whole item, or of one of its lines with
    at least ``min_line_words`` words. Words are lowercased runs of letters and digits; in scripts without spaces, each
    character is a word. Items under five words must match exactly. Such items can easily occur in clean text, so raise
    ``min_item_words`` if the benchmark contains bare answers, or filter the leaks by length.

    Verbatim leaks are always found. Leaks with the maximum allowed edits are found with probability about ``recall``.
    The benchmark is indexed in blocks of about ``block_bytes`` of text, with one pass over the documents per block.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.99
    min_item_words: int = 1
    min_line_words: int = 13
    block_bytes: int = 8 * 1024**2

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_rate < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "max_edit_rate must be from 0 to under 0.5, and recall between 0 and 1"
            )
        if min(self.min_item_words, self.min_line_words) < 1:
            raise ValueError("a passage needs a word at least")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``leaks`` column with the best match in the row's ``text`` for each leaked item, sorted by ``item_id``.

    Each match has the item or line length in ``words``, the number of ``edits``, and a half-open word range from
    ``start`` to ``end``. Texts and items of any length are matched in full. Null or empty texts and empty benchmarks
    produce no leaks, and a null item id is reported as -1. Rows are checked independently, including duplicates, and
    empty input gives no rows. Other columns pass through, except that an existing ``leaks`` column is replaced.
    """
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        _with_leaks(docs, benchmark, config, leaks_col)
        .withColumn("leaks", F.col(leaks_col))
        .drop(leaks_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that contain no leaks, unchanged."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        _with_leaks(docs, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, leaks_col: str
) -> DataFrame:
    """Add leaks inline for a single block. For several, materialize only each pass's leaks and join on the text digest."""
    item_id = F.coalesce(F.col("item_id").cast("bigint"), F.lit(-1)).alias("item_id")
    items = benchmark.select(
        item_id, F.make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0)
        / config.block_bytes
    )
    searches = _iter_block_searches(items, num_blocks, config)
    no_leaks = F.array().cast(_LEAKS_SCHEMA)
    if num_blocks < 2:
        return docs.withColumn(leaks_col, next(searches) if num_blocks else no_leaks)
    join_key = unique_column_name(docs, "_digest")
    digest = F.sha2(text_or_empty(), 256)
    block_results = (
        docs.select("text", leaks.alias("leaks")).filter(F.size("leaks") > 0)
        for leaks in searches
    )
    all_leaks = union_all(
        materialize(df.select(digest.alias(join_key), F.explode("leaks").alias("leak")))
        for df in block_results
    )
    leaks_by_digest = materialize(
        all_leaks.groupBy(join_key).agg(
            F.sort_array(F.collect_set("leak")).alias(leaks_col)
        )
    )
    joined = skew_aware_join(
        docs.withColumn(join_key, digest), leaks_by_digest, [join_key], "left"
    )
    return joined.withColumn(leaks_col, F.coalesce(leaks_col, no_leaks)).drop(join_key)


def _iter_block_searches(
    items: DataFrame, num_blocks: int, config: MatchConfig
) -> Iterator[Column]:
    """Yield a column expression that finds a text's leaks for each block of items. Blocks are indexed in parallel."""

    def build_index(block: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": block["block"][:1],
                "index": [cloudpickle.dumps(_Block.of(block, config))],
            }
        )

    partitioned = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id"), F.lit(num_blocks))
    ).repartition(num_blocks, "block")
    indexes = materialize(
        partitioned.groupBy("block").applyInArrow(
            build_index, "block bigint, index binary"
        )
    )
    for block_id in range(num_blocks):
        for (index,) in (
            indexes.filter(F.col("block") == block_id).select("index").collect()
        ):
            broadcast_index = broadcast_pickled(items.sparkSession, index)
            yield apply_text_kernel(
                lambda texts, broadcast_index=broadcast_index: broadcast_index.value.leaks(
                    texts
                ),
                _LEAKS_SCHEMA,
            )


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Flag word bytes in lowercase UTF-8: a-z, 0-9, and non-ASCII except Latin-1, general, CJK and full-width punctuation."""
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    lead_offsets = np.flatnonzero((data == 0xC2) | (data - 0xE2 < 2) | (data == 0xEF))
    first = data[lead_offsets]
    second = data[lead_offsets + 1]
    third = data[lead_offsets + 2]
    is_word_byte[lead_offsets[first == 0xC2, None] + np.arange(2)] = False
    is_three_byte_punct = ((first == 0xE2) & (second <= 0x81)) | (
        (first == 0xE3) & (second == 0x80)
    )
    is_three_byte_punct |= (first == 0xEF) & (second == 0xBC) & (third - 0x90 >= 10)
    is_word_byte[lead_offsets[is_three_byte_punct, None] + np.arange(3)] = False
    return is_word_byte


def _words(texts: pa.Array) -> Words:
    words = Words.of(pc.utf8_lower(texts), _is_letter_or_digit)
    offsets, code_points = words.characters(0xE0)
    is_unspaced = _UNSPACED_SCRIPT_RANGES.searchsorted(code_points, "right") % 2 == 1
    return words.cut_at(
        np.concatenate(
            [offsets[is_unspaced], (offsets + 3 + (code_points > 0xFFFF))[is_unspaced]]
        )
    )


@dataclass(frozen=True)
class _SizeClassIndex:
    """An index of similar-length chunks, with each chunk's source passage and its offset in that passage."""

    index: EditIndex
    passages: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class _Block:
    """An indexed block of the benchmark. Its passages (items and lines) are slices of ``words`` delimited by ``bounds``."""

    item_ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    allowed_edits: np.ndarray
    ngrams: dict[int, HashSet]
    classes: list[_SizeClassIndex]

    @classmethod
    def of(cls, items: pa.Table, config: MatchConfig) -> "_Block":
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        texts = items["text"].combine_chunks()
        ids = items["item_id"].to_numpy()
        is_multiline = pc.match_substring(texts, "\n")
        lines = pc.split_pattern(texts.filter(is_multiline), "\n")
        line_ids = np.repeat(
            ids[is_multiline.to_numpy(zero_copy_only=False)], lines.value_lengths()
        )
        words = _words(pa.concat_arrays([texts, lines.flatten()]))
        min_words = np.repeat(
            [config.min_item_words, config.min_line_words], [len(ids), len(line_ids)]
        )
        hashes, lengths = words.hashes(), words.counts

        chunk_counts = np.where(
            lengths >= min_words, -(-lengths // _MAX_PIECE_LENGTH), 0
        )
        passage_ids = segment_ids(chunk_counts)
        offsets, ends = (
            (positions_in_segment(chunk_counts) + step)
            * lengths[passage_ids]
            // chunk_counts[passage_ids]
            for step in (0, 1)
        )
        size_classes = np.log(ends - offsets) // np.log(_SIZE_CLASS_RATIO)
        class_indexes = []
        for members in (
            np.flatnonzero(size_classes == size_class)
            for size_class in np.unique(size_classes)
        ):
            chunks = [
                hashes[words.bounds[passage_ids[i]] :][offsets[i] : ends[i]]
                for i in members
            ]
            index = EditIndex.build(chunks, config.max_edit_rate, config.recall)
            class_indexes.append(
                _SizeClassIndex(index, passage_ids[members], offsets[members])
            )
        ngrams = {
            length: HashSet.of(window_hashes(hashes, length))
            for length in _NGRAM_LENGTHS
        }
        allowed_edits = max_allowed_edits(lengths, config.max_edit_rate)
        return cls(
            np.concatenate([ids, line_ids]),
            hashes,
            words.bounds,
            allowed_edits,
            ngrams,
            class_indexes,
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return each text's best match per item, preferring the longest passage and then the fewest edits."""
        words = _words(texts)
        hashes = words.hashes()
        unseen_ngram_counts = {
            length: np.cumsum(
                np.pad(
                    ~bloom_filter.holds(window_hashes(hashes, length)),
                    (1, _MAX_PIECE_LENGTH),
                ),
                dtype=np.int32,
            )
            for length, bloom_filter in self.ngrams.items()
        }
        matches = [np.empty((6, 0), np.int64)]
        for size_class in self.classes:
            matches.append(
                _verified(
                    size_class,
                    hashes,
                    words.bounds,
                    _candidate_starts(
                        size_class.index, unseen_ngram_counts, len(hashes)
                    ),
                )
            )
        matches = np.concatenate(matches, axis=1)
        lengths = np.diff(self.bounds)
        is_partial = lengths[matches[1]] > _MAX_PIECE_LENGTH
        full_matches = [
            matches[:5, ~is_partial],
            *self._verified_whole(matches[:, is_partial], hashes, words.bounds),
        ]
        text_id, passage_id, edits, start, end = np.concatenate(full_matches, axis=1)
        item_id = self.item_ids[passage_id]
        length = lengths[passage_id]
        text_start = words.bounds[text_id]
        order = np.lexsort((end, start, edits, -length, item_id, text_id))
        best = order[runs(text_id[order], item_id[order])[0]]
        leaks = to_struct_array(
            item_id=item_id,
            words=length,
            edits=edits,
            start=start - text_start,
            end=end - text_start,
        )
        return to_list_array(
            leaks.take(best), np.bincount(text_id[best], minlength=len(texts))
        )

    def _verified_whole(
        self, chunk_matches: np.ndarray, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield verified matches of long passages around their chunk matches, which usually point to the same region."""
        for passage_id in np.unique(chunk_matches[1]):
            pattern = self.words[self.bounds[passage_id] : self.bounds[passage_id + 1]]
            allowed_edits = self.allowed_edits[passage_id]
            text_ids, _, _, starts, _, offsets = chunk_matches[
                :, chunk_matches[1] == passage_id
            ]
            margin = allowed_edits + 2 * _MAX_PIECE_LENGTH
            text_ids, approx_starts = np.unique(
                np.stack([text_ids, (starts - offsets) // margin * margin]), axis=1
            )
            region_starts = np.maximum(approx_starts - margin, bounds[text_ids])
            region_ends = np.minimum(
                approx_starts + len(pattern) + 2 * margin, bounds[text_ids + 1]
            )
            patterns = np.broadcast_to(pattern, (len(region_starts), len(pattern)))
            lengths = np.full(len(region_starts), len(pattern))
            edits, match_starts, match_ends = align(
                hashes, region_starts, region_ends, patterns, lengths
            )
            yield np.stack(
                [
                    text_ids,
                    np.full(len(text_ids), passage_id),
                    edits,
                    match_starts,
                    match_ends,
                ]
            )[:, edits <= allowed_edits]


def _candidate_starts(
    index: EditIndex, unseen_ngram_counts: dict[int, np.ndarray], num_words: int
) -> np.ndarray:
    """Return the starts of windows whose unseen n-grams, given as prefix sums, could result from the allowed edits."""
    width = index.walks.width
    max_edits = int(index.allowed_edits.max())
    starts = slice(num_words)
    for length, prefix_sums in unseen_ngram_counts.items():
        if length <= width:
            is_candidate = (
                prefix_sums[width - length + 1 :][starts] - prefix_sums[starts]
                <= length * max_edits
            )
            starts = (
                np.flatnonzero(is_candidate)
                if isinstance(starts, slice)
                else starts[is_candidate]
            )
    return starts


def _verified(
    size_class: _SizeClassIndex,
    hashes: np.ndarray,
    bounds: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Verify window-chunk collisions and return each match's text, passage, edits, start, end and chunk offset."""
    index = size_class.index
    starts, chunk_ids = index.candidates(hashes, starts)
    # Adjacent windows collide with the same chunk, so bucket their starts and verify one region per bucket.
    bucket_width = index.walks.width
    text_ids = (
        bounds.searchsorted(
            np.minimum(starts + bucket_width // 3, len(hashes) - 1), "right"
        )
        - 1
    )
    text_ids, starts, chunk_ids = np.unique(
        np.stack([text_ids, starts // bucket_width * bucket_width, chunk_ids]), axis=1
    )
    lengths = index.lengths[chunk_ids]
    allowed_edits = index.allowed_edits[chunk_ids]
    region_starts = np.maximum(starts - allowed_edits - 2, bounds[text_ids])
    region_ends = np.minimum(
        starts + bucket_width + lengths + 2 * allowed_edits + 2, bounds[text_ids + 1]
    )
    edits, match_starts, match_ends = align(
        hashes, region_starts, region_ends, index.words[chunk_ids], lengths
    )
    return np.stack(
        [
            text_ids,
            size_class.passages[chunk_ids],
            edits,
            match_starts,
            match_ends,
            size_class.offsets[chunk_ids],
        ]
    )[:, edits <= allowed_edits]
