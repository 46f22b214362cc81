"""Vectorized byte access, tokenization and hashing on NumPy views of Arrow strings, with no per-word Python objects."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a kernel processes at a time. Its intermediate arrays use roughly 20x as much memory.
SLICE_BYTES = 2 * 1024**2
_SLICE_TEXTS = 5000

# SplitMix64 constants.
GOLDEN, _SCRAMBLE_1, _SCRAMBLE_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, _SCRAMBLE_1), (27, _SCRAMBLE_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, including the final end offset: [2, 3] -> [0, 2, 5]."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_segment(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment: [2, 3] -> [0, 1, 0, 1, 2]."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment id: [2, 3] -> [0, 0, 1, 1, 1]."""
    return np.repeat(np.arange(len(counts)), counts)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the rows in each segment, returning 0 for empty segments. The segments must cover all of ``values``."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array. The array must not contain nulls."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of a NumPy array."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of roughly ``slice_bytes`` each, without splitting individual texts."""
    starts, _ = runs(
        to_byte_buffer(texts)[1][:-1] // slice_bytes,
        np.arange(len(texts)) // _SLICE_TEXTS,
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & (data - 0x09 > 4)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into ``data``.

    ``text_bounds`` holds each text's byte offsets, and ``bounds`` holds its offsets into the word arrays.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_visible,
    ) -> "Words":
        """Tokenize texts into maximal runs of bytes that satisfy ``is_word_byte``."""
        # Pad each text with eight spaces to terminate its last word and keep 8-byte reads in bounds.
        data, text_bounds = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" " * 8)
        )
        transitions = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = transitions[::2].copy()
        ends = transitions[1::2].copy()
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def cut_at(self, offsets: np.ndarray) -> "Words":
        """Return the words split at the given byte offsets."""
        is_inside = self.starts.searchsorted(offsets) > self.ends.searchsorted(
            offsets, "right"
        )
        if not is_inside.any():
            return self
        starts, ends = (
            np.union1d(boundaries, offsets[is_inside])
            for boundaries in (self.starts, self.ends)
        )
        return replace(
            self, starts=starts, ends=ends, bounds=starts.searchsorted(self.text_bounds)
        )

    def characters(self, min_lead_byte: int) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and code points of characters with a lead byte >= ``min_lead_byte``. Assumes valid UTF-8."""
        offsets = np.flatnonzero(self.data >= min_lead_byte)
        offsets = offsets[self.data[offsets] >> 6 != 0b10]
        code_points = self.data[offsets].astype(np.uint32)
        continuation_counts = np.searchsorted([0xC0, 0xE0, 0xF0], code_points, "right")
        code_points &= np.array([0x7F, 0x1F, 0x0F, 0x07], np.uint32)[
            continuation_counts
        ]
        for step in (1, 2, 3):
            incomplete = np.flatnonzero(continuation_counts >= step)
            code_points[incomplete] = (
                code_points[incomplete] << 6
                | self.data[offsets[incomplete] + step] & 0x3F
            )
        return offsets, code_points

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = self._hash_octets(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        offsets = 8 * positions_in_segment(tail_block_counts) + 8
        tail_hashes = self._hash_octets(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += (
            segment_sums(tail_hashes, counts_to_offsets(tail_block_counts), np.uint64)
            * GOLDEN
        )
        return hashes

    def _hash_octets(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        return mix64(
            (blocks[starts] & _LOW_BYTES.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * GOLDEN
        )


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position, zero-padding past the end."""
    rolling_hashes = hashes.copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN + np.uint64(2 * seed)
        rolling_hashes[:-step] += hashes[step:]
    return mix64(rolling_hashes)


def distinct_per_segment(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the distinct values and their count per segment."""
    values = values.copy()
    bounds = counts_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values), bool)
    is_first_occurrence[1:] = values[1:] != values[:-1]
    is_first_occurrence[bounds[:-1][counts > 0]] = True
    return values[is_first_occurrence], segment_sums(is_first_occurrence, bounds)


def shingle_sets(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and their count per text.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    n_shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    padding = np.maximum(width - counts, 0)
    padded = np.insert(hashes, np.repeat(np.cumsum(counts), padding), 0)
    starts = np.repeat(
        counts_to_offsets(counts + padding)[:-1], n_shingles
    ) + positions_in_segment(n_shingles)
    return distinct_per_segment(window_hashes(padded, width)[starts], n_shingles)
