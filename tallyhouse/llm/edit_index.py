"""Find text windows within a small word-level edit distance of any indexed passage.

The CGK embedding is a random walk over a window: each step emits the current word, and a random bit derived from the
step and the word decides whether to advance. After an edit, the walks over two windows diverge and then resynchronize,
so a small edit distance becomes a small Hamming distance. Sampling a few steps of the walk gives a locality-sensitive
hash (LSH) key. Walks and samples are repeated until edited copies are found with the target recall.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    mix64,
    segment_ids,
    positions_in_segment,
)

_SAMPLED_STEPS = 4
_SAMPLES_PER_WALK = 4
_NUM_TRIALS = 400
_MIN_FUZZY_MATCH_WORDS = 5
_CELLS_PER_CHUNK = 2**16


def _random_uint64(rng: np.random.Generator, size: int | tuple[int, int]) -> np.ndarray:
    return rng.integers(0, 2**64, size, np.uint64)


@dataclass(frozen=True)
class HashSet:
    """A single-hash Bloom filter of well-mixed 64-bit values. It can give false positives but no false negatives."""

    present: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "HashSet":
        """Build a filter with a false positive rate of at most 1/64."""
        bits = np.zeros(64 << len(hashes).bit_length(), bool)
        bits[hashes.view(np.int64) & len(bits) - 1] = True
        return cls(np.packbits(bits, bitorder="little"))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each value may be in the set."""
        octets = self.present.take(hashes.view(np.int64) >> 3 & len(self.present) - 1)
        return (octets >> (hashes.astype(np.uint8) & 7) & 1).view(bool)


@dataclass(frozen=True)
class Walks:
    """Independent CGK walks over windows of ``width`` words.

    ``coins`` holds the hash multiplier that decides whether to advance, per step and walk. ``weights`` holds a weight
    per step and sample, which is 0 unless the sample includes that step.
    """

    width: int
    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, width: int, num_walks: int) -> "Walks":
        """Generate walks seeded deterministically by the arguments. A walk takes two steps per word on average."""
        rng = np.random.default_rng([width, num_walks])
        shape = (2 * width, num_walks * _SAMPLES_PER_WALK)
        is_sampled = rng.random(shape).argsort(axis=0) < _SAMPLED_STEPS
        multipliers = _random_uint64(rng, (2 * width, num_walks)).astype(np.uint32) | 1
        return cls(width, multipliers, (_random_uint64(rng, shape) | 1) * is_sampled)

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute the LSH key of the window at each start, for each sample of each walk."""
        windows = words.take(
            starts[:, None] + np.arange(self.width + 1), mode="clip"
        ).astype(np.uint32)
        # Pad the embedding with zero, which always hashes to 0 and so never advances the walk.
        windows[:, -1] = 0
        positions = np.tile(
            np.arange(len(starts)) * (self.width + 1), (self.coins.shape[1], 1)
        )
        keys = np.zeros((self.weights.shape[1], len(starts)), np.uint64)
        for multipliers, weights in zip(self.coins, self.weights, strict=True):
            symbols = windows.take(positions)
            active_samples = np.flatnonzero(weights)
            keys[active_samples] += (
                symbols[active_samples // _SAMPLES_PER_WALK]
                * weights[active_samples, None]
            )
            symbols *= multipliers[:, None]
            positions += symbols >> 31
        return mix64(keys)


@dataclass(frozen=True)
class EditIndex:
    """An LSH index of similar-length passages. ``words`` has one zero-padded row per passage."""

    words: np.ndarray
    lengths: np.ndarray
    allowed_edits: np.ndarray
    walks: Walks
    keys: np.ndarray
    key_passages: np.ndarray
    known_keys: HashSet

    @classmethod
    def build(
        cls, passages: Sequence[np.ndarray], max_edit_rate: float, recall: float
    ) -> "EditIndex":
        """Build an index with enough walks to reach ``recall`` on copies with the maximum allowed edits."""
        sample = passages[:: len(passages) // _NUM_TRIALS + 1]
        width, num_walks = min(map(len, passages)), 4
        trials = _generate_edited_copies(
            sample, max_allowed_edits(np.array(list(map(len, sample))), max_edit_rate)
        )
        while (
            cls._of(
                sample, max_edit_rate, walks := Walks.draw(width, num_walks)
            )._share_found(*trials)
            < recall
        ):
            num_walks += num_walks // 2
        return cls._of(passages, max_edit_rate, walks)

    @classmethod
    def _of(
        cls, passages: Sequence[np.ndarray], max_edit_rate: float, walks: Walks
    ) -> "EditIndex":
        lengths = np.array([len(passage) for passage in passages])
        words = np.zeros((len(passages), lengths.max()), np.uint64)
        words[segment_ids(lengths), positions_in_segment(lengths)] = np.concatenate(
            passages
        )
        keys = walks.keys(words.ravel(), np.arange(len(words)) * words.shape[1]).ravel()
        order = np.argsort(keys)
        allowed_edits = max_allowed_edits(lengths, max_edit_rate)
        return cls(
            words,
            lengths,
            allowed_edits,
            walks,
            keys[order],
            order % len(words),
            HashSet.of(keys),
        )

    def candidates(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window start, passage) pairs that share an LSH key."""
        pairs = [np.empty(0, np.int64)]
        chunk_size = max(_CELLS_PER_CHUNK // self.walks.coins.shape[1], 1)
        for chunk in (
            starts[offset : offset + chunk_size]
            for offset in range(0, len(starts), chunk_size)
        ):
            keys = self.walks.keys(words, chunk).ravel()
            bloom_hits = np.flatnonzero(self.known_keys.holds(keys))
            first_match = self.keys.searchsorted(keys[bloom_hits])
            counts = self.keys.searchsorted(keys[bloom_hits], "right") - first_match
            passage_ids = self.key_passages[
                np.repeat(first_match, counts) + positions_in_segment(counts)
            ]
            pairs.append(
                np.unique(
                    np.repeat(chunk[bloom_hits % len(chunk)], counts) * len(self.words)
                    + passage_ids
                )
            )
        return np.divmod(np.concatenate(pairs), len(self.words))

    def _share_found(
        self, words: np.ndarray, bounds: np.ndarray, source_ids: np.ndarray
    ) -> float:
        shifted_starts = np.add.outer(bounds[:-1], np.arange(-2, 3)).ravel()
        starts, passage_ids = self.candidates(words, np.unique(shifted_starts.clip(0)))
        trial_ids = (bounds.searchsorted(starts + 2, "right") - 1).clip(
            max=len(source_ids) - 1
        )
        return len(np.unique(trial_ids[source_ids[trial_ids] == passage_ids])) / len(
            source_ids
        )


def max_allowed_edits(lengths: np.ndarray, max_edit_rate: float) -> np.ndarray:
    """Return the maximum edit distance allowed for each passage length."""
    return np.where(
        lengths < _MIN_FUZZY_MATCH_WORDS, 0, lengths * max_edit_rate + 1e-9
    ).astype(int)


def align(
    words: np.ndarray,
    region_starts: np.ndarray,
    region_ends: np.ndarray,
    patterns: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the exact edit distance, start and end of each pattern's best match within its region of ``words``."""
    chunk_size = max(
        _CELLS_PER_CHUNK // int((region_ends - region_starts).max(initial=1)), 1
    )
    chunks = (
        slice(offset, offset + chunk_size)
        for offset in range(0, len(region_starts), chunk_size)
    )
    alignments = [
        _align_chunk(
            words,
            region_starts[chunk],
            region_ends[chunk],
            patterns[chunk],
            lengths[chunk],
        )
        for chunk in chunks
    ]
    return np.concatenate([np.empty((3, 0), np.int64), *alignments], axis=1)


def _align_chunk(
    words: np.ndarray,
    region_starts: np.ndarray,
    region_ends: np.ndarray,
    patterns: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute semi-global Levenshtein alignments. Each cost is encoded as ``edits * edit_cost + start``."""
    columns = np.arange((region_ends - region_starts).max() + 1)
    edit_cost = len(columns)
    regions = words.take(region_starts[:, None] + columns[:-1], mode="clip")
    costs = np.tile(columns, (len(region_starts), 1))
    final_costs = np.empty_like(costs)
    for row in range(lengths.max()):
        substitution_costs = costs[:, :-1] + edit_cost * (
            regions != patterns[:, row, None]
        )
        costs += edit_cost
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = (
            np.minimum.accumulate(costs - edit_cost * columns, axis=1)
            + edit_cost * columns
        )
        final_costs[lengths == row + 1] = costs[lengths == row + 1]
    ends = np.where(
        columns <= (region_ends - region_starts)[:, None],
        final_costs,
        final_costs.max() + 1,
    ).argmin(axis=1)
    edits, starts = np.divmod(
        final_costs[np.arange(len(region_starts)), ends], edit_cost
    )
    return np.stack([edits, region_starts + starts, region_starts + ends])


def _generate_edited_copies(
    passages: Sequence[np.ndarray], allowed_edits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the words, bounds and source passage ids of copies with random deletions, insertions and substitutions."""
    rng = np.random.default_rng(0)
    source_ids = np.arange(_NUM_TRIALS) * len(passages) // _NUM_TRIALS
    copies = []
    for source_id in source_ids:
        copy = passages[source_id].tolist()
        for word in _random_uint64(rng, allowed_edits[source_id]).tolist():
            position, (num_removed, num_added) = (word >> 8) % len(copy), (
                (1, 0),
                (0, 1),
                (1, 1),
            )[word % 3]
            copy[position : position + num_removed] = [word] * num_added
        copies.append(np.array(copy, np.uint64))
    return (
        np.concatenate(copies),
        counts_to_offsets(np.array([len(copy) for copy in copies])),
        source_ids,
    )
