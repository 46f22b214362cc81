"""Top-k retrieval within one shard, grouping documents by the query terms they contain.

Each term has a bitmap of the documents that contain it. Starting from all documents, every group is split by each
term's bitmap using AND and XOR, until each group corresponds to one mask of matched terms. The sum of those terms'
maximum contributions is an upper bound on the group's scores. Masks are evaluated in descending order of that bound,
so the search can safely terminate at the first mask whose bound is below the top-k threshold.
"""

from dataclasses import dataclass, field

import numpy as np

from tallyhouse.llm.arrays import runs

# A mask is an integer with one bit per term. Distinct masks are renumbered after this many terms to avoid overflow.
_TERMS_PER_NUMBERING = 32
_INITIAL_MASKS = 32
_LOOKUPS_PER_CHUNK = 2**20


@dataclass
class TopKDocuments:
    """The top ``count`` documents seen so far, ordered by descending score and then ascending id."""

    count: int
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    doc_ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def floor(self) -> int:
        """The minimum score needed to enter the top k. Ties go to the smaller id."""
        return self.scores[-1] if len(self.scores) == self.count else 1

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge candidate documents into the top k."""
        qualifies = scores >= self.floor
        scores = np.append(self.scores, scores[qualifies])
        doc_ids = np.append(self.doc_ids, doc_ids[qualifies])
        top_indices = np.lexsort((doc_ids, -scores))[: self.count]
        self.scores, self.doc_ids = scores[top_indices], doc_ids[top_indices]


class IndexShard:
    """An inverted index shard that stores per-term score ``contributions`` under sorted ``keys``.

    A key is ``term_id * len(doc_ids) + doc_index``, where ``doc_index`` is the document's position in ``doc_ids``.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        keys: np.ndarray,
        contributions: np.ndarray,
        vocabulary_size: int,
    ) -> None:
        self._doc_ids = doc_ids
        self._keys = keys
        self._contributions = contributions
        self._holders = keys % len(doc_ids)
        self._bounds = keys.searchsorted(np.arange(vocabulary_size + 1) * len(doc_ids))
        self._maxima = np.zeros(vocabulary_size, np.int64)
        np.maximum.at(self._maxima, keys // len(doc_ids), contributions)

    def search(self, terms: np.ndarray, top_k: TopKDocuments) -> int:
        """Update ``top_k`` with every document that could qualify and return the number of documents scored."""
        terms = terms[
            np.argsort(-self._maxima[terms])[: np.count_nonzero(self._maxima[terms])]
        ]
        masks, upper_bounds, word_indices, bits = self._groups(terms, top_k.floor)
        offsets = np.append(runs(masks)[0], len(masks))
        next_group = 0
        batch_size = _INITIAL_MASKS
        num_scored = 0
        while (
            next_group < len(offsets) - 1
            and upper_bounds[offsets[next_group]] >= top_k.floor
        ):
            batch = slice(
                offsets[next_group],
                offsets[min(next_group + batch_size, len(offsets) - 1)],
            )
            is_candidate = upper_bounds[batch] >= top_k.floor
            word, bit = np.nonzero(
                np.unpackbits(
                    bits[batch][is_candidate, None].view(np.uint8),
                    axis=1,
                    bitorder="little",
                )
            )
            doc_indices = word_indices[batch][is_candidate][word] * 64 + bit
            top_k.offer(self._scores(terms, doc_indices), self._doc_ids[doc_indices])
            next_group = next_group + batch_size
            batch_size = 2 * batch_size
            num_scored = num_scored + len(doc_indices)
        return num_scored

    def _bitmap(self, doc_indices: np.ndarray | slice) -> np.ndarray:
        present = np.zeros(-(-len(self._doc_ids) // 64) * 64, bool)
        present[doc_indices] = True
        return np.packbits(present, bitorder="little").view(np.uint64)

    def _groups(self, terms: np.ndarray, min_score: int) -> list[np.ndarray]:
        """Return the mask, upper bound, index and bits of each nonzero 64-bit bitmap word, by descending upper bound.

        A group is pruned as soon as it cannot reach ``min_score`` even by matching all remaining terms.
        """
        bits = self._bitmap(slice(len(self._doc_ids)))
        word_indices = np.arange(len(bits))
        masks, upper_bounds = np.zeros_like(word_indices), np.full(
            len(word_indices), self._maxima[terms].sum()
        )
        for terms_seen, term in enumerate(terms.tolist(), start=1):
            matched_bits = (
                bits
                & self._bitmap(
                    self._holders[self._bounds[term] : self._bounds[term + 1]]
                )[word_indices]
            )
            bits = np.concatenate([matched_bits, bits ^ matched_bits])
            upper_bounds = np.concatenate(
                [upper_bounds, upper_bounds - self._maxima[term]]
            )
            candidates = np.flatnonzero((bits > 0) & (upper_bounds >= min_score))
            masks = 2 * masks.take(candidates, mode="wrap") + (
                candidates < len(word_indices)
            )
            word_indices, bits, upper_bounds = (
                word_indices.take(candidates, mode="wrap"),
                bits[candidates],
                upper_bounds[candidates],
            )
            if not len(candidates):
                break
            if terms_seen % _TERMS_PER_NUMBERING == 0:
                masks = np.unique(masks, return_inverse=True)[1]
        order = np.lexsort((masks, -upper_bounds))
        return [column[order] for column in (masks, upper_bounds, word_indices, bits)]

    def _scores(self, terms: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(doc_indices), np.int64)
        for term_chunk in np.array_split(
            terms, len(terms) * len(doc_indices) // _LOOKUPS_PER_CHUNK + 1
        ):
            lookup_keys = term_chunk[:, None] * len(self._doc_ids) + doc_indices
            positions = self._keys.searchsorted(lookup_keys).clip(
                max=len(self._keys) - 1
            )
            scores += (
                self._contributions[positions] * (self._keys[positions] == lookup_keys)
            ).sum(axis=0)
        return scores
