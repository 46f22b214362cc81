"""Exact BM25 ranking of a corpus for a set of queries, using integer scores.

Query terms are broadcast in blocks of bounded size. The first pass over the corpus computes document frequencies. In
the second, each task searches its documents shard by shard using presence masks, and shuffles only its top-k hits per
query. Texts and posting lists are never shuffled, so frequent terms and large duplicate groups need no skew handling.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Words,
    to_binary_array,
    counts_to_offsets,
    segment_ids,
    iter_slices,
)
from tallyhouse.llm.corpus import (
    VECTORS_SCHEMA,
    broadcast,
    deduplicate_by_id,
    materialize_text_result,
    sum_vectors,
    text_or_empty,
    to_vector_batches,
)
from tallyhouse.llm.presence_masks import TopKDocuments, IndexShard
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import materialize

# A shard is flushed after the slice of texts that brings it to this many documents, or 128 times as many postings.
SHARD_DOCUMENTS = 16_384

_HITS = "item_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class BM25Config:
    """BM25 settings: ``k1`` in tenths, ``b`` in hundredths, ``count`` results per query, and query bytes per block.

    Given N non-empty documents with L terms in total, a term with document frequency df has weight
    ``w = floor(1000 ln((2N + 2) / (2df + 1)))``, and a document of n terms has length normalization
    ``m = 100 - b + b n N div L``. The document's score is the sum of ``w (10^9 tf div (1000 tf + k1 m))`` over the
    distinct query terms, where tf is the term frequency. A document with no terms counts as empty.
    """

    k1: int = 8
    b: int = 90
    count: int = 10
    block_bytes: int = 4 * 1024**2

    def __post_init__(self) -> None:
        if not (
            self.k1 >= 0
            and 0 <= self.b <= 100
            and min(self.count, self.block_bytes) > 0
        ):
            raise ValueError(
                "k1 must not be negative, b must be from 0 to 100, and the sizes must be positive"
            )


def rank_documents(
    docs: DataFrame, items: DataFrame, config: BM25Config = BM25Config()
) -> DataFrame:
    """Return the top documents for each ``item_id``, with a 1-based ``rank``, ``doc_id`` and positive ``score``.

    The full text is tokenized into maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Ties are broken by ascending ``doc_id``. Null or empty queries and documents never match, and the result is empty if
    either input is. Documents are deduplicated with ``corpus.deduplicate_by_id``. Items are deduplicated by keeping the
    greatest text for each id, treating null as a regular id. Other columns are ignored.
    """
    docs = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )

    def compute_rankings() -> DataFrame:
        items_by_id = items.groupBy(F.col("item_id").cast("bigint").alias("item_id"))
        queries = materialize(items_by_id.agg(F.max(text_or_empty()).alias("text")))
        num_blocks = (
            queries.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
        ) // config.block_bytes + 1
        block_id = F.pmod(F.xxhash64("item_id"), F.lit(num_blocks))
        hits = union_all(
            _search_block(docs, queries.filter(block_id == i).toArrow(), config)
            for i in range(num_blocks)
        )
        ranked = top_n_per_group(
            hits, ["item_id"], [F.desc("score"), "doc_id"], config.count
        )
        return ranked.select("item_id", "rank", "doc_id", "score")

    return materialize_text_result(docs.sparkSession, compute_rankings)


def _search_block(docs: DataFrame, items: pa.Table, config: BM25Config) -> DataFrame:
    """Return the top-k documents per partition for each query in one block."""
    terms, term_counts = _tokenize(items["text"].combine_chunks())
    encoded_terms = terms.dictionary_encode()
    vocabulary = broadcast(docs.sparkSession, encoded_terms.dictionary)

    def compute_corpus_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 + len(vocabulary.value))
        for _, doc_lengths, _, term_ids, _ in _iter_postings(batches, vocabulary.value):
            totals[:2] += np.count_nonzero(doc_lengths), doc_lengths.sum()
            totals[2:] += np.bincount(term_ids, minlength=len(vocabulary.value))
        yield from to_vector_batches({"totals": totals})

    totals = sum_vectors(docs.mapInArrow(compute_corpus_stats, VECTORS_SCHEMA)).get(
        "totals", np.zeros(2)
    )
    num_docs, total_length, *doc_freqs = map(int, totals)
    if not any(doc_freqs):
        return docs.sparkSession.createDataFrame([], _HITS)
    weights = np.array(
        [
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * df + 1)))
            for df in doc_freqs
        ]
    )
    queries = list(
        map(
            np.unique,
            np.split(
                encoded_terms.indices.to_numpy().astype(np.int64),
                counts_to_offsets(term_counts)[1:-1],
            ),
        )
    )
    query_block = broadcast(
        docs.sparkSession, (items["item_id"].combine_chunks(), queries, weights)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_terms, term_weights = query_block.value
        top_k_per_item = [TopKDocuments(config.count) for _ in item_terms]
        for doc_ids, doc_lengths, posting_counts, term_ids, tf in _iter_postings(
            batches, vocabulary.value
        ):
            # Use Python integers, since the product can overflow 64 bits in a very large corpus.
            length_norms = np.array(
                [
                    100 - config.b + config.b * n * num_docs // total_length
                    for n in doc_lengths.tolist()
                ]
            )
            doc_indices = segment_ids(posting_counts)
            contributions = term_weights[term_ids] * (
                10**9 * tf // (1000 * tf + config.k1 * length_norms[doc_indices])
            )
            keys = term_ids * len(doc_ids) + doc_indices
            order = np.argsort(keys)
            shard = IndexShard(
                doc_ids, keys[order], contributions[order], len(term_weights)
            )
            for query_terms, top_k in zip(item_terms, top_k_per_item, strict=True):
                shard.search(query_terms, top_k)
        yield pa.record_batch(
            {
                "item_id": item_ids.take(
                    segment_ids(
                        np.array([len(top_k.scores) for top_k in top_k_per_item])
                    )
                ),
                "doc_id": np.concatenate([top_k.doc_ids for top_k in top_k_per_item]),
                "score": np.concatenate([top_k.scores for top_k in top_k_per_item]),
            }
        )

    return docs.mapInArrow(search_partition, _HITS)


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    return (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms in order, and the term count of each text."""
    words = Words.of(pc.ascii_lower(texts), _is_term_byte)
    return (
        to_binary_array(
            words.data[_is_term_byte(words.data)],
            counts_to_offsets(words.ends - words.starts),
        ),
        words.counts,
    )


def _iter_postings(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[list[np.ndarray]]:
    """Yield each shard's document ids, lengths and posting counts, and its postings' term ids and frequencies."""
    chunks, num_docs, num_postings = [], 0, 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            terms, doc_lengths = _tokenize(batch["text"][row_slice])
            vocab_indices = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
            keys, tf = np.unique(
                (segment_ids(doc_lengths) * len(vocabulary) + vocab_indices)[
                    vocab_indices >= 0
                ],
                return_counts=True,
            )
            doc_indices, term_ids = np.divmod(keys, max(len(vocabulary), 1))
            posting_counts = np.bincount(doc_indices, minlength=len(doc_lengths))
            chunks.append(
                (
                    batch["doc_id"][row_slice].to_numpy().copy(),
                    doc_lengths,
                    posting_counts,
                    term_ids,
                    tf,
                )
            )
            num_docs = num_docs + len(doc_lengths)
            num_postings = num_postings + len(tf)
            if max(num_docs, num_postings // 128) >= SHARD_DOCUMENTS:
                yield list(map(np.concatenate, zip(*chunks, strict=True)))
                chunks, num_docs, num_postings = [], 0, 0
    if chunks:
        yield list(map(np.concatenate, zip(*chunks, strict=True)))
