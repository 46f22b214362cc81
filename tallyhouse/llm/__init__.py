"""Preparing text for training language models: extraction, filtering, deduplication, search, packing and sharding.

Nothing else in the library depends on this package. Its kernels are pickled by value, so the executors don't need it
installed.
"""

import sys

from pyspark import cloudpickle

from tallyhouse.llm.jobs import (
    benchmark_leaks,
    benchmark_search,
    document_languages,
    document_quality,
    document_shards,
    exact_duplicate_groups,
    line_dedup,
    near_duplicate_groups,
    packed_sequences,
    page_main_text,
    page_verdicts,
    passage_dedup,
    repaired_conversations,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "benchmark_leaks",
    "benchmark_search",
    "document_languages",
    "document_quality",
    "document_shards",
    "exact_duplicate_groups",
    "line_dedup",
    "near_duplicate_groups",
    "packed_sequences",
    "page_main_text",
    "page_verdicts",
    "passage_dedup",
    "repaired_conversations",
]
