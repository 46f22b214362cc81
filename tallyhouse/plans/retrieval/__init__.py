"""Retrieval: document chunking, keyword and vector search, and embedding clustering and classification."""

from tallyhouse.plans.retrieval.chunks import document_chunks
from tallyhouse.plans.retrieval.classifier import embedding_classifier
from tallyhouse.plans.retrieval.clusters import embedding_clusters
from tallyhouse.plans.retrieval.cohesion import semantic_chunks
from tallyhouse.plans.retrieval.duplicates import embedding_duplicate_groups
from tallyhouse.plans.retrieval.hybrid import hybrid_retrieval
from tallyhouse.plans.retrieval.neighbours import embedding_neighbours
from tallyhouse.plans.retrieval.store import vector_store_recall

__all__ = [
    "document_chunks",
    "embedding_classifier",
    "embedding_clusters",
    "embedding_duplicate_groups",
    "embedding_neighbours",
    "hybrid_retrieval",
    "semantic_chunks",
    "vector_store_recall",
]
