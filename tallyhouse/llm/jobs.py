"""Jobs that run each operator on the full tables in a data directory and return a compact result for auditing."""

import os
from collections.abc import Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.conversations import repair_conversations
from tallyhouse.llm.corpus import in_fold
from tallyhouse.llm.decontamination import MatchConfig, find_leaks
from tallyhouse.llm.exact_duplicates import exact_duplicates
from tallyhouse.llm.labelled_pages import generate_labelled_pages
from tallyhouse.llm.languages import fit_language_model, label_languages
from tallyhouse.llm.lexical_search import BM25Config, rank_documents
from tallyhouse.llm.main_text import extract_main_text, fit_block_tree
from tallyhouse.llm.near_duplicates import near_duplicates
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from tallyhouse.llm.rare_shingles import SimilarityConfig
from tallyhouse.llm.repair_grammar import EditCosts
from tallyhouse.llm.repeated_lines import drop_repeated_lines
from tallyhouse.llm.repeated_passages import drop_repeated_passages
from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.llm.tokens import tokenize_into_pieces
from tallyhouse.llm.url_filter import ReputationConfig, classify_urls
from tallyhouse.operators.sizing import count_input_files, spread
from tallyhouse.sources import files
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir

# Default URL filter rules, mapping a host and path prefix to a verdict.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a text table. A small single-file table is repartitioned by id so it isn't processed by a single task."""
    df = read_table(spark, data_dir, table)
    return spread(df, df.columns[0]) if count_input_files(df) == 1 else df


def _is_quality_holdout() -> Column:
    return in_fold(3, 1)


def _is_language_holdout() -> Column:
    return in_fold(5, 0)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on two thirds of the labelled documents in the data directory."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~_is_quality_holdout()
    )
    return fit_quality_model(read_texts(spark, data_dir), train_labels_df)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's position in the training sequences.

    Each row has the CRC-32 of its token ids, plus the ids themselves if ``with_ids`` is set. ``tokenizer_file``
    defaults to ``byte_bpe_50k.json`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file, sequence_length, with_ids=with_ids),
        sequence_length,
    )


def write_sequences(docs: DataFrame, output_dir: str) -> DataFrame:
    """Pack the documents, write the token id sequences to a new directory, and return each chunk's position."""
    packed_df = materialize(pack_documents(docs, with_ids=True))
    assemble_sequences(packed_df).write.parquet(output_dir)
    return packed_df.drop("ids")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return near_duplicates(read_texts(spark, data_dir), config)


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Write the documents to size-limited shards and return each document's shard assignment.

    Each run writes to the next unused ``shards/<number>`` directory, so training jobs reading earlier output are
    unaffected. A directory is complete once it contains a ``_SUCCESS`` file.
    """
    shards_dir = f"{resolve_output_dir(spark, output_dir)}/shards"
    candidate_dirs = (f"{shards_dir}/{run_number:04d}" for run_number in count(1))
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), max_bytes)
    written_df = write_shards(
        sharded_df,
        next(path for path in candidate_dirs if not files.exists(spark, path)),
    )
    return written_df.select(
        "doc_id", "shard", "shard_depth", "shard_prefix", "n_bytes"
    )


def passage_dedup(spark: SparkSession, data_dir: str, window: int = 13) -> DataFrame:
    """Remove passages found in an earlier document, returning per-document counts and a hash of the remaining text."""
    deduplicated_df = drop_repeated_passages(read_texts(spark, data_dir), window)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    pages_df = extract_main_text(
        read_texts(spark, data_dir, "pages"),
        fit_block_tree(generate_labelled_pages(spark)),
    )
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on four fifths of the documents and predict the language of every document."""
    docs = read_texts(spark, data_dir)
    predictions_df = label_languages(
        docs, fit_language_model(docs.filter(~_is_language_holdout()))
    )
    held_out = _is_language_holdout().alias("held_out")
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score all documents."""
    scored_df = score_quality(
        read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Check each document for benchmark contamination and list the items it contains verbatim or with minor edits."""
    leaks_df = find_leaks(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"), config
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "leaked_items"
        ),
        F.array_max("leaks.words").alias("longest_item_words"),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def line_dedup(
    spark: SparkSession, data_dir: str, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove lines shared by many documents, returning per-document counts and a hash of the remaining text."""
    deduplicated_df = drop_repeated_lines(
        read_texts(spark, data_dir), min_length, min_documents
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize all documents and pack them into training sequences, aiming to minimize the sequence count."""
    return pack_documents(read_texts(spark, data_dir), tokenizer_file, sequence_length)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the largest id in each group as kept."""
    return exact_duplicates(read_texts(spark, data_dir), keep="largest")


def page_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, str] = URL_RULES,
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to its host's link-based reputation."""
    parsed_rules = [(*rule.partition("/"), verdict) for rule, verdict in rules.items()]
    rows = [
        {"host": host, "path": slash + path_prefix, "verdict": verdict}
        for host, slash, path_prefix, verdict in parsed_rules
    ]
    rules_table = pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(("host", "path", "verdict"), pa.string()))
    )
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"),
        spark.createDataFrame(rules_table).coalesce(1),
        config,
    )
    return classified_df.drop("url", "html")


def benchmark_search(
    spark: SparkSession, data_dir: str, config: BM25Config = BM25Config()
) -> DataFrame:
    """Rank all documents by BM25 for each benchmark item and return the top ten."""
    return rank_documents(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"), config
    )


def repaired_conversations(
    spark: SparkSession, data_dir: str, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Repair the role order in every conversation and return the remaining turns for training."""
    return repair_conversations(
        read_table(spark, data_dir, "conversations"), costs
    ).turns()
