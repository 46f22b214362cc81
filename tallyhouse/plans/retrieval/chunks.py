"""Document chunking. Lengths and offsets are in code points, and the runtime is linear in the text length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.operators.sizing import spread
from tallyhouse.sources.raw import read_table


def split_fixed_chunks(text_col: str, size: int, overlap: int) -> Column:
    """Split text into chunks of ``size`` that overlap by ``overlap``, stopping at the first to reach the end."""
    if not 0 <= overlap < size:
        raise ValueError("the overlap must be shorter than the chunks")
    stride = size - overlap
    # Single pass: capture a chunk with a lookahead, then advance one stride. ``substring`` would rescan per chunk.
    windows = F.regexp_extract_all(
        text_col, F.lit(f"(?s)(?=(.{{1,{size}}})).{{1,{stride}}}"), 1
    )
    with_new_text = F.filter(
        windows, lambda chunk, index: (index == 0) | (F.length(chunk) > overlap)
    )
    return F.transform(
        with_new_text,
        lambda chunk, index: record(start_offset=index * stride, chunk_text=chunk),
    )


def split_paragraph_chunks(text_col: str) -> Column:
    """Split text on newlines into non-blank chunks, with no length limit."""
    lines = F.split(text_col, "\n")
    starts = _line_offsets(F.transform(lines, F.length))
    chunks = F.zip_with(
        starts, lines, lambda start, line: record(start_offset=start, chunk_text=line)
    )
    return F.filter(chunks, lambda chunk: F.trim(chunk.chunk_text) != "")


def _line_offsets(line_lengths: Column) -> Column:
    """Compute line start offsets from line lengths. Uses a UDF because Spark has no cumulative sum for arrays."""

    @F.arrow_udf("array<int>")
    def compute_offsets(lengths: pa.Array) -> pa.Array:
        counts = lengths.value_lengths().fill_null(0).to_numpy()
        list_offsets = np.concatenate([[0], np.cumsum(counts)])
        prefix_sums = np.concatenate(
            [[0], np.cumsum(lengths.flatten().to_numpy().astype("int64") + 1)]
        )
        line_starts = prefix_sums[:-1] - np.repeat(
            prefix_sums[list_offsets[:-1]], counts
        )
        return pa.ListArray.from_arrays(
            list_offsets.astype("int32"), line_starts.astype("int32")
        )

    return compute_offsets(line_lengths)


def chunk_documents(documents: DataFrame, **strategies: Column) -> DataFrame:
    """Chunk every non-empty document with each named strategy in a single scan. Chunks are numbered from 1."""
    by_strategy = F.array(
        *[
            record(strategy=F.lit(name), chunks=chunks)
            for name, chunks in strategies.items()
        ]
    )
    return (
        documents.filter(F.col("text") != "")
        .select("doc_id", F.inline(by_strategy))
        .select("doc_id", "strategy", F.posexplode("chunks").alias("index", "chunk"))
        .select("doc_id", "strategy", (F.col("index") + 1).alias("chunk_no"), "chunk.*")
    )


def document_chunks(
    spark: SparkSession, data_dir: str, size: int = 500, overlap: int = 50
) -> DataFrame:
    """Split every document into retrieval chunks, both by fixed size with overlap and by paragraph."""
    documents = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
    return chunk_documents(
        documents,
        fixed=split_fixed_chunks("text", size, overlap),
        paragraph=split_paragraph_chunks("text"),
    )
