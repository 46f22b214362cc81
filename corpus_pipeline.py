"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the
input columns. Every stage processes long texts without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jobs import (
    train_quality_model,
    pack_documents,
    read_texts,
    write_sequences,
)
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.repeated_lines import drop_repeated_lines
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null and empty texts are dropped. Only the text is scored, so duplicate rows and rows with a null id may remain.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents and recompute ``n_chars`` if present.

    Documents left with only whitespace are dropped, as are rows with a null text or id. For duplicate ids, the row
    whose text sorts last is kept.
    """
    # A plain filter would be pushed down below the step that concatenates the lines, evaluating that step twice.
    non_blank_text = F.explode(
        F.filter(F.array("text"), lambda text: text.rlike(r"\S"))
    )
    stripped = drop_repeated_lines(docs, with_counts=False).withColumn(
        "text", non_blank_text
    )
    return (
        stripped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else stripped
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each group.

    Null and empty texts never match and are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Only the text is checked; ids are ignored.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_for_training(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents, pack the chunks into sequences, and write the sequences to ``output_dir`` if set.

    A null or empty text yields only the end token. Rows with a null id are dropped, and duplicate ids are packed once.
    """
    return write_sequences(docs, output_dir) if output_dir else pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    If ``output_dir`` is set, the training-ready token id sequences are written there. It must not already exist.
    """
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        options = {"output_dir": output_dir} if stage is pack_for_training else {}
        docs = materialize(stage(spark, docs, sf_dir, **options))
    return docs
