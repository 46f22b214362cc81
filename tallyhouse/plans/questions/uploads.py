"""Import uploaded files, each containing a JSON array of questions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import json_values
from tallyhouse.functions.columns import (
    all_matching_labels,
    first_matching_label,
    holds,
    present,
)
from tallyhouse.functions.text import strip_ascii
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import with_surrogate_keys
from tallyhouse.plans.questions.bank import (
    DIMENSION_COLUMNS,
    LIST_COLUMNS,
    get_or_create_bank,
)
from tallyhouse.session import run_together
from tallyhouse.sources.raw import read_payloads, read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import write_tables

# Allowed values for an upload's level and type fields.
DIFFICULTIES = ("simple", "medium", "hard")
QUESTION_TYPES = (
    "scenario",
    "dilemma",
    "reflection",
    "debate_starter",
    "creative",
    "what_if",
    "puzzle",
)

OUTCOMES = ("new", "duplicate", "invalid")

# Mappings from bank column names to upload field names.
_REQUIRED_FIELDS = {
    "question_text": "question_text",
    "topic": "topic",
    "age_group": "age_group",
    "difficulty": "level",
    "question_type": "type",
}
_OPTIONAL_FIELDS = {
    "context_text": "context",
    "hint_text": "hint",
    "sample_answer": "sample_answer",
}
_ITEM_KEY = ("payload_id", "item_no")


def parse_uploads(payloads: DataFrame) -> DataFrame:
    """Parse each payload into one row per array element, using the bank's column names.

    A body that is not a JSON array yields one row with ``item_no`` 0. An empty array yields one row with a null
    ``item_no``.
    """

    def get_field(name: str) -> Column:
        return json_values.member("item", name)

    def get_text_or_empty(name: str) -> Column:
        return F.coalesce(json_values.as_text(get_field(name)), F.lit(""))

    parse_failed = F.col("items").isNull()
    file_error = first_matching_label(
        {
            "too_large": json_values.is_too_large("body", "document"),
            "file": parse_failed,
        }
    )
    exploded = (
        payloads.withColumn("document", json_values.parse("body"))
        .withColumn("items", json_values.as_array("document"))
        .withColumns(
            {"file_error": file_error, "body": F.when(parse_failed, F.col("body"))}
        )
        .select("*", F.posexplode_outer("items").alias("index", "item"))
    )
    return exploded.select(
        "payload_id",
        F.when(present("file_error"), 0).otherwise(F.col("index") + 1).alias("item_no"),
        F.coalesce("file_error", F.when(~json_values.is_object("item"), "item")).alias(
            "malformed"
        ),
        F.coalesce("body", F.to_json("item")).alias("original"),
        F.col("sent_at").alias("created_at"),
        *[
            json_values.as_string(get_field(source)).alias(name)
            for name, source in _REQUIRED_FIELDS.items()
        ],
        *[
            get_text_or_empty(source).alias(name)
            for name, source in _OPTIONAL_FIELDS.items()
        ],
        *[
            F.to_json(json_values.as_text_array(get_field(name))).alias(name)
            for name in LIST_COLUMNS
        ],
        F.array_join(json_values.as_text_array(get_field("tags")), ",").alias(
            "tag_list"
        ),
    )


def classify_upload_items(items: DataFrame, bank: DataFrame) -> DataFrame:
    """Add each item's ``errors``, its ``outcome`` and the ``existing_id`` of a bank question with the same text.

    A valid item is a duplicate if its text matches a bank question or an earlier valid item, ignoring case and
    leading or trailing whitespace.
    """
    validated = items
    for name in ("topic", "age_group"):
        known_values = (
            bank.select(name).distinct().withColumn(f"_known_{name}", F.lit(True))
        )
        validated = lookup_join(validated, known_values, [name], "left", profile=items)
    rules = {
        "question_text": strip_ascii("question_text") != "",
        "topic": F.col("_known_topic"),
        "age_group": F.col("_known_age_group"),
        "level": F.col("difficulty").isin(*DIFFICULTIES),
        "type": F.col("question_type").isin(*QUESTION_TYPES),
    }
    errors = F.coalesce(
        "malformed",
        all_matching_labels({name: ~holds(rule) for name, rule in rules.items()}),
    )
    dedup_key = F.lower(strip_ascii("question_text"))
    item_key = F.struct(*_ITEM_KEY)
    validated = materialize(
        validated.withColumn("errors", errors).withColumn(
            "_text", F.when(F.col("errors") == "", dedup_key)
        )
    )

    occurrences = (
        validated.filter(present("_text"))
        .select("_text", item_key.alias("_first"))
        .unionByName(
            bank.select(
                dedup_key.alias("_text"), F.col("question_id").alias("existing_id")
            ),
            allowMissingColumns=True,
        )
    )
    first_seen = occurrences.groupBy("_text").agg(
        *[F.min(name).alias(name) for name in ("_first", "existing_id")]
    )
    is_duplicate = present("existing_id") | (item_key != F.col("_first"))
    outcome = first_matching_label(
        {"invalid": F.col("errors") != "", "duplicate": is_duplicate}, "new"
    )
    joined = lookup_join(
        validated, first_seen.filter(present("_first")), ["_text"], "left"
    )
    return joined.select(
        *items.columns, outcome.alias("outcome"), "errors", "existing_id"
    )


def import_uploads(
    payloads: DataFrame, source_bank: DataFrame, output_dir: str
) -> DataFrame:
    """Append the new questions to the stored bank, and return the outcome of every item.

    Also writes invalid items and their errors to ``invalid_uploads``, and per-file counts to ``upload_counts``.
    """
    spark = payloads.sparkSession
    table, items = run_together(
        spark,
        lambda: get_or_create_bank(source_bank, output_dir),
        lambda: materialize(parse_uploads(payloads)),
    )
    bank = table.read()
    classified = materialize(classify_upload_items(items, bank))
    item_rows = classified.filter(present("item_no"))
    new_questions = item_rows.filter(F.col("outcome") == "new").select(
        *_ITEM_KEY,
        *(
            *DIMENSION_COLUMNS,
            *_OPTIONAL_FIELDS,
            *LIST_COLUMNS,
            "tag_list",
            "created_at",
        ),
        strip_ascii("question_text").alias("question_text"),
        F.lit("uploaded").alias("origin"),
        F.lit(1).alias("is_active"),
        F.lit(0).alias("is_favourite"),
        F.lit(0).alias("edits_applied"),
    )
    max_id = bank.agg(F.max("question_id")).first()[0] or 0
    with_ids = with_surrogate_keys(
        new_questions, _ITEM_KEY, "question_id", after=max_id
    ).drop(*_ITEM_KEY)
    counts = [
        F.count_if(present("item_no") & (F.col("outcome") == name)).alias(name)
        for name in OUTCOMES
    ]
    run_together(
        spark,
        lambda: table.append(
            bank.limit(0).unionByName(with_ids, allowMissingColumns=True)
        ),
        lambda: write_tables(
            output_dir,
            invalid_uploads=item_rows.filter(F.col("outcome") == "invalid").select(
                *_ITEM_KEY, "errors", "original"
            ),
            upload_counts=classified.groupBy("payload_id").agg(
                F.count("item_no").alias("total"), *counts
            ),
        ),
    )
    return item_rows.select(*_ITEM_KEY, "outcome", "errors", "existing_id")


@json_values.allowing_repeated_keys
def question_upload_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import uploaded question files: report all validation errors, skip duplicates and append new questions."""
    payloads = read_payloads(spark, data_dir, "question_upload")
    bank = read_table(spark, data_dir, "question_bank")
    return import_uploads(payloads, bank, resolve_output_dir(spark, output_dir))
