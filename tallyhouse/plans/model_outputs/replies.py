"""Extraction of generated questions from replies that wrap their JSON in reasoning, code fences and free text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import json_values
from tallyhouse.functions.columns import first_matching_label, holds, present
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.text import strip_unicode
from tallyhouse.sources.raw import read_payloads
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import write_tables

# Models wrap their answers in reasoning blocks and Markdown code fences, which are stripped before parsing.
_REASONING_PATTERN = r"(?s)<think>.*?</think>"
_CODE_FENCE_PATTERN = r"```(?:json)?\s*"

_JSON_OBJECT_PATTERN = r"(?s)\A[^{]*+(\{.*\})"
_LIST_FIELDS = ("discussion_points", "follow_up_questions")
_FIELDS = ("question_text", "context", "hint", "sample_answer", *_LIST_FIELDS, "tags")
_QUESTIONS_STRING_SCHEMA = (
    f"questions array<struct<{', '.join(f'{name} string' for name in _FIELDS)}>>"
)


def _normalise_field(name: str) -> Column:
    """Return a field as a trimmed string, or as an array of trimmed strings for list fields.

    The variant is only used to check the type, because it would serialise ``1.0`` as ``1`` and sort object keys.
    """
    text = F.col("question.texts")[name]
    if name not in _LIST_FIELDS:
        return F.coalesce(strip_unicode(text), F.lit(""))
    is_array = present(
        json_values.as_array(json_values.member("question.questions", name))
    )
    elements = F.when(is_array, F.from_json(text, "array<string>")).otherwise(
        F.array_compact(F.array(text))
    )
    return F.transform(
        elements, lambda element: strip_unicode(F.coalesce(element, F.lit("null")))
    )


def extract_questions(replies: DataFrame) -> DataFrame:
    """Explode each reply into one row per question, with trimmed, non-null fields.

    A reply with no parseable questions produces one row with ``item_no`` 0, a ``parse_error`` and its ``failed_body``.
    """
    text = F.col("text")
    questions = F.col("questions")
    has_error = present("parse_error")
    parse_error = first_matching_label(
        {
            "no_object": ~holds(text.contains("{") & text.contains("}")),
            "too_large": json_values.is_too_large("braced", "document"),
            "bad_json": F.col("document").isNull(),
            "no_questions": ~holds(
                (F.size(questions) > 0) & F.forall(questions, json_values.is_object)
            ),
        }
    )
    return (
        replies.withColumn(
            "text",
            F.regexp_replace(
                F.regexp_replace("body", _REASONING_PATTERN, ""),
                _CODE_FENCE_PATTERN,
                "",
            ),
        )
        .withColumn("braced", F.regexp_extract(text, _JSON_OBJECT_PATTERN, 1))
        .withColumn("document", json_values.parse("braced"))
        .withColumn(
            "questions",
            json_values.as_array(json_values.member("document", "questions")),
        )
        .withColumn("parse_error", parse_error)
        .withColumn("failed_body", F.when(has_error, F.col("body")))
        .withColumn(
            "texts", F.from_json("braced", _QUESTIONS_STRING_SCHEMA)["questions"]
        )
        .select(
            "*",
            F.posexplode_outer(
                F.when(~has_error, F.arrays_zip(questions, "texts"))
            ).alias("index", "question"),
        )
        .select(
            "payload_id",
            zero_if_null(F.col("index") + 1).alias("item_no"),
            "parse_error",
            *[
                F.when(~has_error, _normalise_field(name)).alias(name)
                for name in _FIELDS
            ],
            "failed_body",
        )
    )


@json_values.allowing_repeated_keys
def model_reply_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the questions from all model replies and write parse failures to ``failed_replies``."""
    questions = materialize(
        extract_questions(read_payloads(spark, data_dir, "question_reply"))
    )
    failures = questions.filter(present("parse_error")).select(
        "payload_id", "parse_error", "failed_body"
    )
    write_tables(resolve_output_dir(spark, output_dir), failed_replies=failures)
    return questions.drop("failed_body")
