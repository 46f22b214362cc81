"""Tests for JSON payloads at the size limit of Spark's parser. All payloads are synthetic."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import MAX_SAFE_JSON_BYTES
from tallyhouse.plans.model_outputs.replies import extract_questions
from tallyhouse.plans.model_outputs.validation import validate_outputs
from tallyhouse.plans.questions.edits import validate_edits, parse_edit_payloads
from tallyhouse.plans.questions.uploads import parse_uploads
from tests.support import to_sorted_tuples


@pytest.fixture
def payloads(spark):
    """Return three payloads: one with a string at the size limit, one over the limit, and a short truncated object."""
    padding = F.repeat(F.lit("x"), (MAX_SAFE_JSON_BYTES + F.col("id")).cast("int"))
    return spark.range(3).select(
        F.col("id").alias("payload_id"),
        F.col("id").alias("question_id"),
        F.lit("recommendation").alias("payload_kind"),
        F.lit(None).cast("timestamp_ntz").alias("sent_at"),
        F.when(F.col("id") < 2, F.concat(F.lit('{"a": "'), padding, F.lit('"}')))
        .otherwise('{"a": {}')
        .alias("body"),
    )


def reasons(df, reason_column):
    return [
        reason for _, reason in to_sorted_tuples(df.select("payload_id", reason_column))
    ]


def test_reply_size_limit(payloads):
    assert reasons(extract_questions(payloads), "parse_error") == [
        "no_questions",
        "too_large",
        "bad_json",
    ]


def test_structured_output_size_limit(payloads):
    at_limit_error, *other_errors = reasons(validate_outputs(payloads), "bad_fields")
    assert at_limit_error.startswith("action,confidence")
    assert other_errors == ["too_large", "body"]


def test_upload_size_limit(payloads):
    assert reasons(parse_uploads(payloads), "malformed") == [
        "file",
        "too_large",
        "file",
    ]


def test_edit_size_limit(payloads):
    validated_df = validate_edits(
        parse_edit_payloads(payloads), payloads.select("question_id")
    )
    assert reasons(validated_df, "ignore_reason") == [
        "unknown_operation",
        "too_large",
        "malformed_body",
    ]
