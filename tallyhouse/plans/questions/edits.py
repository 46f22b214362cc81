"""Incremental updates to the question bank from an ordered feed of edits.

Edits are aggregated rather than replayed one by one. A question's final state depends only on its first delete,
its toggle count and the latest edit of each other type, all of which are standard aggregations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import json_values
from tallyhouse.functions.columns import first_matching_label, holds, present, translate
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.questions.bank import get_or_create_bank
from tallyhouse.sources.raw import read_payloads, read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable

# Valid values for an edit's ``op`` field.
OPERATIONS = ("toggle_favourite", "deactivate", "restore", "set_tags", "delete")


def parse_edit_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse the operation and tags from each edit's JSON payload."""
    return payloads_df.withColumn("edit", json_values.parse("body")).select(
        "payload_id",
        "question_id",
        "body",
        json_values.is_too_large("body", "edit").alias("is_too_large"),
        json_values.is_object("edit").alias("is_readable"),
        json_values.as_string(json_values.member("edit", "op")).alias("op"),
        F.coalesce(
            json_values.as_text(json_values.member("edit", "tags")), F.lit("")
        ).alias("tags"),
    )


def validate_edits(edits_df: DataFrame, bank_df: DataFrame) -> DataFrame:
    """Add an ``ignore_reason`` column, which is null for valid edits."""
    deletes_df = edits_df.filter(F.col("op") == "delete").select(
        "question_id", F.col("payload_id").alias("deleted_by")
    )
    status_df = (
        bank_df.select("question_id", F.lit(True).alias("is_known"))
        .unionByName(deletes_df, allowMissingColumns=True)
        .groupBy("question_id")
        .agg(
            F.max("is_known").alias("is_known"), F.min("deleted_by").alias("deleted_by")
        )
    )
    reason = first_matching_label(
        {
            "too_large": F.col("is_too_large"),
            "malformed_body": ~F.col("is_readable"),
            "unknown_operation": ~holds(F.col("op").isin(*OPERATIONS)),
            "unknown_question": F.col("is_known").isNull(),
            "already_deleted": F.col("payload_id") > F.col("deleted_by"),
        }
    )
    return lookup_join(edits_df, status_df, ["question_id"], "left").select(
        *edits_df.columns, reason.alias("ignore_reason")
    )


def build_edited_questions(valid_edits_df: DataFrame, bank_df: DataFrame) -> DataFrame:
    """Return the final state of each edited question, excluding deleted questions."""
    op = F.col("op")

    def get_latest_non_null(value: Column) -> Column:
        return F.max_by(value, F.when(present(value), F.col("payload_id")))

    changes_df = valid_edits_df.groupBy("question_id").agg(
        F.count("*").alias("edits"),
        F.bool_or(op == "delete").alias("is_deleted"),
        F.count_if(op == "toggle_favourite").alias("toggles"),
        get_latest_non_null(translate(op, {"deactivate": 0, "restore": 1})).alias(
            "new_active"
        ),
        get_latest_non_null(F.when(op == "set_tags", F.col("tags"))).alias("new_tags"),
    )
    toggle_count = F.col("toggles")
    is_favourite = F.col("is_favourite")
    toggled_favourite = (
        (holds(is_favourite == 1).cast("int") + toggle_count) % 2
    ).cast("int")
    updates = {
        "is_active": F.coalesce("new_active", "is_active"),
        "is_favourite": F.when(toggle_count > 0, toggled_favourite).otherwise(
            is_favourite
        ),
        "tag_list": F.coalesce("new_tags", "tag_list"),
        "edits_applied": F.col("edits_applied") + F.col("edits"),
    }
    return (
        bank_df.join(changes_df.filter(~F.col("is_deleted")), "question_id")
        .withColumns(updates)
        .select(*bank_df.columns)
    )


def apply_edits(
    payloads_df: DataFrame, source_bank_df: DataFrame, output_dir: str
) -> DataFrame:
    """Apply new edits to the stored question bank and return it. Invalid edits are appended to ``ignored_edits``.

    The last edit ID is committed with the edited rows as a high-water mark, so no edit is applied twice.
    """
    bank_table = get_or_create_bank(source_bank_df, output_dir)
    ignored_table = StoredTable(
        payloads_df.sparkSession,
        f"{output_dir}/ignored_edits",
        batch=bank_table.version.number,
    )
    if "last_edit" in bank_table.notes:
        payloads_df = payloads_df.filter(
            F.col("payload_id") > bank_table.notes["last_edit"]
        )
    edits_df = materialize(parse_edit_payloads(payloads_df))
    bank_df = bank_table.read()
    last_edit_id = edits_df.agg(F.max("payload_id")).first()[0]
    if last_edit_id is not None:
        validated_df = materialize(validate_edits(edits_df, bank_df))
        invalid_edits_df = validated_df.filter(present("ignore_reason"))
        ignored_table.append(
            invalid_edits_df.select(
                "payload_id", "question_id", "ignore_reason", "body"
            )
        )
        valid_edits_df = validated_df.filter(F.col("ignore_reason").isNull())
        bank_table.replace(
            valid_edits_df,
            build_edited_questions(valid_edits_df, bank_df),
            last_edit=last_edit_id,
        )
    return bank_table.read()


@json_values.allowing_repeated_keys
def question_edits_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply toggles, deactivations, restores, tag updates and deletes in order, and return the remaining questions."""
    payloads_df = read_payloads(spark, data_dir, "bank_edit")
    bank_df = read_table(spark, data_dir, "question_bank")
    updated_df = apply_edits(
        payloads_df, bank_df, resolve_output_dir(spark, output_dir)
    )
    return updated_df.select(
        "question_id", "is_active", "is_favourite", "tag_list", "edits_applied"
    )
