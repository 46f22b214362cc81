"""Apply an ordered feed of partial updates to questions by key.

Updates are aggregated rather than replayed: each column takes the last non-null value from a valid update.
``set_at`` tracks the feed position of each column's current value, so updates may arrive out of order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_matching_labels, present, record
from tallyhouse.functions.text import strip_ascii
from tallyhouse.operators.joins import lookup_join, prefilter_by_keys
from tallyhouse.plans.questions.bank import LIST_COLUMNS
from tallyhouse.plans.questions.uploads import DIFFICULTIES
from tallyhouse.sources.loads import filter_unseen_changes
from tallyhouse.sources.partitioning import by_id
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable

EDITABLE_COLUMNS = (
    *"question_text topic difficulty context_text hint_text sample_answer tag_list".split(),
    *LIST_COLUMNS,
)

_COUNTER_COLUMNS = ("edits_applied", "edits_rejected")


def validate_updates(updates: DataFrame, bank: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of validation errors, empty for valid updates. Any error rejects the whole update."""
    joined = updates
    for name in ("question_id", "topic"):
        known_values = (
            bank.select(name).distinct().withColumn(f"_known_{name}", F.lit(True))
        )
        joined = lookup_join(joined, known_values, [name], "left", profile=updates)
    rejection_rules = {
        "unknown_question": F.col("_known_question_id").isNull(),
        "unknown_topic": present("topic") & F.col("_known_topic").isNull(),
        "unknown_level": ~F.col("difficulty").isin(*DIFFICULTIES),
    }
    return joined.select(
        *updates.columns, all_matching_labels(rejection_rules).alias("reasons")
    )


def build_updated_rows(validated: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the updated row for each question referenced by the validated updates."""
    is_valid = F.col("reasons") == ""
    update_positions = {
        name: F.when(is_valid & present(name), F.col("position"))
        for name in EDITABLE_COLUMNS
    }
    latest_values = [
        F.max_by(name, position).alias(name)
        for name, position in update_positions.items()
    ]
    set_at = record(
        **{name: F.max(position) for name, position in update_positions.items()}
    ).alias("set_at")
    counts = F.count_if(is_valid).alias("edits_applied"), F.count_if(~is_valid).alias(
        "edits_rejected"
    )
    deltas = materialize(
        validated.groupBy("question_id").agg(
            F.struct(*latest_values, set_at, *counts).alias("new")
        )
    )

    def resolve_value(name: str) -> Column:
        is_newer = F.col(f"new.set_at.{name}") > F.col(f"set_at.{name}")
        return F.when(is_newer, strip_ascii(f"new.{name}")).otherwise(F.col(name))

    updated_columns = {
        **{name: resolve_value(name) for name in EDITABLE_COLUMNS},
        "set_at": record(
            **{
                name: F.greatest(f"set_at.{name}", f"new.set_at.{name}")
                for name in EDITABLE_COLUMNS
            }
        ),
        **{name: F.col(name) + F.col(f"new.{name}") for name in _COUNTER_COLUMNS},
        "updated_at": F.when(
            F.col("new.edits_applied") > 0, F.localtimestamp()
        ).otherwise(F.col("updated_at")),
    }
    matched = prefilter_by_keys(questions, deltas.select("question_id")).join(
        deltas, "question_id"
    )
    return matched.withColumns(updated_columns).select(*questions.columns)


def apply_updates(
    feed: DataFrame, order_by: Sequence[str], bank: DataFrame, output_dir: str
) -> DataFrame:
    """Apply unprocessed updates to ``updated_questions``, a stored copy of the bank, and return that table.

    ``feed`` contains ``question_id``, the integer ``order_by`` columns, and any of the ``EDITABLE_COLUMNS``, where
    null means no change. Values are trimmed before they are stored. Updates with an unknown question, difficulty or
    topic are written to ``rejected_updates`` instead. Reprocessing a feed is idempotent, and late-arriving updates
    produce the same result as if they had arrived in order.
    """
    spark, key = feed.sparkSession, ["question_id"]
    table = StoredTable(
        spark, f"{output_dir}/updated_questions", key, by_id("question_id"), sort_by=key
    )
    if not table.exists:
        defaults = dict.fromkeys(_COUNTER_COLUMNS, F.lit(0).cast("bigint")) | {
            "updated_at": F.lit(None).cast("timestamp_ntz"),
            "set_at": record(
                **dict.fromkeys(EDITABLE_COLUMNS, F.array().cast("array<bigint>"))
            ),
        }
        table.overwrite(bank.withColumns(defaults))
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in EDITABLE_COLUMNS
        if name not in feed.columns
    }
    feed, batch = (
        feed.withColumns(missing_columns).select(*order_by, *key, *EDITABLE_COLUMNS),
        table.version.number,
    )
    updates = filter_unseen_changes(feed, order_by, f"{output_dir}/seen_updates", batch)
    if updates is not None:
        validated = materialize(validate_updates(updates, bank))
        rejected_table = StoredTable(
            spark, f"{output_dir}/rejected_updates", batch=batch
        )
        rejected_table.append(validated.filter(F.col("reasons") != "").drop("position"))
        table.upsert(build_updated_rows(validated, table.read_near(validated)))
    return table.read()
