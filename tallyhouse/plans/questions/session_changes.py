"""Apply an ordered change feed to class sessions and their placements.

Session deletions and question removals are permanent. Whether a change applies therefore depends only on the
earliest deletion and removal for its keys, so the feed does not need to be replayed sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label, holds, present, translate
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.joins import lookup_join, semi_join_keys
from tallyhouse.plans.questions.sessions import placements
from tallyhouse.sources.loads import filter_unseen_changes
from tallyhouse.sources.partitioning import by_hash
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable

# Session-level actions mapped to their resulting status, followed by question-level actions.
STATUS_BY_ACTION = {
    "start": "in_progress",
    "complete": "completed",
    "replan": "planned",
}
QUESTION_ACTIONS = ("mark_used", "remove_question")
ACTIONS = (*STATUS_BY_ACTION, *QUESTION_ACTIONS, "delete_session")

_SESSION = ["session_name"]
_PLACE = ["session_name", "question_id"]


def _with_target_state(
    changes: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    delete_action: str,
    alias: str,
) -> DataFrame:
    """Add a struct named ``alias`` with ``is_stored`` (key is in ``target``) and ``ends`` (first delete position)."""
    deletes = changes.filter(F.col("action") == delete_action).select(*keys, "position")
    combined = target.select(*keys, F.lit(True).alias("is_stored")).unionByName(
        deletes, allowMissingColumns=True
    )
    state = F.struct(
        F.max("is_stored").alias("is_stored"), F.min("position").alias("ends")
    ).alias(alias)
    return lookup_join(changes, combined.groupBy(*keys).agg(state), keys, "left")


def validate_changes(
    changes: DataFrame, sessions: DataFrame, placement_rows: DataFrame
) -> DataFrame:
    """Add an ``ignore_reason`` column, which is null for valid changes.

    A change is ``late`` if one with a higher feed position has already been applied to its session.
    """
    is_question_action = F.col("action").isin(*QUESTION_ACTIONS)
    ignore_rules = {
        "unknown_action": ~holds(F.col("action").isin(*ACTIONS)),
        "unknown_session": F.col("session.is_stored").isNull(),
        "session_deleted": F.col("position") > F.col("session.ends"),
        "question_not_in_session": is_question_action
        & F.col("question.is_stored").isNull(),
        "question_removed": is_question_action
        & (F.col("position") > F.col("question.ends")),
    }
    joined = lookup_join(
        changes, sessions.select(*_SESSION, "last_position"), _SESSION, "left"
    )
    is_late = holds(F.col("position") < F.col("last_position"))
    with_state = _with_target_state(
        joined.filter(~is_late), sessions, _SESSION, "delete_session", "session"
    )
    with_state = _with_target_state(
        with_state, placement_rows, _PLACE, "remove_question", "question"
    )
    on_time = with_state.select(
        *changes.columns, first_matching_label(ignore_rules).alias("ignore_reason")
    )
    return on_time.union(joined.filter(is_late).select(*changes.columns, F.lit("late")))


def _apply_placement_changes(
    table: StoredTable, existing: DataFrame, changes: DataFrame
) -> None:
    action = F.col("action")
    deleted = (
        changes.filter(action == "delete_session")
        .select(*_SESSION, F.lit(True).alias("is_deleted"))
        .distinct()
    )
    by_placement = changes.filter(action.isin(*QUESTION_ACTIONS)).groupBy(*_PLACE)
    deltas = by_placement.agg(
        F.bool_or(action == "remove_question").alias("is_removed")
    )
    joined = lookup_join(
        lookup_join(existing, deleted, _SESSION, "left"),
        deltas,
        _PLACE,
        "left",
        profile=existing,
    )
    affected = materialize(joined.filter(present("is_deleted") | present("is_removed")))
    marked_used = affected.filter(F.col("is_deleted").isNull() & ~F.col("is_removed"))
    table.replace(
        affected, marked_used.withColumn("was_used", F.lit(1)).select(*existing.columns)
    )


def _build_updated_sessions(sessions: DataFrame, changes: DataFrame) -> DataFrame:
    status = translate("action", STATUS_BY_ACTION)
    deltas = changes.groupBy(*_SESSION).agg(
        F.count("*").alias("changes"),
        F.max("position").alias("position"),
        F.bool_or(F.col("action") == "delete_session").alias("is_deleted"),
        F.max_by(status, F.when(present(status), F.col("position"))).alias(
            "new_status"
        ),
    )
    return sessions.join(deltas.filter(~F.col("is_deleted")), _SESSION).select(
        "session_name",
        F.coalesce("new_status", "status").alias("status"),
        (F.col("changes_applied") + F.col("changes")).alias("changes_applied"),
        F.col("position").alias("last_position"),
    )


def apply_session_changes(
    feed: DataFrame, order_by: Sequence[str], bank: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Apply unprocessed changes to ``class_sessions`` and ``class_placements``, and return both tables.

    ``feed`` contains ``session_name``, ``question_id``, ``action`` (one of ``ACTIONS``), and the integer ``order_by``
    columns. Both tables are initialised from the bank's placements; the bank itself is never modified. Invalid
    changes are written to ``ignored_session_changes`` with a reason, regardless of when they arrive. The sessions
    table is written last and commits the batch, which prevents orphaned placements and changes being applied twice.
    """
    spark = feed.sparkSession
    partitioning = by_hash("session_name")
    sessions_table = StoredTable(
        spark, f"{output_dir}/class_sessions", _SESSION, partitioning, sort_by=_SESSION
    )

    def open_placements() -> StoredTable:
        path = f"{output_dir}/class_placements"
        return StoredTable(
            spark,
            path,
            _PLACE,
            partitioning,
            batch=sessions_table.version.number,
            sort_by=_PLACE,
        )

    if not sessions_table.exists:
        keys = (
            open_placements().overwrite(placements(bank)).select(*_SESSION).distinct()
        )
        defaults = {
            "changes_applied": F.lit(0).cast("bigint"),
            "last_position": F.lit(None).cast("array<bigint>"),
        }
        sessions_table.overwrite(
            keys.withColumns({"status": F.lit("planned")} | defaults)
        )
    placements_table = open_placements()
    batch = sessions_table.version.number
    changes = filter_unseen_changes(
        feed.select(*order_by, *_PLACE, "action"),
        order_by,
        f"{output_dir}/seen_session_changes",
        batch,
    )
    if changes is not None:
        keys = materialize(changes.select(*_SESSION).distinct())
        session_rows, placement_rows = (
            semi_join_keys(table.read_near(keys), keys)
            for table in (sessions_table, placements_table)
        )
        validated = materialize(validate_changes(changes, session_rows, placement_rows))
        valid_changes = validated.filter(F.col("ignore_reason").isNull())
        ignored_table = StoredTable(
            spark, f"{output_dir}/ignored_session_changes", batch=batch
        )
        ignored_table.append(
            validated.filter(present("ignore_reason")).drop("position")
        )
        _apply_placement_changes(placements_table, placement_rows, valid_changes)
        sessions_table.replace(
            valid_changes, _build_updated_sessions(session_rows, valid_changes)
        )
    return sessions_table.read(), placements_table.read()


def summarise_sessions(sessions: DataFrame, placement_rows: DataFrame) -> DataFrame:
    """Return each session's status, counts and ordered question IDs, including sessions with no questions."""
    placement_stats = placement_rows.groupBy(*_SESSION).agg(
        F.count("*").alias("question_count"),
        F.count_if(F.col("was_used") == 1).alias("used_count"),
        F.sort_array(
            F.collect_list(F.struct("order_index", "question_id"))
        ).question_id.alias("question_ids"),
    )
    return sessions.join(placement_stats, _SESSION, "left").select(
        "session_name",
        "status",
        *[zero_if_null(name).alias(name) for name in ("question_count", "used_count")],
        F.coalesce("question_ids", F.array()).alias("question_ids"),
        "changes_applied",
    )
