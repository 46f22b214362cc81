"""Tests for partial question updates and session changes from feeds with duplicate or late-arriving rows."""

from tallyhouse.plans.questions.field_updates import apply_updates
from tallyhouse.plans.questions.session_changes import (
    apply_session_changes,
    summarise_sessions,
)
from tests.support import (
    crash_on_publishing,
    create_raw_df,
    records,
    stored,
    to_sorted_tuples,
)

COUNTER_COLUMNS = ("edits_applied", "edits_rejected")


def test_updates_keep_latest_non_null_value_and_are_idempotent(spark, output):
    questions = [(n, "luck", "hard", "old") for n in (1, 2, 3)]
    bank_df = create_raw_df(
        spark,
        "question_bank",
        records("question_id topic difficulty hint_text", *questions),
    )
    updates = [
        (2, 1, None, None, " "),
        (1, 1, "luck", "simple", "first"),
        (3, 2, "Luck", "easy", "never"),
        (4, 9, None, None, "nobody"),
        (5, 1, None, "medium", None),
    ]
    feed_df = spark.createDataFrame(
        updates,
        "seq int, question_id bigint, topic string, difficulty string, hint_text string",
    )
    apply_updates(feed_df.filter("seq < 3"), ["seq"], bank_df, output)
    with crash_on_publishing("updated_questions"):
        apply_updates(feed_df, ["seq"], bank_df, output)
    for _ in range(2):
        updated_df = apply_updates(feed_df, ["seq"], bank_df, output).selectExpr(
            "*", "updated_at IS NOT NULL AS is_stamped"
        )
        assert to_sorted_tuples(
            updated_df,
            "question_id",
            "difficulty",
            "hint_text",
            *COUNTER_COLUMNS,
            "is_stamped"
        ) == [
            (1, "medium", "", 3, 0, True),
            (2, "hard", "old", 0, 1, False),
            (3, "hard", "old", 0, 0, False),
        ]
    rejected = to_sorted_tuples(
        stored(spark, output, "rejected_updates"), "seq", "reasons"
    )
    assert rejected == [(3, "unknown_topic,unknown_level"), (4, "unknown_question")]


def test_session_changes_apply_exactly_once_after_crash(spark, output):
    def build_placements(order_index, *session_names):
        return [
            {"session_name": name, "order_index": order_index, "was_used": 0}
            for name in session_names
        ]

    questions = [
        (1, build_placements(5, "a", "a", "b", "c")),
        (2, build_placements(None, "a", "b")),
        (3, build_placements(1, "a")),
    ]
    bank_df = create_raw_df(
        spark, "question_bank", records("question_id placements", *questions)
    )
    changes = [
        ("a", 1, "mark_used"),
        ("a", 3, "remove_question"),
        ("a", 3, "mark_used"),
        ("a", None, "complete"),
        ("a", None, "start"),
        ("b", None, "delete_session"),
        ("b", 2, "mark_used"),
        ("c", 1, "remove_question"),
        ("d", 1, "start"),
        ("c", 1, "shout"),
    ]
    sequenced_changes = [(seq, *change) for seq, change in enumerate(changes)]
    feed_df = spark.createDataFrame(
        sequenced_changes,
        "seq int, session_name string, question_id bigint, action string",
    )
    with crash_on_publishing("class_sessions", after=1):
        apply_session_changes(feed_df, ["seq"], bank_df, output)
    for _ in range(2):
        sessions, placements = apply_session_changes(feed_df, ["seq"], bank_df, output)
        assert to_sorted_tuples(summarise_sessions(sessions, placements)) == [
            ("a", "in_progress", 3, 2, [2, 1, 1], 4),
            ("c", "planned", 0, 0, [], 1),
        ]
        assert placements.count() == 3
    assert to_sorted_tuples(
        stored(spark, output, "ignored_session_changes"), "seq", "ignore_reason"
    ) == [
        (2, "question_removed"),
        (6, "session_deleted"),
        (8, "unknown_session"),
        (9, "unknown_action"),
    ]


def test_late_updates_give_same_result_as_in_order_updates(spark, output):
    bank_df = create_raw_df(
        spark,
        "question_bank",
        records("question_id topic difficulty", (1, "t", "hard"), (2, "t", "hard")),
    )
    schema = "seq int, question_id bigint, difficulty string, hint_text string"
    late_batch = [
        (5, 2, None, "other"),
        (6, 1, "simple", "older"),
        (7, 1, "easy", None),
    ]
    for batch in ([(10, 1, None, "newer")], late_batch, late_batch):
        updated_df = apply_updates(
            spark.createDataFrame(batch, schema), ["seq"], bank_df, output
        )
    assert to_sorted_tuples(
        updated_df, "question_id", "difficulty", "hint_text", *COUNTER_COLUMNS
    ) == [
        (1, "simple", "newer", 2, 1),
        (2, "hard", "other", 1, 0),
    ]
    assert to_sorted_tuples(
        stored(spark, output, "rejected_updates"), "seq", "reasons"
    ) == [(7, "unknown_level")]


def test_late_session_change_is_applied_unless_session_has_newer_change(spark, output):
    placements = [
        {"session_name": name, "order_index": 1, "was_used": 0} for name in "ab"
    ]
    bank_df = create_raw_df(
        spark, "question_bank", records("question_id placements", (1, placements))
    )
    schema = "seq int, session_name string, question_id bigint, action string"
    late_batch = [
        (5, "b", 1, "mark_used"),
        (6, "a", None, "delete_session"),
        (11, "a", 1, "mark_used"),
    ]
    for batch in ([(10, "a", None, "start")], late_batch, late_batch):
        tables = apply_session_changes(
            spark.createDataFrame(batch, schema), ["seq"], bank_df, output
        )
    assert to_sorted_tuples(summarise_sessions(*tables)) == [
        ("a", "in_progress", 1, 1, [1], 2),
        ("b", "planned", 1, 1, [1], 1),
    ]
    assert to_sorted_tuples(
        stored(spark, output, "ignored_session_changes"), "seq", "ignore_reason"
    ) == [(6, "late")]
