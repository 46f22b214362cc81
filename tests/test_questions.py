"""Tests for the question bank jobs. All questions, uploads and edits are synthetic test data."""

import json
from pathlib import Path

import pytest

from tallyhouse.plans import questions
from tallyhouse.plans.questions.bank import Search, find_duplicate_groups
from tallyhouse.plans.questions.sessions import reorder_session
from tallyhouse.sources.stored import StoredTable
from tests.support import (
    crash_on_publishing,
    append_raw_rows,
    append_payloads,
    records,
    stored,
    to_sorted_tuples,
)

BASE_QUESTION = {
    "topic": "Money",
    "age_group": "Elks",
    "difficulty": "simple",
    "question_type": "puzzle",
    "is_active": 1,
}
BASE_UPLOAD = {"topic": "Money", "age_group": "Elks", "level": "hard", "type": "puzzle"}


@pytest.fixture
def bank(inbox):
    placements = records(
        "session_name week_number order_index",
        ("a/b", 1, 4),
        ("A B", None, None),
        (None, 1, 1),
    )
    rows = [
        {
            "question_text": "Is LUCK fair?",
            "created_at": "2026-01-02",
            "placements": placements,
            "hint_text": "",
        },
        {
            "question_text": " is luck fair? ",
            "is_favourite": 1,
            "discussion_points": '["cut',
        },
        {
            "question_text": "Why save?",
            "created_at": "2026-01-03",
            "tag_list": "Luck, luck,",
            "topic": "Saving",
        },
        {"question_text": "Why save?", "is_active": 0, "difficulty": "hard"},
    ]
    return append_raw_rows(
        inbox,
        "question_bank",
        [
            BASE_QUESTION | row | {"question_id": n}
            for n, row in enumerate(rows, start=1)
        ],
    )


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (Search(), [3, 1, 2]),
        (Search(active_only=False, limit=None), [3, 1, 4, 2]),
        (Search(text="Luck", limit=2), [3, 1]),
        (Search(text="%"), []),
        (
            Search(
                favourites_only=True,
                topic="Money",
                age_group="Elks",
                question_type="puzzle",
            ),
            [2],
        ),
        (Search(difficulty="hard", active_only=False), [4]),
    ],
)
def test_search_filters(spark, bank, search, expected):
    results = questions.question_search(spark, bank, search)
    assert to_sorted_tuples(
        results, "result_no", "question_id", "discussion_points"
    ) == [(*row, []) for row in enumerate(expected, 1)]


def test_cleanup_leaves_no_duplicates(spark, bank, output):
    assert to_sorted_tuples(
        questions.question_duplicate_cleanup(spark, bank, output),
        "question_id",
        "kept_id",
    ) == [(1, 2), (2, 2)]
    deduplicated = stored(spark, output, "deduplicated_bank")
    assert to_sorted_tuples(deduplicated, "question_id") == [(2,), (3,), (4,)]
    assert find_duplicate_groups(deduplicated).isEmpty()


def test_import_appends_each_new_question_once(spark, bank, output):
    items = [
        BASE_UPLOAD
        | {"question_text": "\tNew? ", "discussion_points": "only", "tags": ["a", "b"]},
        BASE_UPLOAD | {"question_text": "NEW?"},
        BASE_UPLOAD | {"question_text": "why save?\n"},
        {"question_text": " ", "topic": "money", "age_group": "Elks", "level": 1},
        None,
    ]
    append_payloads(bank, "question_upload", items, [], BASE_UPLOAD)
    assert to_sorted_tuples(questions.question_upload_import(spark, bank, output)) == [
        (1, 1, "new", "", None),
        (1, 2, "duplicate", "", None),
        (1, 3, "duplicate", "", 3),
        (1, 4, "invalid", "question_text,topic,level,type", None),
        (1, 5, "invalid", "item", None),
        (3, 0, "invalid", "file", None),
    ]
    assert to_sorted_tuples(stored(spark, output, "upload_counts")) == [
        (1, 5, 1, 2, 2),
        (2, 0, 0, 0, 0),
        (3, 1, 0, 0, 1),
    ]
    assert to_sorted_tuples(stored(spark, output, "invalid_uploads"))[-1] == (
        3,
        0,
        "file",
        json.dumps(BASE_UPLOAD),
    )
    assert (
        questions.question_upload_import(spark, bank, output)
        .filter("outcome = 'new'")
        .isEmpty()
    )
    added = stored(spark, output, "question_bank").filter("question_id > 4")
    columns = (
        "question_text",
        "difficulty",
        "hint_text",
        "discussion_points",
        "follow_up_questions",
        "tag_list",
        "origin",
    )
    assert to_sorted_tuples(added, *columns) == [
        ("New?", "hard", "", '["only"]', "[]", "a,b", "uploaded")
    ]


def test_edits_apply_in_order_exactly_once(spark, bank, output):
    def apply_edits(first_payload_id, *edits):
        rows = [
            (first_payload_id + n, "bank_edit", question_id, json.dumps({"op": op}))
            for n, (question_id, op) in enumerate(edits)
        ]
        append_raw_rows(
            bank,
            "raw_payloads",
            records("payload_id payload_kind question_id body", *rows),
        )
        return to_sorted_tuples(questions.question_edits_apply(spark, bank, output))

    apply_edits(
        1,
        (1, "toggle_favourite"),
        (2, "delete"),
        (2, "restore"),
        (3, "set_tags"),
        (4, "archive"),
        (None, "delete"),
    )
    with crash_on_publishing("question_bank"):
        apply_edits(
            10,
            (2, "restore"),
            (4, "deactivate"),
            (4, "restore"),
            (3, "toggle_favourite"),
            (3, "toggle_favourite"),
        )
    for _ in range(2):
        assert apply_edits(20) == [
            (1, 1, 1, None, 1),
            (3, 1, 0, "", 3),
            (4, 1, None, None, 2),
        ]
    assert to_sorted_tuples(
        stored(spark, output, "ignored_edits"), "payload_id", "ignore_reason"
    ) == [
        (3, "already_deleted"),
        (5, "unknown_operation"),
        (6, "unknown_question"),
        (10, "unknown_question"),
    ]


def test_sessions_with_similar_names_export_to_separate_files(spark, bank, output):
    documents = [
        markdown
        for (markdown,) in to_sorted_tuples(
            questions.session_markdown_export(spark, bank, output), "markdown"
        )
    ]
    assert documents == [
        f"# {name}\n\n## Q1: Is LUCK fair?\n\n---" for name in ("A B", "a/b")
    ]
    exported_files = Path(output, "sessions/000001").glob("document=a-b-*.md/part-*")
    assert sorted(file.read_text("utf-8") for file in exported_files) == documents


def test_append_is_idempotent_and_reorder_is_zero_based(spark, bank, output):
    added = questions.session_curriculum_append(spark, bank, output)
    assert to_sorted_tuples(added) == [
        ("a/b", 2, 1, "Money", 5),
        ("a/b", 3, 1, "Saving", 6),
    ]
    assert questions.session_curriculum_append(spark, bank, output).isEmpty()
    table = StoredTable(spark, f"{output}/session_placements")
    reorder_session(table, "a/b", [3, 1, 99])
    placements = to_sorted_tuples(
        table.read(), "session_name", "order_index", "question_id"
    )
    assert placements == [("A B", None, 1), ("a/b", 0, 3), ("a/b", 1, 1), ("a/b", 5, 2)]
