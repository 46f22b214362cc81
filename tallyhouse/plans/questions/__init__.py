"""Jobs for managing a bank of classroom discussion questions and the sessions built from it."""

from tallyhouse.plans.questions.bank import (
    question_bank_stats,
    question_duplicate_cleanup,
    question_search,
)
from tallyhouse.plans.questions.edits import question_edits_apply
from tallyhouse.plans.questions.sessions import (
    session_curriculum_append,
    session_markdown_export,
)
from tallyhouse.plans.questions.uploads import question_upload_import

__all__ = [
    "question_bank_stats",
    "question_duplicate_cleanup",
    "question_edits_apply",
    "question_search",
    "question_upload_import",
    "session_curriculum_append",
    "session_markdown_export",
]
