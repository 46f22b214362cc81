"""Compare the JSON jobs with Python's standard library parser. All model replies are synthetic."""

import json
import re

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.plans import model_outputs
from tests.support import (
    assert_same_rows,
    append_payloads,
    read_payloads,
    stored,
    to_sorted_tuples,
)

BASE_RECOMMENDATION = {
    "reasoning": "",
    "time_horizon": "a month",
    "entry_price": 100,
    "target_price": 130.0,
    "stop_loss": 9e1,
    "action": "BUY",
    "risk_level": "LOW",
    "confidence": 10,
}
VALID_SCORES = list(range(1, 11))
REQUIRED_FIELDS = {
    "research": {
        "company_name ticker sector company_overview news_summary": str,
        "current_price": float,
        "key_facts": list,
        "sentiment": ["POSITIVE", "NEGATIVE", "NEUTRAL"],
    },
    "analysis": {
        "rsi_interpretation macd_interpretation ma_interpretation technical_summary": str,
        "support_level resistance_level": float,
        "opportunities risks": list,
        "trend": ["BULLISH", "BEARISH", "NEUTRAL"],
        "technical_score": VALID_SCORES,
    },
    "recommendation": {
        "reasoning time_horizon": str,
        "entry_price target_price stop_loss": float,
        "action": ["BUY", "SELL", "HOLD"],
        "risk_level": ["LOW", "MEDIUM", "HIGH"],
        "confidence": VALID_SCORES,
    },
}


def parse_json_object(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def as_text(value):
    return (
        value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    ).strip()


def to_question_row(question):
    def get_text(name):
        return "" if question.get(name) is None else as_text(question[name])

    def get_text_list(name):
        value = question.get(name)
        return (
            []
            if value is None
            else list(map(as_text, value if isinstance(value, list) else [value]))
        )

    list_fields = [
        get_text_list("discussion_points"),
        get_text_list("follow_up_questions"),
    ]
    return (
        *map(get_text, ("question_text", "context", "hint", "sample_answer")),
        *list_fields,
        get_text("tags"),
    )


def parse_reply(body):
    text = re.sub(
        r"```(json)?\s*", "", re.sub(r"(?s)<think>.*?</think>", "", body or "")
    )
    document = parse_json_object(text[text.find("{") : text.rfind("}") + 1])
    questions = (document or {}).get("questions")
    if (
        isinstance(questions, list)
        and questions
        and all(isinstance(question, dict) for question in questions)
    ):
        return [
            (number, None, *to_question_row(question))
            for number, question in enumerate(questions, start=1)
        ]
    error = (
        "no_object"
        if not {"{", "}"} <= set(text)
        else "bad_json" if document is None else "no_questions"
    )
    return [(0, error, *[None] * 7)]


def matches_constraint(value, constraint):
    if constraint is list:
        return isinstance(value, list) and all(
            isinstance(element, str) for element in value
        )
    if constraint is float:
        return type(value) in (int, float)
    return (
        isinstance(value, str)
        if constraint is str
        else value is not True and value in constraint
    )


def bad_fields(kind, body):
    if (document := parse_json_object(body)) is None:
        return "body"
    constraints = {
        name: constraint
        for names, constraint in REQUIRED_FIELDS[kind].items()
        for name in names.split()
    }
    return ",".join(
        name
        for name in sorted(constraints)
        if not matches_constraint(document.get(name), constraints[name])
    )


def assert_replies_match(spark, data_dir, output):
    replies = read_payloads(data_dir, "question_reply")
    expected = [
        (payload_id, *row)
        for payload_id, _, body in replies
        for row in parse_reply(body)
    ]
    assert_same_rows(
        model_outputs.model_reply_parse(spark, data_dir, output).collect(), expected
    )
    failures = [
        (payload_id, error, body)
        for payload_id, _, body in replies
        if (error := parse_reply(body)[0][1])
    ]
    assert_same_rows(stored(spark, output, "failed_replies").collect(), failures)


def assert_validation_matches(spark, data_dir, output):
    expected = [
        (payload_id, kind, bad_fields(kind, body), body)
        for payload_id, kind, body in read_payloads(data_dir, *REQUIRED_FIELDS)
    ]
    actual = model_outputs.agent_output_validation(spark, data_dir, output).collect()
    assert_same_rows(
        actual,
        [
            (payload_id, kind, not errors, errors)
            for payload_id, kind, errors, _ in expected
        ],
    )
    assert_same_rows(
        stored(spark, output, "invalid_outputs").collect(),
        [row for row in expected if row[2]],
    )
    for kind in REQUIRED_FIELDS:
        assert stored(spark, output, kind).dropna().count() == sum(
            row[1:3] == (kind, "") for row in expected
        )


def test_sample_replies(spark, data_dir, output):
    assert_replies_match(spark, data_dir, output)


def test_reply_parsing_edge_cases(spark, inbox, output):
    question = {
        "question_text": " Why?\n",
        "hint": 7,
        "context": None,
        "tags": ["a", "b"],
        "sample_answer": False,
    }
    reply = json.dumps(
        {
            "questions": [
                question
                | {"discussion_points": " one ", "follow_up_questions": [1.5, " b"]},
                {},
            ]
        }
    )
    bodies = [
        *(
            reply,
            f"```json\n{reply}\n```",
            f"<think>{{\n</think>Sure!{reply}<think>}}</think>",
            f"<think>{{ {reply}",
        ),
        *(
            f"{reply} {reply}",
            f"{reply}, {reply}",
            reply[:-3],
            "} {",
            "{",
            "none",
            "",
            None,
        ),
        *(
            {},
            {"questions": []},
            {"questions": {}},
            {"questions": [{}, "x"]},
            {"questions": [{}, None]},
        ),
        '{"questions": 1, "questions": [{"hint": "a", "hint": "b"}]}',
    ]
    assert_replies_match(
        spark, append_payloads(inbox, "question_reply", *bodies), output
    )


def test_sample_agent_outputs(spark, data_dir, output):
    assert_validation_matches(spark, data_dir, output)


def test_validation_enforces_strict_types(spark, inbox, output):
    overrides = [
        {"confidence": value}
        for value in (0, 1, 11, 7.0, 7.5, "7", True, None, [7], 10**30)
    ]
    overrides += [
        {"action": "buy", "entry_price": "1", "reasoning": 1, "other": 1},
        {"stop_loss": False},
    ]
    bodies = [
        *(BASE_RECOMMENDATION | override for override in overrides),
        [BASE_RECOMMENDATION],
        {"Action": "BUY"},
        "null",
        "{} x",
    ]
    assert_validation_matches(
        spark, append_payloads(inbox, "recommendation", *bodies), output
    )


def test_reward_to_risk(spark, inbox):
    short_sale = {"action": "SELL", "target_price": 80, "stop_loss": 110}
    overrides = [
        {},
        short_sale,
        {"action": "SELL"},
        {"stop_loss": 100},
        {"action": "HOLD"},
        {"confidence": 0},
    ]
    append_payloads(
        inbox,
        "recommendation",
        *(BASE_RECOMMENDATION | override for override in overrides),
    )
    actual = to_sorted_tuples(
        model_outputs.recommendation_reward_to_risk(spark, inbox),
        "payload_id",
        "reward_to_risk",
        "is_consistent",
    )
    assert actual == [(1, 3, True), (2, 2, True), (3, 3, False), (4, None, False)]


def test_eval_regressions_use_previous_run_as_baseline(spark, inbox):
    answers = [
        (1, "a", "x"),
        (1, "b", "X"),
        (1, "c", "x"),
        (4, "a", "x"),
        (4, "a", 1),
        (4, "b", " x\n"),
        ("5", "a", "x"),
    ]
    bodies = [
        {"suite": "s", "run": run, "case": case, "expected": "x", "actual": answer}
        for run, case, answer in answers
    ]
    actual = to_sorted_tuples(
        model_outputs.model_eval_regressions(
            spark, append_payloads(inbox, "eval_record", *bodies)
        )
    )
    assert actual == [
        ("s", 1, 3, 2, pytest.approx(2 / 3), None, 0, 0),
        ("s", 4, 2, 1, 0.5, 1, 1, 1),
    ]


def test_non_string_values_are_preserved_as_json_text(spark, inbox):
    reply = '{"questions": [{"hint": 1.0, "tags": {"b": [true], "a": null}, "discussion_points": [2.5, null, " x "]}]}'
    [row] = JOBS["model_reply_parse"](
        spark, append_payloads(inbox, "question_reply", reply)
    ).collect()
    assert (row.hint, row.tags, row.discussion_points) == (
        "1.0",
        '{"b":[true],"a":null}',
        ["2.5", "null", "x"],
    )
