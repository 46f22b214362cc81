"""Test conversation repair against brute-force references. All chat turns and their defects are synthetic."""

import re
from itertools import product
from random import Random

import pytest

from tallyhouse.llm.conversations import repair_conversations
from tallyhouse.llm.repair_grammar import ChartParser, EditCosts, min_cost_repair
from tests.llm.plain_repair import digest, reference_repair
from tests.llm.support import with_conflicting_columns
from tests.support import to_sorted_tuples

CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def enumerate_edit_scripts(terminals, costs):
    """Yield (cost, audit, roles) for every edit script of the turns, with up to two insertions at each position."""
    insertions = [
        (len(roles) * costs.insert, "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua")
    ]
    choices = [insertions]
    for terminal in terminals:
        truncation_cost = costs.truncated * terminal.isupper()
        retain_edits = [
            (truncation_cost, "K", terminal.lower()),
            *[(truncation_cost + costs.rerole, "R", role) for role in "ua"],
        ]
        choices += [
            [(costs.delete, "D", ""), *(retain_edits if terminal != "x" else [])],
            insertions,
        ]
    for script in product(*choices):
        edit_costs, opcodes, roles = zip(*script, strict=True)
        yield sum(edit_costs), "".join(opcodes), "".join(roles)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=9, delete=7, insert=1, truncated=0)]
)
def test_parser_finds_min_cost_edit_script(costs):
    parser = ChartParser(costs)
    sequences = [
        "".join(symbols)
        for length in range(4)
        for symbols in product("suaoSUAx", repeat=length)
    ]
    for terminals in [*sequences[:73], *Random(0).sample(sequences[73:], 25)]:
        valid_scripts = [
            script[:2]
            for script in enumerate_edit_scripts(terminals, costs)
            if re.fullmatch("(s?(ua)+)?", script[2])
        ]
        assert min_cost_repair(parser.parse(terminals)) == min(valid_scripts)


def generate_random_turns(rng, count):
    roles = ["user", "assistant"] * 4 + ["system", "admin", "User", "", None]
    texts = [
        "Hi.",
        "Why? \n",
        "cut of",
        "é😀!",
        " \t",
        "",
        None,
        "ends with a no-break space.\xa0",
    ]
    return [
        (
            rng.choice([turn, turn, turn, turn // 5, 2 * turn, None]),
            rng.choice(roles),
            rng.choice([f"Turn {turn}."] * 8 + texts),
        )
        for turn in range(count)
    ]


@pytest.mark.parametrize("section_bytes", [2**22, 30_000], ids=["whole", "in_sections"])
def test_repairs_match_reference(spark, as_if_large, section_bytes):
    rng = Random(1)
    conversations = {
        conv_id: generate_random_turns(rng, rng.choice([1, 2, 3, 5, 9, 20]))
        for conv_id in range(150)
    }
    conversations |= {
        -1: generate_random_turns(rng, 600),
        -2: [(7, "user", "Again.")] * 40,
        -3: [(None, None, None)] * 20,
        -4: [(0, "user", "long " * 50_000 + "?"), (1, "assistant", "Yes.")],
    }
    rows = [
        (conv_id, *row)
        for conv_id, conv_turns in conversations.items()
        for row in conv_turns
    ] + [(None, 0, "user", "Whose?")]
    turns = with_conflicting_columns(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), CONVERSATION_SCHEMA
        ).coalesce(3)
    )
    repair = repair_conversations(turns, section_bytes=section_bytes)
    expected = {
        conv_id: reference_repair(conversations[conv_id])
        for conv_id in sorted(conversations)
    }
    assert to_sorted_tuples(repair.report()) == [
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    ]
    assert to_sorted_tuples(repair.digests()) == [
        (conv_id, digest(conv_turns)) for conv_id, (_, conv_turns) in expected.items()
    ]
    assert to_sorted_tuples(repair.turns(), "conv_id", "turn", "role", "text") == [
        (conv_id, turn_number, *turn)
        for conv_id, (_, conv_turns) in expected.items()
        for turn_number, turn in enumerate(conv_turns)
    ]
    assert (repair.sections.filter("conv_id = -1").count() > 80) == (
        section_bytes == 30_000
    )


def test_repaired_turns_include_provenance(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello."),
        *[(1, 3, "user", "Bye!")] * 2,
    ]
    repair = repair_conversations(
        spark.createDataFrame(rows, CONVERSATION_SCHEMA).coalesce(1)
    )
    assert to_sorted_tuples(repair.report()) == [(1, 1, 0, 1, 0, 2, 10, "KIKKDI")]
    assert [turn[2:] for turn in to_sorted_tuples(repair.turns())] == [
        ("system", "Be brief.", "K", 0),
        ("user", "", "I", None),
        ("assistant", "Hello.", "K", 2),
        ("user", "Bye!", "K", 3),
        ("assistant", "", "I", None),
    ]


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
