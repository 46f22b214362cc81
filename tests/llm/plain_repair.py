"""Single-machine reference for conversation repair. Tries every edit from every state of the ``(s?(ua)+)?`` DFA."""

import hashlib
from itertools import pairwise

ASCII_WHITESPACE = " \t\n\v\f\r"

# State transitions: maps the previous role's initial to the role initials allowed next.
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def reference_repair(rows):
    """Return the report and the repaired (role, text) turns for one conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    best_by_state, seen, defects = {"": (0, "", ())}, set(), []
    for _, role, text in rows:
        last_char = text.strip(ASCII_WHITESPACE)[-1:]
        defect = (
            "b"
            if not last_char
            else "d" if (role, text) in seen else "t" if last_char not in ".!?" else "-"
        )
        seen.add((role, text))
        defects.append(defect)
        truncation_cost = 3 * (defect == "t")
        retain_edits = [
            (truncation_cost, "K", role),
            (truncation_cost + 3, "R", "user"),
            (truncation_cost + 3, "R", "assistant"),
        ]
        best_by_state = _step(
            _apply_insertions(best_by_state),
            [(4, "D", None), *(retain_edits if defect in "t-" else [])],
            text,
        )
    cost, audit, turns = min(
        candidate
        for state, candidate in _apply_insertions(best_by_state).items()
        if state in ("", "a")
    )
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    return (
        missing_turns,
        *map(defects.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
    ), list(turns)


def digest(turns):
    return hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()


def _apply_insertions(best_by_state):
    for _ in range(3):
        best_by_state = _step(
            best_by_state, [(0, "", None), (3, "I", "user"), (3, "I", "assistant")], ""
        )
    return best_by_state


def _step(best_by_state, edits, text):
    candidates = [
        (
            cost + edit_cost,
            audit + opcode,
            (*turns, (role, text)) if role else turns,
            role[0] if role else state,
        )
        for state, (cost, audit, turns) in best_by_state.items()
        for edit_cost, opcode, role in edits
        if role is None or (role and role[0] in ALLOWED_NEXT_ROLES[state])
    ]
    return {
        candidate[3]: candidate[:3] for candidate in sorted(candidates, reverse=True)
    }
