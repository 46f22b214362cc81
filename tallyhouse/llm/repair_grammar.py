"""Find the minimum-cost edits that make a conversation well formed, using weighted CYK parsing.

A conversation is well formed if its role initials match ``(s?(ua)+)?``. The grammar is in Chomsky normal form. Each
nonterminal represents a span repaired into a valid sequence of turns and is named by that sequence's first and last
initials. ``EMPTY_SPAN`` represents a fully deleted span. Terminal rules edit a single turn, and binary rules
concatenate two sequences whose adjacent roles form a valid pair. A chart cell holds the minimum ``(cost, audit)`` for
each nonterminal, where the audit is the edit script with one initial per edit. For a given span, no audit is a prefix
of another with the same cost, so combining the minimum of each subspan gives the overall minimum.

The chart covers every span and split of up to ``CHART_WIDTH`` turns. Longer spans need only one split, because the
rules are associative and every split gives the same cell. They are merged pairwise, which takes linear time overall.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

ROLES = "sua"
VALID_ROLE_PAIRS = ("su", "ua", "au")
CHART_WIDTH = 8

# A terminal is a role initial (``o`` for any other role), uppercase if truncated, or ``x`` if the turn must be deleted.
OTHER_ROLE, UNUSABLE = "o", "x"

EMPTY_SPAN = ""
_SPAN_SYMBOLS = ("ss", "su", "sa", "uu", "ua", "au", "aa")
_START_SYMBOLS = (EMPTY_SPAN, "ua", "sa")
_BINARY_RULES = (
    *[
        (left[0] + right[1], left, right)
        for left in _SPAN_SYMBOLS
        for right in _SPAN_SYMBOLS
        if left[1] + right[0] in VALID_ROLE_PAIRS
    ],
    *[(symbol, EMPTY_SPAN, symbol) for symbol in _SPAN_SYMBOLS],
    *[(symbol, symbol, EMPTY_SPAN) for symbol in (*_SPAN_SYMBOLS, EMPTY_SPAN)],
)

ChartCell = dict[str, tuple[int, str]]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, but a ``truncated`` turn incurs a penalty unless it is deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no edit less than nothing"
            )


def combine(splits: Iterable[tuple[ChartCell, ChartCell]]) -> ChartCell:
    """Compute a span's chart cell from the left and right cells of each split."""
    cell: ChartCell = {}
    for left, right in splits:
        for parent, left_symbol, right_symbol in _BINARY_RULES:
            if left_symbol in left and right_symbol in right:
                entry = (
                    left[left_symbol][0] + right[right_symbol][0],
                    left[left_symbol][1] + right[right_symbol][1],
                )
                if parent not in cell or entry < cell[parent]:
                    cell[parent] = entry
    return cell


def join_spans(cells: Sequence[ChartCell]) -> ChartCell:
    """Merge the chart cells of adjacent spans into a single cell."""
    while len(cells) > 1:
        cells = [
            combine([pair]) if len(pair) == 2 else pair[0] for pair in batched(cells, 2)
        ]
    return cells[0] if cells else {EMPTY_SPAN: (0, "")}


def min_cost_repair(cell: ChartCell) -> tuple[int, str]:
    """Return the cost and audit of the cheapest repair, given the cell for a whole conversation."""
    return min(tuple(cell[symbol]) for symbol in _START_SYMBOLS if symbol in cell)


class ChartParser:
    """Parses strings of terminals, caching the cells of identical spans within and across conversations."""

    _MOST_CELLS = 50_000

    def __init__(self, costs: EditCosts) -> None:
        terminals = [*ROLES, OTHER_ROLE, *ROLES.upper(), OTHER_ROLE.upper(), UNUSABLE]
        self._leaves = {
            terminal: _with_insertions(_terminal_cell(terminal, costs), costs)
            for terminal in terminals
        }
        self._cells = dict(self._leaves)

    def parse(self, terminals: str) -> ChartCell:
        """Return the chart cell for the whole string."""
        return join_spans(
            [self._fill("".join(span)) for span in batched(terminals, CHART_WIDTH)]
        )

    def _fill(self, terminals: str) -> ChartCell:
        if len(self._cells) > self._MOST_CELLS:
            self._cells = dict(self._leaves)
        cells = self._cells
        for length in range(2, len(terminals) + 1) if terminals not in cells else ():
            for span in (
                terminals[start : start + length]
                for start in range(len(terminals) - length + 1)
            ):
                if span not in cells:
                    cells[span] = combine(
                        (cells[span[:split]], cells[span[split:]])
                        for split in range(1, length)
                    )
        return cells[terminals]


def _terminal_cell(terminal: str, costs: EditCosts) -> ChartCell:
    """Build the cell for one turn from the terminal rules: delete it, change its role, or keep it."""
    role = terminal.lower()
    truncation_penalty = costs.truncated * terminal.isupper()
    cell = {EMPTY_SPAN: (costs.delete, "D")}
    if terminal != UNUSABLE:
        cell |= dict.fromkeys(("uu", "aa"), (costs.rerole + truncation_penalty, "R"))
    if role in ROLES:
        cell[role + role] = (truncation_penalty, "K")
    return cell


def _with_insertions(cell: ChartCell, costs: EditCosts) -> ChartCell:
    """Return the closure of a cell under inserting turns at either end. Combining closed cells preserves closure."""
    insertion_cell = {
        EMPTY_SPAN: (0, ""),
        "uu": (costs.insert, "I"),
        "aa": (costs.insert, "I"),
    }
    while (
        expanded := combine([(insertion_cell, cell), (cell, insertion_cell)])
    ) != cell:
        cell = expanded
    return cell
