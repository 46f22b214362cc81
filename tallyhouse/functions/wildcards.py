"""Wildcard matching without backtracking. The module is pickled by value, so the executors don't need it installed.

Spark's LIKE would compile a regex for every row, and patterns with many ``%`` wildcards can take exponential time.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def covers(pattern: str, text: str) -> bool:
    """Check for a full match. ``%`` matches zero or more code points, ``_`` matches one, and the rest is literal."""
    prefix, *rest = pattern.split("%")
    if not rest:
        return len(prefix) == len(text) and _segment_matches_at(prefix, text, 0)
    *middle, suffix = rest
    start, end = len(prefix), len(text) - len(suffix)
    if not (
        start <= end
        and _segment_matches_at(prefix, text, 0)
        and _segment_matches_at(suffix, text, end)
    ):
        return False
    # The leftmost match leaves the most text for the remaining segments, so no backtracking is needed.
    for segment in middle:
        start = _find_segment(segment, text, start) + len(segment)
        if start > end:
            return False
    return True


def _segment_matches_at(segment: str, text: str, position: int) -> bool:
    for literal in segment.split("_"):
        if not text.startswith(literal, position):
            return False
        position += len(literal) + 1
    return True


def _find_segment(segment: str, text: str, start: int) -> int:
    """Return the first index at or after ``start`` where a ``%``-free segment matches, else ``len(text) + 1``."""
    literal = max(segment.split("_"), key=len)
    offset = segment.index(literal)
    while (literal_index := text.find(literal, start + offset)) >= 0:
        if _segment_matches_at(segment, text, literal_index - offset):
            return literal_index - offset
        start = literal_index - offset + 1
    return len(text) + 1
