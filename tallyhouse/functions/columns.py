"""Helpers for building column expressions."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Column inputs through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def present(*values: ColumnOrName) -> Column:
    """Check whether all values are non-null."""
    return all_of(map(F.isnotnull, values))


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def optional_isin(value: ColumnOrName, allowed: Iterable[Any]) -> Column:
    """Build an ``isin`` filter that matches every row if ``allowed`` is empty."""
    allowed = list(allowed)
    return column(value).isin(allowed) if allowed else F.lit(True)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(default).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions in order, or an empty string if none is true."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )


def translate(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a value in a small literal map, falling back to ``default``."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(lookup_map, value), F.lit(default))


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.named_struct(
        *chain.from_iterable((F.lit(name), value) for name, value in fields.items())
    )


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array from a single JSON literal, avoiding one call per element."""
    return F.from_json(F.lit(json.dumps(list(map(int, values)))), "array<bigint>")
