"""Validate declared key constraints, which file-based tables don't enforce.

Each table is scanned once with no joins, regardless of the number of constraints: all keys and the parent keys they
reference are counted in one aggregation. Partial aggregation collapses hot keys before the shuffle.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.functions.columns import present, record
from tallyhouse.functions.numbers import zero_if_null, sum_if
from tallyhouse.operators.reshape import union_all, with_placeholder_rows

Tables = Mapping[str, DataFrame]


class ConstraintViolation(RuntimeError):
    """Raised when the data violates a declared constraint."""


@dataclass(frozen=True)
class Constraint(ABC):
    """A named constraint on one or more columns of a table."""

    name: str
    table: str
    columns: Sequence[str]

    @abstractmethod
    def is_violated(self, key_columns: Sequence[str]) -> Column:
        """Return whether a distinct key is a violation, based on its columns, ``row_count`` and ``in_parent``."""


class Unique(Constraint):
    """Requires unique keys, treating nulls as equal."""

    def is_violated(self, key_columns: Sequence[str]) -> Column:
        return F.col("row_count") > 1


class NotNull(Constraint):
    """Requires all the columns to be non-null."""

    def is_violated(self, key_columns: Sequence[str]) -> Column:
        return ~present(*key_columns)


class PrimaryKey(Constraint):
    """Requires unique, non-null keys."""

    def is_violated(self, key_columns: Sequence[str]) -> Column:
        return (F.col("row_count") > 1) | ~present(*key_columns)


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """Requires every key to be non-null and exist in the parent table."""

    parent: str
    parent_columns: Sequence[str]

    def is_violated(self, key_columns: Sequence[str]) -> Column:
        return ~(F.col("in_parent") & present(*key_columns))


class _KeySlots:
    """A shared schema for all constraint keys, with one column per distinct (key position, data type) pair."""

    def __init__(self, tables: Tables, constraints: Sequence[Constraint]) -> None:
        schemas = {
            name: tables[name].schema
            for name in {constraint.table for constraint in constraints}
        }
        self._names: dict[tuple[int, DataType], str] = {}
        self.of = {
            constraint.name: [
                self._names.setdefault(
                    (index, schemas[constraint.table][name].dataType),
                    f"key{len(self._names)}",
                )
                for index, name in enumerate(constraint.columns)
            ]
            for constraint in constraints
        }
        self._types = {name: data_type for (_, data_type), name in self._names.items()}
        self.blank = {
            name: F.lit(None).cast(data_type) for name, data_type in self._types.items()
        }

    def entry(
        self, constraint: Constraint, columns: Sequence[str], in_parent: bool
    ) -> Column:
        """Build a struct in the shared schema for one occurrence of a constraint's key."""
        slots = zip(self.of[constraint.name], columns, strict=True)
        values = {slot: F.col(name).try_cast(self._types[slot]) for slot, name in slots}
        return record(
            constraint_name=F.lit(constraint.name),
            in_parent=F.lit(in_parent),
            **self.blank | values,
        )


def check_constraints(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return each ``violating_key`` as JSON with its ``row_count``, per ``constraint_name``.

    Valid rows are counted under a null key, so a full audit can be derived from the result alone.
    """
    slots = _KeySlots(tables, constraints)
    entries_by_table = defaultdict(list)
    for constraint in constraints:
        entries_by_table[constraint.table].append(
            slots.entry(constraint, constraint.columns, in_parent=False)
        )
        if isinstance(constraint, ForeignKey):
            entries_by_table[constraint.parent].append(
                slots.entry(constraint, constraint.parent_columns, in_parent=True)
            )
    key_counts = (
        union_all(
            tables[name].select(F.inline(F.array(*entries)))
            for name, entries in entries_by_table.items()
        )
        .groupBy("constraint_name", *slots.blank)
        .agg(
            F.count_if(~F.col("in_parent")).alias("row_count"),
            F.bool_or("in_parent").alias("in_parent"),
        )
        .filter(F.col("row_count") > 0)
    )

    def serialize_violating_key(constraint: Constraint) -> Column:
        key_columns = slots.of[constraint.name]
        key_json = F.to_json(
            record(**dict(zip(constraint.columns, key_columns, strict=True))),
            {"ignoreNullFields": "false"},
        )
        return F.when(
            (F.col("constraint_name") == constraint.name)
            & constraint.is_violated(key_columns),
            key_json,
        )

    violating_key = F.coalesce(*map(serialize_violating_key, constraints)).alias(
        "violating_key"
    )
    return key_counts.groupBy("constraint_name", violating_key).agg(
        F.sum("row_count").alias("row_count")
    )


def audit_summary(results: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Summarize ``check_constraints`` results as one row per constraint, including constraints on empty tables."""
    return (
        with_placeholder_rows(
            results, constraint_name=[constraint.name for constraint in constraints]
        )
        .groupBy("constraint_name")
        .agg(
            zero_if_null(F.sum("row_count")).alias("checked_rows"),
            sum_if(present("violating_key"), "row_count").alias("violating_rows"),
            F.count("violating_key").alias("violating_keys"),
        )
        .withColumn("trusted", F.col("violating_keys") == 0)
    )


def violating_rows(results: DataFrame) -> dict[str, int]:
    """Return the violating row count for each failed constraint in the ``check_constraints`` results."""
    return dict(
        results.filter(present("violating_key"))
        .groupBy("constraint_name")
        .sum("row_count")
        .collect()
    )


def raise_on_violations(violations: Mapping[str, int]) -> None:
    """Raise ``ConstraintViolation`` listing all violated constraints, if there are any."""
    if violations:
        raise ConstraintViolation(
            "; ".join(
                f"{count} rows break {name}"
                for name, count in sorted(violations.items())
            )
        )


def enforce_constraints(tables: Tables, constraints: Sequence[Constraint]) -> None:
    """Raise ``ConstraintViolation`` unless the data satisfies all the constraints."""
    raise_on_violations(violating_rows(check_constraints(tables, constraints)))
