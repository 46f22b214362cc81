"""Declarative row-level data quality rules, evaluated in one scan per table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of, record
from tallyhouse.operators.reshape import union_all, with_placeholder_rows


@dataclass(frozen=True)
class RowRule:
    """A rule violated by rows of ``table`` where ``fails`` is true (null passes). ``column`` is the value to report."""

    name: str
    table: str
    column: str
    fails: Column


def find_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[RowRule], row_id_col: str = "_seq"
) -> DataFrame:
    """Return ``rule_name``, ``row_seq`` and ``bad_value`` (as a string) for each rule and distinct failing row."""

    def validate_table(table: str) -> DataFrame:
        table_rules = [rule for rule in rules if rule.table == table]
        results = [
            record(
                fails=rule.fails,
                rule_name=F.lit(rule.name),
                bad_value=F.col(rule.column).cast("string"),
            )
            for rule in table_rules
        ]
        invalid_df = tables[table].filter(any_of(rule.fails for rule in table_rules))
        return invalid_df.select(
            F.col(row_id_col).alias("row_seq"), F.inline(F.array(*results))
        ).filter("fails")

    violations = union_all(
        map(validate_table, dict.fromkeys(rule.table for rule in rules))
    )
    return violations.select("rule_name", "row_seq", "bad_value").distinct()


def count_violations(violations: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Count ``failures`` per rule, including rules with no violations."""
    padded_df = with_placeholder_rows(
        violations, rule_name=[rule.name for rule in rules]
    )
    return padded_df.groupBy("rule_name").agg(F.count("row_seq").alias("failures"))
