"""Incremental refresh for tables with frozen history. Only monthly partitions with live rows are rewritten."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import holds
from tallyhouse.functions.dates import in_time_range
from tallyhouse.sources.partitioning import by_month
from tallyhouse.sources.stored import StoredTable


@dataclass(frozen=True)
class FreezeRule:
    """Freezes rows whose time ``column`` is more than ``older_than`` in the past. Null timestamps never freeze.

    Using a column and an age instead of an arbitrary expression keeps it deterministic and independent of other tables.
    """

    column: str
    older_than: timedelta

    def is_frozen(self, now: datetime) -> Column:
        """Return whether a row is frozen, and so excluded from refreshes, as of ``now``."""
        return holds(in_time_range(self.column, None, now - self.older_than))

    def is_live(self, now: datetime) -> Column:
        """Return the negation of ``is_frozen`` in a form that supports predicate pushdown."""
        return F.col(self.column).isNull() | in_time_range(
            self.column, now - self.older_than, None
        )


def refresh_live_rows(
    path: str, definition: DataFrame, rule: FreezeRule, now: datetime
) -> DataFrame:
    """Recompute a table's live rows from its definition, and return all rows with ``is_frozen``.

    The first refresh is a full load. The rule's age may change between refreshes: rows that are no longer frozen are
    recomputed.
    """
    table = _open(path, definition, rule)
    if table.exists:
        table.replace(
            table.read().filter(rule.is_live(now)), definition.filter(rule.is_live(now))
        )
    else:
        table.overwrite(definition)
    return table.read().withColumn("is_frozen", rule.is_frozen(now))


def backfill(
    path: str,
    definition: DataFrame,
    rule: FreezeRule,
    now: datetime,
    history: DataFrame,
) -> DataFrame:
    """Create the table without computing its frozen rows, and return all rows with ``is_frozen``.

    Frozen rows are copied from ``history`` unchanged, with missing columns filled with nulls.
    """
    table = _open(path, definition, rule)
    live_rows = definition.filter(rule.is_live(now))
    frozen_rows = history.filter(rule.is_frozen(now))
    rows = table.overwrite(
        live_rows.unionByName(frozen_rows, allowMissingColumns=True).select(
            *definition.columns
        )
    )
    return rows.withColumn("is_frozen", rule.is_frozen(now))


def _open(path: str, definition: DataFrame, rule: FreezeRule) -> StoredTable:
    if rule.column not in definition.columns:
        raise ValueError(
            f"rows can be frozen only by a column of the table, and {rule.column!r} isn't one"
        )
    return StoredTable(
        definition.sparkSession, path, [rule.column], by_month(rule.column)
    )
