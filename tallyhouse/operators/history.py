"""Slowly changing dimensions (SCD), loaded from a landing table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of, present, record
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    next_value,
    with_window_measures,
    position,
    previous,
)
from tallyhouse.operators.picking import get_max_row_per_key
from tallyhouse.sources.partitioning import by_hash
from tallyhouse.sources.stored import StoredTable


@dataclass(frozen=True)
class SlowlyChangingDimension:
    """A dimension with an SCD type for each attribute.

    Attributes:
        tracked: a change expires the current version and opens a new one (type 2).
        overwritten: all versions show the latest value (type 1).
        remembered: tracked attributes whose value in the previous version is kept as ``previous_<name>`` (type 3).
    """

    key: str
    tracked: Sequence[str]
    overwritten: Sequence[str] = ()
    remembered: Sequence[str] = ()

    def load(self, path: str, rows: DataFrame) -> DataFrame:
        """Incrementally load the landing rows past the high-water mark, and return the full dimension.

        Only the affected members are recomputed. A version's surrogate ``version_key`` is the feed sequence number
        of the row that opened it, which is unique and stable.
        """
        table = StoredTable(rows.sparkSession, path, [self.key], by_hash(self.key))
        ingest_order = F.struct("valid_from", "version_key")
        new_rows = rows.filter(present(self.key)).withColumnsRenamed(
            {"_ingested_at": "valid_from", "_seq": "version_key"}
        )
        if watermark := table.notes.get("loaded_through"):
            time = timestamp_ntz_literal(datetime.fromisoformat(watermark[0]))
            seq = F.lit(watermark[1]).cast("bigint")
            new_rows = new_rows.filter(
                (F.col("valid_from") >= time)
                & (ingest_order > record(valid_from=time, version_key=seq))
            )
        latest = new_rows.agg(F.max(ingest_order)).first()[0]
        watermark = (
            [latest.valid_from.isoformat(), latest.version_key] if latest else watermark
        )

        members = get_max_row_per_key(new_rows, [self.key], ingest_order).select(
            self.key, *self.overwritten
        )
        incoming = new_rows.select(
            "version_key", self.key, *self.tracked, "valid_from"
        ).distinct()
        existing = lookup_join(
            table.read_near(incoming).select(*incoming.columns),
            members,
            [self.key],
            "semi",
        )
        versions = lookup_join(
            self._versions(existing.union(incoming)),
            members,
            [self.key],
            profile=new_rows,
        )
        table.replace(members, versions, loaded_through=watermark)
        return table.read()

    def _versions(self, rows: DataFrame) -> DataFrame:
        order = ["valid_from", "version_key"]
        state = F.struct(*order, *self.tracked)
        previous_state = F.col("before")
        has_changed = any_of(
            ~previous_state[name].eqNullSafe(F.col(name)) for name in self.tracked
        )
        changes = with_window_measures(
            rows, [self.key], order, before=previous(state)
        ).filter(previous_state.isNull() | has_changed)
        versions = with_window_measures(
            changes,
            [self.key],
            order,
            version_no=position(),
            valid_to=next_value("valid_from"),
        )
        return versions.withColumns(
            {
                "version_no": F.col("version_no").cast("int"),
                "is_current": F.col("valid_to").isNull(),
                **{
                    f"previous_{name}": previous_state[name] for name in self.remembered
                },
            }
        ).drop("before")
