"""Track incremental loads so that a rerun or restart never repeats a committed load or rewinds the watermark."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.partitioning import by_id
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable


class Load(NamedTuple):
    """Load metadata, to be committed with the loaded rows under the ``load`` key of the table's notes.

    ``through`` is the watermark: all rows ingested before it are in the table. A load without a cutoff also stores a
    ``checksum`` of its sources, which the next load uses to detect changes.
    """

    number: int = 0
    through: str = ""
    checksum: str | None = None

    @property
    def resume_at(self) -> datetime | None:
        """The earliest ingestion time that the next load needs to read."""
        return datetime.fromisoformat(self.through) if self.through else None


def get_last_load(table: StoredTable) -> Load:
    """Return the table's last committed load, or load number 0 if there is none."""
    return Load(*table.notes.get("load", ()))


def plan_next_load(
    table: StoredTable, cutoff: datetime | None, *landing_tables: DataFrame
) -> Load | None:
    """Plan a load of rows ingested before ``cutoff`` (all rows if None). Return None if the table is up to date."""
    last_load = get_last_load(table)
    if cutoff:
        return (
            Load(last_load.number + 1, cutoff.isoformat())
            if cutoff.isoformat() > last_load.through
            else None
        )
    ingestion_df = union_all(df.select("_ingested_at", "_seq") for df in landing_tables)
    max_ingested_at, checksum = ingestion_df.agg(
        F.max("_ingested_at"),
        F.concat_ws("/", F.count("*"), F.sum(F.hash("_ingested_at", "_seq"))),
    ).first()
    watermark = max(
        last_load.through, max_ingested_at.isoformat() if max_ingested_at else ""
    )
    return (
        Load(last_load.number + 1, watermark, checksum)
        if checksum != last_load.checksum
        else None
    )


def filter_unseen_changes(
    changes_df: DataFrame, order_by: Sequence[str], path: str, batch_id: int
) -> DataFrame | None:
    """Return changes at positions no earlier batch has processed, including late arrivals, or None if there are none.

    ``order_by`` lists the integer columns that order the change feed; they are added as the array column ``position``.
    Processed positions are appended to the state table at ``path``. Replaying a ``batch_id`` returns its rows again.
    """
    state_table = StoredTable(
        changes_df.sparkSession, path, order_by, by_id(order_by[0]), batch=batch_id
    )
    position = F.array(*[F.col(name).cast("bigint") for name in order_by])
    unseen_df = lookup_join(
        changes_df,
        state_table.read_near(changes_df.select(*order_by)),
        order_by,
        "anti",
        null_safe=True,
    )
    unseen_df = materialize(unseen_df.withColumn("position", position))
    if unseen_df.isEmpty():
        return None
    state_table.append(unseen_df.select(*order_by).distinct())
    return unseen_df
