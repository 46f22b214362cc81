"""Table refresh log. Each entry is a small JSON file, so logging needs no Spark job or lock."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

_SCHEMA = """
    table_name string, refresh_state string, refresh_action string, reason string, state_message string,
    started_at timestamp_ntz, ended_at timestamp_ntz"""


def _utc_now() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()


class RefreshLog:
    """Refresh log for the tables in one output folder."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = f"{output_dir}/refresh_log"

    @contextmanager
    def refreshing(
        self, table: str, action: str, reason: str | None = None
    ) -> Iterator[None]:
        """Log the enclosed block as a SUCCEEDED or FAILED refresh. ``action`` is INCREMENTAL, FULL or NO_DATA."""
        entry = {
            "table_name": table,
            "refresh_action": action,
            "reason": reason,
            "started_at": _utc_now(),
        }
        try:
            yield
        except Exception as error:
            self._add(entry | {"refresh_state": "FAILED", "state_message": str(error)})
            raise
        self._add(entry | {"refresh_state": "SUCCEEDED"})

    def read(self) -> DataFrame:
        """Return all logged refreshes, with timestamps in UTC."""
        return self._spark.read.json(self._folder, _SCHEMA)

    def _add(self, entry: dict[str, str | None]) -> None:
        text = json.dumps(entry | {"ended_at": _utc_now()})
        files.create_text_atomic(
            self._spark, f"{self._folder}/{uuid.uuid4().hex}.json", text
        )
