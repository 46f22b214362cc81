"""Time travel, cloning and retention for stored tables."""

from datetime import datetime, timedelta

from tallyhouse.sources.stored import StoredTable, Version

DEFAULT_RETENTION = timedelta(days=7)


def version_as_of(
    table: StoredTable, timestamp: datetime, retention: timedelta = DEFAULT_RETENTION
) -> Version:
    """Return the latest version published at or before ``timestamp``.

    A timestamp more than ``retention`` before the current version is rejected even if its files still exist, so
    callers don't depend on data that is eligible for cleanup.
    """
    if table.exists and timestamp < table.version.published_at - retention:
        raise ValueError(f"{timestamp} is beyond the retention period of {retention}")
    for version in table.history():
        if version.published_at <= timestamp:
            return version
    raise ValueError(f"{table.path} didn't exist at {timestamp}")


def clone(table: StoredTable, target_path: str) -> StoredTable:
    """Deep clone the current version to a new table. The tables share no files and are fully independent."""
    source_version = table.version
    layout = {
        "partition_by": source_version.partition_by,
        "file_format": source_version.file_format,
    }
    target = StoredTable(table.spark, target_path, table.key, draft=True, **layout)
    target.overwrite(table.read(), **table.notes)
    target.publish(source_version.published_at)
    return target


def find_expired_folders(
    table: StoredTable, retention: timedelta = DEFAULT_RETENTION
) -> list[str]:
    """Return the data directories that are referenced only by expired versions and can be cleaned up."""
    retained_dirs, expired_dirs = set(), set()
    within_retention = True
    for version in table.history():
        (retained_dirs if within_retention else expired_dirs).update(version.folders)
        within_retention = (
            within_retention
            and version.published_at > table.version.published_at - retention
        )
    return [f"{table.path}/{folder}" for folder in sorted(expired_dirs - retained_dirs)]
