"""Partitioning schemes for stored tables, so that a batch reads and rewrites only the partitions containing its keys.

A scheme maps partition column names to integer SQL expressions over the table's key. Combine two with ``|``.
The ``{tasks}`` placeholder resolves to ``spark.sql.shuffle.partitions`` whenever the table is written in full, so a
session tuned for the data volume also sets a suitable partition count, and a full refresh updates that count.
"""

Partitioning = dict[str, str]

# IDs are assigned sequentially, so a batch's new rows fall into only a few ranges of this size.
IDS_PER_STRIPE = 8192

_NUM_PARTITIONS_EXPR = "4 * {tasks}"
_DAYS_PER_CYCLE = 366


def by_month(column: str) -> Partitioning:
    """Partition by the month of a date or timestamp column, as the integer yyyyMM."""
    return {"month_key": f"year(`{column}`) * 100 + month(`{column}`)"}


def by_id(column: str) -> Partitioning:
    """Assign ranges of consecutive IDs to partitions round-robin, bounding the partition count even for sparse IDs."""
    return {
        "id_stripe": f"pmod(`{column}` div {IDS_PER_STRIPE}, {_NUM_PARTITIONS_EXPR})"
    }


def by_hash(column: str) -> Partitioning:
    """Partition by hash, for keys with no useful ordering."""
    return {"hash_bucket": f"pmod(xxhash64(`{column}`), {{tasks}})"}


def by_day(column: str, hash_col: str) -> Partitioning:
    """Assign days to partitions round-robin, splitting each by ``hash_col`` if partitions outnumber a year's days."""
    splits_per_day = f"({_NUM_PARTITIONS_EXPR} div {_DAYS_PER_CYCLE} + 1)"
    split_index = f"unix_date(`{column}`) * {splits_per_day} + pmod(xxhash64(`{hash_col}`), {splits_per_day})"
    return {"day_stripe": f"pmod({split_index}, {_NUM_PARTITIONS_EXPR})"}
