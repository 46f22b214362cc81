"""Generate a dirty copy of the sample tables, with many nulls, one heavily skewed key and many duplicate rows.

The data quality issues are synthetic and do not violate any of the tables' constraints.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import SCHEMAS

NON_NULLABLE_COLUMNS = {
    "security_ref": {"ticker"},
    "query_history": {"query_id", "start_time", "end_time"},
    "metering_history": {"service_type", "start_time", "end_time", "credits_used"},
    "account_log": {"record_type", "logged_at"},
    "table_catalog": {"qualified_name"},
    "question_bank": {
        "question_id",
        "topic",
        "age_group",
        "difficulty",
        "question_type",
        "question_text",
    },
    "raw_payloads": {"payload_id", "payload_kind"},
    "bond_ref": {"bond_id"},
    "share_access_log": {"access_id", "accessed_at"},
    "documents": {"doc_id"},
    "labels": {"doc_id"},
    "pages": {"page_id"},
    "embeddings": {"vec_id"},
    "benchmark": {"item_id"},
    "conversations": {"conv_id"},
}
SKEWED_COLUMNS = {
    "raw_trades": ("account_id", "ticker"),
    "raw_bond_trades": ("account_id", "bond_id"),
    "share_access_log": ("consumer",),
    "raw_prices": ("ticker",),
    "raw_users": ("user_id",),
    "raw_accounts": ("user_id",),
    "raw_orders": ("customer_id",),
    "query_history": ("query_hash", "query_text", "user_name"),
    "question_bank": ("question_text",),
    "documents": ("text",),
    "embeddings": ("embedding",),
    "conversations": ("conv_id",),
}
TABLES_ALLOWING_DUPLICATES = (
    "raw_trades",
    "raw_prices",
    "raw_users",
    "raw_accounts",
    "raw_orders",
    "metering_history",
    "account_log",
)


def _inject_nulls(values: pa.Array, rng: np.random.Generator) -> pa.Array:
    null_mask = (rng.random(len(values)) < 0.06) | values.is_null().to_numpy(
        zero_copy_only=False
    )
    if pa.types.is_struct(values.type):
        fields = [_inject_nulls(field, rng) for field in values.flatten()]
        values = pa.StructArray.from_arrays(fields, fields=list(values.type))
    elif pa.types.is_list(values.type) and not pa.types.is_floating(
        values.type.value_type
    ):
        values = pa.ListArray.from_arrays(
            values.offsets, _inject_nulls(values.values, rng), values.type
        )
    return values.take(pa.array(np.arange(len(values)), mask=null_mask))


def write_dirty_copy(source: Path, target: Path, seed: int = 7) -> None:
    """Copy every raw table from ``source`` to ``target``, injecting nulls, key skew and duplicates."""
    rng = np.random.default_rng(seed)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        row_indices = np.arange(table.num_rows)
        skewed_indices = np.where(rng.random(table.num_rows) < 1 / 3, 1, row_indices)
        columns = {}
        for column in table.column_names:
            values = table[column].take(
                skewed_indices
                if column in SKEWED_COLUMNS.get(name, ())
                else row_indices
            )
            is_non_nullable = column in NON_NULLABLE_COLUMNS.get(
                name, {"_ingested_at", "_seq"}
            )
            columns[column] = (
                values
                if is_non_nullable
                else _inject_nulls(values.combine_chunks(), rng)
            )
        duplicate_indices = (
            np.repeat(rng.choice(row_indices, 3), table.num_rows // 10)
            if name in TABLES_ALLOWING_DUPLICATES
            else row_indices[:0]
        )
        shuffled_indices = rng.permutation(
            np.concatenate([row_indices, duplicate_indices])
        )
        for seq_column in {"_seq", "access_id"} & set(columns):
            # Rows with the same sequence number must remain exact duplicates, so map them all to the first occurrence.
            _, first_indices, group_ids = np.unique(
                table[seq_column].to_numpy(), return_index=True, return_inverse=True
            )
            shuffled_indices = first_indices[group_ids][shuffled_indices]
        pq.write_table(
            pa.table(columns).take(shuffled_indices), target / f"{name}.parquet"
        )


def write_empty_copy(source: Path, target: Path) -> None:
    """Write an empty copy of every raw table, preserving its schema."""
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
