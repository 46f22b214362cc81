"""Row-level table diff that avoids shuffling matching rows.

Each row is reduced to a position, derived only from its key, and a 128-bit hash. Position ranges form the nodes of a
hash tree: when XORed across both tables, the hashes of equal rows cancel out. The search descends into ranges with a
checksum or row count mismatch, and compares only the rows in the last level's ranges. A single integer key is used as
the position, so differences in adjacent ids, such as the newest, cluster in a few ranges; any other key is hashed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    IntegralType,
    MapType,
    StructType,
    VariantType,
)

from tallyhouse.functions.columns import first_matching_label, present
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import materialize

DIFF_TYPES = ("missing_in_source", "missing_in_target", "changed")

# Each range splits into 2**FAN_OUT_BITS child ranges.
FAN_OUT_BITS = 8
# Stop descending once the mismatched ranges average at most this many rows.
LEAF_ROWS = 16
# A level with more mismatched ranges than this is too large to broadcast, so its parent level is used instead.
MAX_RANGES = 1_000_000

_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def diff_rows(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    trust_source_key: bool = False,
) -> DataFrame:
    """Return each differing ``key`` with its ``diff_type``, ``changed_columns``, and ``source`` and ``target`` rows.

    Equivalent to a full outer join. Comparisons are exact and null-safe, including on the key. Map entry order is
    ignored and variants are compared as JSON; neither type can be part of the key. Both tables are read twice. They
    must have the same columns and types, in any order, and unique keys. Validating source key uniqueness shuffles the
    keys and is skipped with ``trust_source_key``; given a unique source, the diff itself detects target duplicates.
    """
    if mismatched_columns := sorted(set(source.dtypes) ^ set(target.dtypes)):
        raise ValueError(
            f"the tables don't agree on the columns {', '.join(map(' '.join, mismatched_columns))}"
        )
    if not key or not set(key) <= set(source.columns):
        raise ValueError(
            f"the key must be one or more of the columns {', '.join(source.columns)}"
        )
    sides = {
        "source": _to_keyed_rows(source, key),
        "target": _to_keyed_rows(target, key),
    }
    if not trust_source_key:
        _raise_on_duplicate_keys(
            sides["source"].groupBy("key").agg(F.count("*").alias("in_source")),
            "source",
        )

    candidates = suspect_rows(
        union_all(rows.withColumn("side", F.lit(side)) for side, rows in sides.items())
    )
    paired = candidates.groupBy("key").agg(
        *[
            F.any_value(F.when(F.col("side") == side, F.col("row")), True).alias(side)
            for side in sides
        ],
        F.count_if(F.col("side") == "target").alias("in_target"),
    )

    def get_name_if_changed(name: str) -> Column:
        source_value, target_value = (
            _to_comparable(F.col(side)[name], source.schema[name].dataType)
            for side in sides
        )
        return F.when(present(*sides) & ~source_value.eqNullSafe(target_value), name)

    compared = paired.withColumn(
        "changed_columns",
        F.array_compact(F.array(*map(get_name_if_changed, sorted(source.columns)))),
    )
    is_mismatch = ~present(*sides) | (F.size("changed_columns") > 0)
    diffs = materialize(compared.filter(is_mismatch | (F.col("in_target") > 1)))
    _raise_on_duplicate_keys(diffs, "target")
    diff_type = first_matching_label(
        {f"missing_in_{side}": F.isnull(side) for side in sides}, "changed"
    )
    return diffs.select("key", diff_type.alias("diff_type"), "changed_columns", *sides)


def diff_against_empty(source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``diff_rows`` result for a trusted key and an empty target, without a search or a shuffle."""
    diff_exprs = (
        "'missing_in_target' AS diff_type",
        "CAST(array() AS array<string>) AS changed_columns",
    )
    return _to_keyed_rows(source, key).selectExpr(
        "key", *diff_exprs, "row AS source", "IF(false, row, NULL) AS target"
    )


def suspect_rows(both: DataFrame) -> DataFrame:
    """Filter the union of both tables (``side``, ``position``, ``row``) to the smallest ranges known to differ."""
    hash_inputs = [
        part
        for field in both.schema["row"].dataType
        for part in _to_hashable(field.name, field.dataType)
    ]
    hash_halves = [
        F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low")
    ]
    row_hashes = materialize(
        both.select(
            "position", F.expr("IF(side = 'source', 1, -1) AS surplus"), *hash_halves
        )
    )
    min_position, max_position, scanned_count = row_hashes.agg(
        zero_if_null(F.min("position")), zero_if_null(F.max("position")), F.count("*")
    ).first()
    candidates = both
    shift = (max_position - min_position).bit_length()
    while shift:
        shift = max(shift - FAN_OUT_BITS, 0)
        node = F.shiftright("position", shift)
        is_mismatch = (
            (F.sum("surplus") != 0) | (F.bit_xor("high") != 0) | (F.bit_xor("low") != 0)
        )
        level = row_hashes.groupBy(node.alias("node")).agg(
            F.count("*").alias("rows"), is_mismatch.alias("differs")
        )
        level = materialize(level.filter("differs"))
        range_count, row_count = level.agg(
            F.count("*"), zero_if_null(F.sum("rows"))
        ).first()
        if range_count > MAX_RANGES:
            break
        semi_join_args = (
            F.broadcast(level.select("node")),
            node == F.col("node"),
            "semi",
        )
        candidates = both.join(*semi_join_args)
        if row_count <= LEAF_ROWS * range_count:
            break
        row_hashes = row_hashes.join(*semi_join_args)
        if row_count < scanned_count // 4:
            row_hashes = materialize(row_hashes)
            scanned_count = row_count
    return candidates


def _to_keyed_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    packed = rows.select(F.struct("*").alias("row"))
    fields = {name: F.col("row")[name].alias(name) for name in sorted(rows.columns)}
    key_fields = [fields[name] for name in key]
    is_integer_key = len(key) == 1 and isinstance(
        rows.schema[key[0]].dataType, IntegralType
    )
    position = (
        zero_if_null(key_fields[0]).cast("bigint")
        if is_integer_key
        else F.xxhash64(*key_fields)
    )
    return packed.select(
        position, F.struct(*key_fields), F.struct(*fields.values())
    ).toDF("position", "key", "row")


def _to_comparable(value: Column, kind: DataType) -> Column:
    """Recursively convert maps to sorted entries and variants to JSON so that Spark can compare and hash them."""
    match kind:
        case VariantType():
            return F.to_json(value)
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            return F.sort_array(
                _to_comparable(F.map_entries(value), ArrayType(entry_type))
            )
        case ArrayType() if not _is_comparable(kind):
            return F.transform(
                value, lambda element: _to_comparable(element, kind.elementType)
            )
        case StructType() if not _is_comparable(kind):
            fields = [
                _to_comparable(value[field.name], field.dataType).alias(field.name)
                for field in kind
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
    return value


def _is_comparable(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_comparable(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_comparable(kind.elementType)
    return not isinstance(kind, MapType | VariantType)


def _to_hashable(name: str, kind: DataType) -> tuple[Column, Column]:
    """Return hash inputs that preserve null positions, since Spark's hash skips nulls at any nesting level."""
    value = _to_comparable(F.col("row")[name], kind)
    return value.isNull(), (
        value if isinstance(kind, AtomicType) else F.to_json(value, _EXACT_TIMES)
    )


def _raise_on_duplicate_keys(key_counts: DataFrame, side: str) -> None:
    duplicate_count, example = (
        key_counts.filter(F.col(f"in_{side}") > 1)
        .agg(F.count("*"), F.min("key"))
        .first()
    )
    if duplicate_count:
        raise ValueError(
            f"the {side} repeats {duplicate_count} of its keys, such as {example.asDict()}"
        )
