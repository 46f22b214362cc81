"""Equi-joins that withstand hot keys, and an as-of join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyhouse.functions.columns import all_of, present
from tallyhouse.operators.sizing import (
    estimate_size_bytes,
    can_broadcast,
    is_plain_scan,
)
from tallyhouse.operators.skew import HotKeys, row_salt
from tallyhouse.sources.scratch import materialize

_LISTED_KEYS = 500
_REPEATED_BROADCAST_BYTES = 128 * 1024


def key_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """An inner, left, semi or anti join on same-named columns that keeps the column order of ``rows``.

    With ``null_safe``, a null key matches a null key.
    """
    renamed = {name: f"_other_{name}" for name in on}
    equals = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(f"`{name}` {equals} `{alias}`" for name, alias in renamed.items())
    )
    return rows.join(other.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    profile: DataFrame | None = None,
    worth_bytes: int = 0,
) -> DataFrame:
    """``key_join`` for ``rows`` in which one key may be very frequent.

    A ``lookup`` within the session's broadcast limit, or within ``worth_bytes``, is broadcast. Beyond it, the rows
    of each hot key are scattered over several partitions and only those keys' lookup rows are copied to each. Adaptive
    execution can't be left to do that: it doesn't split a join that has an aggregation directly on either side.

    Finding the hot keys takes a pass over the key columns of ``rows``. Where they are costly to compute, give
    as ``profile`` a cheaper frame with about the same key frequencies, such as the raw table behind them.
    """
    if not can_broadcast(lookup, worth_bytes) and not is_plain_scan(lookup):
        # An aggregate of a large table is guessed to be large. Its true size may spare shuffling the rows.
        lookup = materialize(lookup)
    if can_broadcast(lookup, worth_bytes):
        return key_join(rows, F.broadcast(lookup), on, how, null_safe=null_safe)
    return _shuffled_join(
        rows,
        lookup,
        on,
        how,
        HotKeys.of(rows if profile is None else profile, on),
        null_safe,
    )


def iterative_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """``lookup_join`` for a join that runs many times, as in the steps of a loop.

    A broadcast passes through the driver, and those of all the steps add up. So only a tiny ``lookup`` is broadcast,
    and adaptive execution is kept from broadcasting either side of any other.
    """
    if (
        can_broadcast(lookup)
        and estimate_size_bytes(lookup) <= _REPEATED_BROADCAST_BYTES
    ):
        return key_join(rows, F.broadcast(lookup), on, how)
    return _shuffled_join(rows, lookup.hint("merge"), on, how, HotKeys.of(rows, on))


def _shuffled_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    hot: HotKeys,
    null_safe: bool = False,
) -> DataFrame:
    if not hot.parts_by_hash:
        return key_join(rows, lookup, on, how, null_safe=null_safe)
    scattered, copies = _salt_and_replicate(rows, lookup, on, hot, "_salt")
    return key_join(scattered, copies, [*on, "_salt"], how, null_safe=null_safe).drop(
        "_salt"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """An inner join of stored rows in which a key may be very frequent on either side, or on both.

    Unless ``right`` is small enough to broadcast, each side's hot keys are scattered and the other side's rows copied
    to match. A key that is hot on both is thereby joined in a grid of tasks.
    """
    if can_broadcast(right):
        return key_join(left, F.broadcast(right), on)
    left_hot = HotKeys.of(left, on)
    right_hot = HotKeys.of(right, on)
    left, right = _salt_and_replicate(left, right, on, left_hot, "_left_salt")
    right, left = _salt_and_replicate(right, left, on, right_hot, "_right_salt")
    return key_join(left, right, [*on, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def _salt_and_replicate(
    rows: DataFrame, other: DataFrame, on: Sequence[str], hot: HotKeys, salt: str
) -> tuple[DataFrame, DataFrame]:
    """Each of ``rows`` with one ``salt`` of its key, and each row of ``other`` with every one."""
    same_typed_keys = [F.col(name).try_cast(rows.schema[name].dataType) for name in on]
    copies = other.withColumn(
        salt, F.explode(F.sequence(F.lit(0), hot.parts(*same_typed_keys) - 1))
    )
    return (
        rows.withColumn(salt, F.pmod(row_salt(rows), hot.parts(*on)).cast("int")),
        copies,
    )


def _prune_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop, by constants that reach the scan, some of the rows that can't match ``keys``.

    A few keys are listed, so that a table sorted by them is read only where they lie. Of more keys the ranges are
    given: ids and times mostly grow as a table does, so a new batch then reads only its newest files. For a small
    table neither is worth the extra pass.
    """
    if can_broadcast(rows):
        return rows
    listed = (
        keys.select(*[F.col(name).cast("string") for name in keys.columns])
        .distinct()
        .take(_LISTED_KEYS + 1)
    )
    if len(listed) <= _LISTED_KEYS:
        return rows.filter(
            all_of(
                _isin_null_safe(rows.schema[name], {key[name] for key in listed})
                for name in keys.columns
            )
        )
    limits = [
        F.struct(
            F.min(name).cast("string"),
            F.max(name).cast("string"),
            F.bool_or(F.isnull(name)),
        )
        for name in keys.columns
    ]
    for name, (low, high, has_null) in zip(
        keys.columns, keys.agg(*limits).first(), strict=True
    ):
        in_range = F.col(name).between(
            *[F.lit(text).cast(rows.schema[name].dataType) for text in (low, high)]
        )
        rows = rows.filter(in_range | F.isnull(name) if has_null else in_range)
    return rows


def _isin_null_safe(field: StructField, texts: set[str | None]) -> Column:
    is_listed = F.col(field.name).isin(
        [F.lit(text).cast(field.dataType) for text in sorted(texts - {None})]
    )
    return is_listed | F.isnull(field.name) if None in texts else is_listed


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, *, unique: bool = False
) -> DataFrame:
    """The rows whose key, null included, occurs in ``keys``. This is how a batch finds what it affects.

    Rows that are ``unique`` by that key have no hot keys, which spares the pass that would look for them.
    """
    join = key_join if unique else lookup_join
    return join(_prune_by_keys(rows, keys), keys, keys.columns, "semi", null_safe=True)


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """At least the table's rows with these keys, cut down as far as that can be done without a shuffle.

    Joining a small batch to the result spares shuffling a large table for its sake.
    """
    if can_broadcast(table):
        return table
    return (
        semi_join_keys(table, keys)
        if can_broadcast(keys)
        else _prune_by_keys(table, keys)
    )


def as_of_join(
    rows: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    day: str,
    series_day: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add to each row the columns of the latest ``series`` row dated on or (``strict``) only before its day.

    ``series`` has one row per key and date. Only the distinct dates of ``rows`` are merged with it in date order,
    so a key's window is bounded by the calendar however many rows it has. Rows without a match get nulls.
    """
    values = [name for name in series.columns if name not in keys]
    asked = rows.select(*keys, day).filter(present(*keys, day)).distinct()
    known = series.filter(present(series_day)).select(
        *keys, F.col(series_day).alias(day), F.struct(*values).alias("_known")
    )
    is_asked = F.col("_known").isNull()
    timeline = Window.partitionBy(*keys).orderBy(
        day, is_asked.desc() if strict else is_asked.asc()
    )
    answers = (
        asked.unionByName(known, allowMissingColumns=True)
        .withColumn("_latest", F.last("_known", ignorenulls=True).over(timeline))
        .filter(is_asked)
        .select(*keys, day, "_latest.*")
    )
    return lookup_join(rows, answers, [*keys, day], "left")
