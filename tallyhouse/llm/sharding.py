"""Size-bounded sharding with extendible hashing, using only built-in Spark functions.

A row's hash code is a leading 1 bit followed by 62 bits of its key's hash. A bucket at depth ``d`` is identified by the
leading 1 and the next ``d`` bits, so bucket ``b`` splits into ``2b`` and ``2b + 1``. Only buckets over the size limit
are split. As the corpus grows, every shard still within the limit keeps its name and its rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_or_empty, unique_column_name, with_struct_fields
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_window_measures, position
from tallyhouse.sources.scratch import materialize

_HASH_BITS = 62


@dataclass(frozen=True)
class _DirectoryLevel:
    """One level of the hash directory. ``entries`` maps each ``slot``, a ``depth``-bit hash prefix, to its bucket.

    A slot that is still oversized has no entry and is resolved at the next level. A hot key therefore deepens only
    its own slot instead of doubling the whole directory.
    """

    depth: int
    entries: DataFrame


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id") -> DataFrame:
    """Add ``n_bytes`` (UTF-8 text size), ``shard``, ``shard_depth`` and ``shard_prefix`` to every row.

    A shard contains the rows whose hash starts with the ``shard_depth`` bits of ``shard_prefix``, and has at most
    ``max_bytes`` of text. Hashing cannot separate rows with the same key; if they alone exceed the limit, they go to
    numbered overflow shards of their bucket. A shard exceeds the limit only when it holds a single oversized row.

    All rows are preserved, including duplicates and null keys. Null text counts as zero bytes, and empty input yields
    no shards. Other columns are preserved unless their names collide with an added column.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    rows = docs.select(
        F.struct("*").alias("row"),
        _hash_code(key).alias("code"),
        n_bytes.alias("n_bytes"),
    )
    sizes = materialize(rows.drop("row"))
    levels = _directory(sizes, max_bytes)

    rows = rows.withColumn("bucket", F.lit(None))
    for level in levels:
        slot = _hash_prefix(level.depth)
        joined = lookup_join(
            rows.select("*", slot),
            level.entries,
            ["slot"],
            "left",
            profile=sizes.select(slot),
        )
        rows = joined.withColumn("bucket", F.coalesce("bucket", "entry")).drop(
            "slot", "entry"
        )
    if any(
        not level.entries.filter(F.col("entry.overflows")).isEmpty() for level in levels
    ):
        rows = _assign_overflow_shards(rows, max_bytes)
    else:
        rows = rows.withColumn("overflow", F.lit("0"))

    shard_info = F.struct(
        "n_bytes",
        F.format_string("b%x-%s", "bucket.id", "overflow").alias("shard"),
        F.col("bucket.depth").alias("shard_depth"),
        F.expr("bucket.id - shiftleft(1L, bucket.depth)").alias("shard_prefix"),
    )
    temp_col = unique_column_name(docs, "_placement")
    return with_struct_fields(
        rows.select("row.*", shard_info.alias(temp_col)), F.col(temp_col)
    ).drop(temp_col)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write each shard as one Parquet file in ``path/shard=<name>`` and read the result back. ``path`` must not exist.

    The shard directory is written to ``<path>_directory``, with each shard's depth, prefix, ``n_rows`` and ``n_bytes``.
    """
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    size_aggs = F.count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    written.groupBy("shard", "shard_depth", "shard_prefix").agg(
        *size_aggs
    ).write.parquet(f"{path}_directory")
    return written


def locate_shards(keys: DataFrame, path: str) -> DataFrame:
    """Map each distinct key in a one-column DataFrame to every written ``shard`` that could hold it, overflow included."""
    [key], directory = keys.columns, keys.sparkSession.read.parquet(f"{path}_directory")
    depths = F.lit(directory.agg(F.collect_set("shard_depth")).first()[0]).cast(
        "array<int>"
    )
    candidates = (
        keys.distinct()
        .select(key, _hash_code(key), F.explode(depths))
        .toDF("key", "code", "shard_depth")
    )
    prefix = F.expr(
        f"shiftright(code, {_HASH_BITS} - shard_depth) - shiftleft(1L, shard_depth)"
    )
    matches = lookup_join(
        candidates.withColumn("shard_prefix", prefix),
        directory,
        ["shard_depth", "shard_prefix"],
    )
    return matches.select(F.col("key").alias(key), "shard")


def _hash_code(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS).bitwiseOR(
        1 << _HASH_BITS
    )


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("code", _HASH_BITS - depth).alias("slot")


def _directory(sizes: DataFrame, max_bytes: int) -> list[_DirectoryLevel]:
    """Build the directory by splitting oversized buckets. Each pass sets its depth from the largest unresolved slot."""
    levels = []
    min_depth = 0
    unresolved_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    while unresolved_bytes is not None:
        depth = min(
            min_depth
            + (unresolved_bytes // max_bytes).bit_length()
            + (8 if levels else 1),
            _HASH_BITS,
        )
        slots = materialize(
            sizes.groupBy(_hash_prefix(depth)).agg(
                F.sum("n_bytes").alias("n_bytes"),
                F.count("*").alias("rows"),
                F.min("code").alias("low"),
                F.max("code").alias("high"),
            )
        )
        levels.append(
            _DirectoryLevel(
                depth,
                materialize(
                    _build_directory_entries(slots, min_depth, depth, max_bytes)
                ),
            )
        )
        oversized = slots.filter(
            (F.col("n_bytes") > max_bytes) & (F.col("low") < F.col("high"))
        )
        unresolved_bytes = oversized.agg(F.max("n_bytes")).first()[0]
        min_depth = depth + 1
        if unresolved_bytes is not None:
            unassigned = lookup_join(
                sizes.select("*", _hash_prefix(depth)),
                oversized.select("slot"),
                ["slot"],
                "semi",
            )
            sizes = materialize(unassigned.drop("slot"))
    return levels


def _build_directory_entries(
    slots: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to the shallowest enclosing bucket that needs no further split, if one exists."""
    ancestors = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(depth)))
    )
    ancestors = ancestors.withColumn("id", F.expr(f"shiftright(slot, {depth} - depth)"))
    is_oversized = F.sum("n_bytes") > max_bytes
    buckets = ancestors.groupBy("id").agg(
        (is_oversized & (F.min("low") < F.max("high"))).alias("splits"),
        (is_oversized & (F.sum("rows") > 1)).alias("overflows"),
    )
    candidates = lookup_join(ancestors, buckets.filter(~F.col("splits")), ["id"])
    return candidates.groupBy("slot").agg(
        F.min(F.struct("depth", "id", "overflows")).alias("entry")
    )


def _assign_overflow_shards(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Assign rows of unsplittable buckets to ``overflow`` shards, grouped by how many rows of that size fit in one."""
    rows_per_shard = F.expr(f"greatest({max_bytes} div greatest(n_bytes, 1), 1)")
    overflow_rows = rows.filter("bucket.overflows").withColumns(
        {"fit": rows_per_shard, "serial": F.monotonically_increasing_id()}
    )
    numbered = with_window_measures(
        materialize(overflow_rows), ["code", "fit"], ["serial"], number=position()
    )
    assigned = numbered.withColumn(
        "overflow", F.format_string("%dx%d", "fit", F.expr("(number - 1) div fit"))
    )
    regular_rows = rows.filter(~F.col("bucket.overflows")).withColumn(
        "overflow", F.lit("0")
    )
    return regular_rows.unionByName(assigned.drop("fit", "serial", "number"))
