"""Scatter-gather search over a sharded collection.

Probes (query rows) are routed to shards, each shard scores them against its own rows, and only the results are
shuffled downstream. The compared pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import (
    estimate_size_bytes,
    can_broadcast,
    get_shuffle_partitions,
)

MAX_PROBES_PER_TASK = 100_000
SHARD_BYTES = 8 * 1024**2


def search_shards(
    collection: DataFrame,
    probes: DataFrame,
    probe_count: int,
    answer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    probes_per_task: int | None = None,
) -> DataFrame:
    """Call ``answer(rows, probes)`` for every ``shard`` that has both rows and probes.

    ``probes`` has one row per probe and target shard, with at most ``probe_count`` distinct values of ``id``. The
    caller must bound the shard size. A shard with too many probes for one task is replicated, and its probes are
    split across the replicas.
    """
    combined = collection.withColumn("is_probe", F.lit(False)).unionByName(
        probes.withColumn("is_probe", F.lit(True)), allowMissingColumns=True
    )
    task_keys = ["shard"]
    probes_per_task = probes_per_task or MAX_PROBES_PER_TASK
    if probe_count > probes_per_task:
        replica_counts = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / probes_per_task).alias("copies")
        )
        probe_replica = F.array(F.pmod(F.xxhash64("id"), "copies") + 1)
        all_replicas = F.sequence(F.lit(1), "copies")
        combined = lookup_join(combined, replica_counts, ["shard"])
        combined = combined.withColumn(
            "copy",
            F.explode(F.when(F.col("is_probe"), probe_replica).otherwise(all_replicas)),
        )
        task_keys.append("copy")
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def search_shard(group: pa.Table) -> pa.Table:
        shard_rows = group.filter(pc.invert(group["is_probe"]))
        shard_probes = group.filter(group["is_probe"])
        return (
            answer(shard_rows, shard_probes)
            if len(shard_rows) and len(shard_probes)
            else empty_result
        )

    # Assign partitions round-robin: hashing only a few shards would give some tasks several and others none.
    partitioned = combined.withColumn(
        "turn", sum(map(F.col, task_keys)).cast("int")
    ).repartitionById(get_shuffle_partitions(combined), "turn")
    return partitioned.groupBy("turn", *task_keys).applyInArrow(search_shard, schema)


def search_all_shards(
    collection: DataFrame,
    probes: DataFrame,
    answer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``answer(rows, probes)`` so that every probe is compared with every row exactly once.

    Both inputs must be materialized and have an ``id`` column. Probes within the session's broadcast threshold are
    broadcast to avoid shuffling the collection. Otherwise, the collection is sharded and the probes are sent to every
    shard in blocks.
    """
    spark = collection.sparkSession
    if can_broadcast(probes):
        broadcast_probes = spark.sparkContext.broadcast(probes.toArrow())

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches if len(broadcast_probes.value) else ():
                yield from answer(pa.table(batch), broadcast_probes.value).to_batches()

        return collection.mapInArrow(search_batches, schema)
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(collection) // SHARD_BYTES + 1,
    )
    sharded = collection.withColumn("shard", F.pmod(F.hash("id"), F.lit(num_shards)))
    replicated_probes = probes.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    return search_shards(sharded, replicated_probes, probes.count(), answer, schema)
