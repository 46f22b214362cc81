"""Usage metrics for data shared with external consumers. A null share or consumer is treated as a distinct value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.picking import get_max_row_per_key
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import write_tables


def object_reads(access_log: DataFrame) -> DataFrame:
    """Return one row per query and distinct object accessed, or one row with a null object if it accessed none.

    Queries are deduplicated by ``access_id``. Exactly one row per query has ``is_first`` set and carries its metrics.
    """
    objects = F.posexplode_outer(
        F.array_distinct(F.array_compact("objects_accessed"))
    ).alias("place", "object_name")
    queries = get_max_row_per_key(access_log, ["access_id"], F.col("accessed_at"))
    is_first = zero_if_null("place") == 0
    return queries.select("*", objects).select(
        *(
            day_of("accessed_at").alias("usage_date"),
            "accessed_at",
            "share_name",
            "consumer",
            "object_name",
        ),
        is_first.alias("is_first"),
        *[
            F.when(is_first, F.col(metric)).alias(metric)
            for metric in ("rows_returned", "bytes_scanned")
        ],
    )


def compute_daily_consumption(reads: DataFrame) -> DataFrame:
    """Aggregate query, object, row and byte counts by day, share and consumer."""
    return reads.groupBy("usage_date", "share_name", "consumer").agg(
        F.count_if("is_first").alias("queries"),
        F.count_distinct("object_name").alias("distinct_objects"),
        F.count("object_name").alias("object_reads"),
        *[F.sum(metric).alias(metric) for metric in ("rows_returned", "bytes_scanned")],
    )


def share_consumption_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily usage by share and consumer, and write the ``share_object_usage`` and ``share_consumers`` tables."""
    reads = materialize(object_reads(read_table(spark, data_dir, "share_access_log")))
    by_object = reads.filter(present("object_name")).groupBy(
        "usage_date", "share_name", "object_name"
    )
    write_tables(
        resolve_output_dir(spark, output_dir),
        share_object_usage=by_object.agg(
            F.count("*").alias("queries"),
            F.count_distinct(F.struct("consumer")).alias("consumers"),
        ),
        share_consumers=reads.groupBy("share_name", "consumer").agg(
            F.min("accessed_at").alias("first_access"),
            F.max("accessed_at").alias("last_access"),
            F.count_if("is_first").alias("queries"),
        ),
    )
    return compute_daily_consumption(reads)
