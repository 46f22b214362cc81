"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_together, settings
from tallyhouse.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``. It lasts as long as the application or scratch scope."""
    return files.make_temp_folder(
        spark, _scope.get() or _get_checkpoint_dir(spark), "tallyhouse"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they don't accumulate in a long-running stream."""
    with files.transient_folder(
        spark, _get_checkpoint_dir(spark), "tallyhouse"
    ) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch folder."""
    return output_dir or create_scratch_dir(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to shared storage and read them back.

    Like ``checkpoint()``, this truncates the lineage and freezes non-deterministic values. Storing the result as
    Parquet also provides accurate size statistics for join planning and enables column pruning.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession))


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate data.

    Each step's shuffle files are deleted as soon as its output is written; intermediate tables are deleted at the end.
    """
    result_dir = create_scratch_dir(spark)
    with scratch_scope(spark), settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return _write_and_read_back(compute(), result_dir)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_together(dfs[0].sparkSession, *[partial(materialize, df) for df in dfs])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several outputs, and unpersist on exit."""
    # Let AQE coalesce the cached plan; otherwise every shuffle partition, however small, becomes an output file.
    with settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
