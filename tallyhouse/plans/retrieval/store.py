"""A persistent vector index that supports incremental updates and can be searched without the source table.

A store has three tables: ``quantiser``, ``codes`` partitioned by cell, and ``vectors`` partitioned by id. A query scans
the PQ codes in its nearest cells to select candidates. Only the candidates' vectors are fetched, for re-ranking by exact
cosine similarity. Cells are packed into shards of bounded size, and a cell skewed by duplicates spans several shards.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import integer_array
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import insert_new
from tallyhouse.operators.picking import get_max_row_per_key, top_n_per_group
from tallyhouse.operators.sharded_search import search_all_shards, search_shards
from tallyhouse.operators.snapshots import apply_snapshot
from tallyhouse.plans.retrieval.closest import closest_rows
from tallyhouse.plans.retrieval.quantiser import Quantiser, to_unit_vectors
from tallyhouse.plans.retrieval.vectors import (
    DIMENSIONS,
    deduplicate_embeddings,
    sample_by_hash,
    norm,
    read_embeddings,
    filter_valid_embeddings,
)
from tallyhouse.sources.partitioning import by_hash, by_id
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import StoredTable

CODES_PER_SHARD = 250_000
# Maximum number of candidates a task holds across all its queries.
CANDIDATES_PER_TASK = 2_000_000

_LEAST_ROWS_PER_CELL = 32
# A shuffle join moves one vector per candidate, so broadcasting is worthwhile up to this on-disk size.
_WORTH_BROADCASTING = 32 * 1024**2
# Allow for floating-point error: the same cosine varies slightly with summation order.
_DOUBLE_ROUNDING = 1e-12


@dataclass(frozen=True)
class SearchParams:
    """The minimum number of ``cells`` to search per query, and the number of ``candidates`` to re-rank exactly."""

    cells: int
    candidates: int


@dataclass(frozen=True)
class TrainingParams:
    """The PQ code size (``code_bytes``), which must divide the dimensions, and the maximum number of training ``rows``."""

    code_bytes: int = 32
    rows: int = 50_000


class VectorStore:
    """A vector store persisted in a directory.

    Vectors have a ``vec_id``, queries have a unique ``query_id``, and both have an ``embedding``. Rows with a null id
    or an invalid embedding are ignored. Every write is atomic: an interrupted write has no effect.
    """

    def __init__(
        self, spark: SparkSession, path: str, dimensions: int = DIMENSIONS
    ) -> None:
        self._spark = spark
        self._path = path
        self._dimensions = dimensions
        self._reopen()

    @property
    def size(self) -> int:
        """The number of stored vectors."""
        return sum(self._codes.notes.get("cell_sizes", ()))

    def add(
        self, embeddings: DataFrame, training: TrainingParams = TrainingParams()
    ) -> int:
        """Insert vectors with new ids and return the number inserted. Existing files aren't rewritten.

        The first batch also trains the quantiser, with a cell count on the order of the square root of its size.
        """
        self._reopen()
        inserted = insert_new(self._vectors, self._arrived(embeddings))
        if num_inserted := inserted.count():
            self._index(inserted, training)
            self._publish()
        return num_inserted

    def remove(self, ids: DataFrame) -> int:
        """Delete the vectors whose ``vec_id`` is in ``ids`` and return the number deleted. Unknown ids are ignored."""
        self._reopen()
        if not (initial_size := self.size):
            return 0
        deleted = self._unindex(ids.select(F.col("vec_id").cast("bigint")).distinct())
        if self.size < initial_size:
            self._vectors.replace(deleted, self._vectors.read().limit(0))
            self._publish()
        return initial_size - self.size

    def sync(
        self, embeddings: DataFrame, training: TrainingParams = TrainingParams()
    ) -> dict[str, int]:
        """Sync the store to a full snapshot and return counts by change type. Only changed vectors are encoded."""
        self._reopen()
        changes = apply_snapshot(
            self._vectors, self._arrived(embeddings), trust_key=True
        )
        counts = dict(changes.groupBy("change").count().collect())
        if counts.keys() - {"insert"}:
            self._unindex(changes.filter(F.isnotnull("before")).select("key.vec_id"))
        if counts.keys() - {"delete"}:
            self._index(
                changes.filter(F.isnotnull("after")).select("after.*"), training
            )
        if counts:
            self._publish()
        return counts

    def refit(self, training: TrainingParams = TrainingParams()) -> None:
        """Retrain the quantiser and re-encode all stored vectors. Use this when the store has outgrown its cells."""
        self._reopen()
        if self.size:
            self._model.start_over()
            self._codes.start_over()
            self._index(self._vectors.read(), training)
            self._publish()

    def search(
        self, queries: DataFrame, params: SearchParams, count: int = 10
    ) -> DataFrame:
        """Return up to ``count`` approximate nearest neighbours per query, ranked by descending exact cosine, then id."""
        valid_queries = self._usable(queries, "query_id")
        if not self.size:
            return valid_queries.limit(0).selectExpr(
                "query_id", "1 AS result_rank", "query_id AS vec_id", "1D AS cosine"
            )
        distinct_queries, id_mapping = deduplicate_embeddings(
            valid_queries.withColumnRenamed("query_id", "vec_id")
        )
        candidates = self._candidates(
            distinct_queries, SearchParams(params.cells, max(params.candidates, count))
        )
        join_vectors = partial(
            lookup_join, profile=candidates, worth_bytes=_WORTH_BROADCASTING
        )
        query_vectors = distinct_queries.select(
            "id",
            F.col("embedding").alias("query"),
            norm("embedding").alias("query_norm"),
        )
        pairs = join_vectors(
            join_vectors(candidates, self._vectors.read_near(candidates), ["vec_id"]),
            query_vectors,
            ["id"],
        )
        dot_product = " + ".join(
            f"double(query[{i}]) * embedding[{i}]" for i in range(self._dimensions)
        )
        scored = pairs.selectExpr(
            "id", "vec_id", f"({dot_product}) / (query_norm * norm) AS cosine"
        )
        nearest = materialize(
            top_n_per_group(
                scored, ["id"], [F.desc("cosine"), "vec_id"], count, "result_rank"
            )
        )
        results = lookup_join(
            id_mapping.withColumnRenamed("vec_id", "query_id"), nearest, ["id"]
        )
        return results.select("query_id", "result_rank", "vec_id", "cosine")

    def tune(
        self,
        queries: DataFrame,
        count: int = 10,
        recall: float = 0.95,
        sample_rows: int = 1000,
    ) -> SearchParams:
        """Find search parameters that meet the target ``recall`` on a sample of ``sample_rows`` queries.

        This runs one exact search on the sample, and the result applies to later queries from the same distribution.
        Clustered vectors need few cells; no index can prune much when vectors are uniformly distributed.
        """
        if not 0 < recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
        sample = materialize(
            sample_by_hash(self._usable(queries, "query_id"), "query_id", sample_rows)
        )
        if not self.size or sample.isEmpty():
            return SearchParams(1, count)
        ground_truth = materialize(self.search_exactly(sample, count))
        cells = (
            lookup_join(self._codes.read().drop("code"), ground_truth, ["vec_id"])
            .join(sample, "query_id")
            .toArrow()
        )
        similarities = self._quantiser.closeness(to_unit_vectors(cells["embedding"]))
        cell_ranks = (
            similarities >= similarities[np.arange(len(cells)), cells["cell"], None]
        ).sum(axis=1)
        params = SearchParams(
            math.ceil(np.quantile(cell_ranks, recall**0.75)), 2 * count
        )
        while (
            _with_hits(self.search(sample, params, count), ground_truth)
            .selectExpr("avg(int(is_hit))")
            .first()[0]
            < recall
        ):
            params = SearchParams(math.ceil(1.1 * params.cells), 3 * params.candidates)
        return params

    def search_exactly(self, queries: DataFrame, count: int = 10) -> DataFrame:
        """Return each query's exact nearest neighbours by brute force, processing the queries in blocks."""
        if not self.size:
            return self.search(queries, SearchParams(1, count))
        vectors = self._vectors.read().selectExpr("vec_id AS id", "embedding")
        probes = materialize(self._usable(queries, "query_id").toDF("id", "embedding"))
        search_fn = partial(closest_rows, count)
        schema = "id bigint, other bigint, cosine double"
        pairs = search_all_shards(vectors, probes, search_fn, schema)
        nearest = top_n_per_group(pairs, ["id"], [F.desc("cosine"), "other"], count)
        return nearest.selectExpr(
            "id AS query_id", "rank AS result_rank", "other AS vec_id", "cosine"
        )

    def _reopen(self) -> None:
        """Reopen the tables at the vectors' version. Vectors are published last, so interrupted writes are ignored."""
        spark, path = self._spark, self._path
        key = ["vec_id"]
        self._vectors = StoredTable(
            spark, f"{path}/vectors", key, by_id("vec_id"), draft=True, sort_by=key
        )
        batch = self._vectors.version.number
        self._codes = StoredTable(
            spark,
            f"{path}/codes",
            ["cell", *key],
            by_hash("cell"),
            batch=batch,
            draft=True,
        )
        self._model = StoredTable(spark, f"{path}/quantiser", batch=batch)
        self._dimensions = self._model.notes.get("dimensions", self._dimensions)
        self._fitted: Quantiser | None = None

    def _publish(self) -> None:
        try:
            self._codes.publish()
            self._vectors.publish()
        finally:
            self._reopen()

    def _arrived(self, embeddings: DataFrame) -> DataFrame:
        deduplicated = get_max_row_per_key(
            self._usable(embeddings, "vec_id"), ["vec_id"], F.xxhash64("embedding")
        )
        return materialize(deduplicated).withColumn("norm", norm("embedding"))

    def _index(self, vectors: DataFrame, training: TrainingParams) -> None:
        if not self._model.exists:
            self._fit(
                sample_by_hash(vectors, "vec_id", training.rows),
                vectors.count(),
                training.code_bytes,
            )
        self._resize_cells(self._codes.append(self._encoded(vectors)), 1)

    def _unindex(self, ids: DataFrame) -> DataFrame:
        """Delete the codes for the given ids and return the ``cell`` and ``vec_id`` of each deleted row."""
        deleted = materialize(
            lookup_join(self._codes.read().drop("code"), ids, ["vec_id"], "semi")
        )
        self._codes.replace(deleted, self._codes.read().limit(0))
        self._resize_cells(deleted, -1)
        return deleted

    def _resize_cells(self, codes: DataFrame, sign: int) -> None:
        sizes = list(
            self._codes.notes.get("cell_sizes") or [0] * len(self._quantiser.centres)
        )
        for cell, count in codes.groupBy("cell").count().collect():
            sizes[cell] += sign * count
        self._codes.note(cell_sizes=sizes)

    def _usable(self, rows: DataFrame, name: str) -> DataFrame:
        typed = rows.select(
            F.col(name).cast("bigint"), F.col("embedding").cast("array<float>")
        )
        rows_with_id = typed.filter(F.isnotnull(name))
        return filter_valid_embeddings(rows_with_id, self._dimensions)

    def _fit(self, sample: DataFrame, total: int, code_bytes: int) -> None:
        points = to_unit_vectors(sample.toArrow()["embedding"])
        quantiser = Quantiser.fit(
            points,
            min(math.isqrt(4 * total), len(points) // _LEAST_ROWS_PER_CELL + 1),
            code_bytes,
        )
        arrays = pa.table(
            {name: [values.tolist()] for name, values in vars(quantiser).items()}
        )
        self._model.overwrite(
            self._spark.createDataFrame(arrays), dimensions=self._dimensions
        )
        self._fitted = None

    @property
    def _quantiser(self) -> Quantiser:
        if self._fitted is None:
            self._fitted = Quantiser(
                *(np.array(values, np.float32) for values in self._model.read().first())
            )
        return self._fitted

    def _encoded(self, vectors: DataFrame) -> DataFrame:
        quantiser = self._quantiser

        @F.arrow_udf("struct<cell int, code binary>")
        def encode(embeddings: pa.Array) -> pa.Array:
            cells, codes = quantiser.encode(to_unit_vectors(embeddings))
            return pa.StructArray.from_arrays(
                [cells, pa.array(map(bytes, codes), pa.binary())], ["cell", "code"]
            )

        return vectors.select("vec_id", encode("embedding").alias("coded")).select(
            "vec_id", "coded.*"
        )

    def _candidates(self, queries: DataFrame, params: SearchParams) -> DataFrame:
        """Return each materialized query's top candidates by estimated similarity, as ``id`` and ``vec_id``."""
        sizes = np.array(self._codes.notes["cell_sizes"])
        cell_sizes = integer_array(sizes)
        cell_starts = integer_array(sizes.cumsum() - sizes)

        def get_shard(cell: Column, position: Column) -> Column:
            offset = F.pmod(position, F.get(cell_sizes, cell))
            return F.floor((F.get(cell_starts, cell) + offset) / CODES_PER_SHARD).cast(
                "int"
            )

        def get_cell_shards(cell: Column) -> Column:
            return F.sequence(get_shard(cell, F.lit(0)), get_shard(cell, F.lit(-1)))

        routed = materialize(
            queries.withColumn(
                "route", self._route(sizes, params.cells, params.candidates)
            )
        )
        codes = self._codes.read_near(
            routed.select(F.explode("route.cells").alias("cell"))
        )
        codes = codes.withColumn(
            "shard", get_shard(F.col("cell"), F.xxhash64("vec_id"))
        )
        shards = F.array_distinct(
            F.flatten(F.transform("route.cells", get_cell_shards))
        )
        shard_queries = routed.select(
            "id", "embedding", "route.reach", F.explode(shards).alias("shard")
        )

        num_queries = queries.count()
        num_cores = self._spark.sparkContext.defaultParallelism
        queries_per_core = (
            num_queries * math.ceil(sizes.sum() / CODES_PER_SHARD) // num_cores
        )
        scan = partial(self._quantiser.scan, params.candidates)
        schema = "id bigint, vec_id bigint, estimate float"
        queries_per_task = (
            min(CANDIDATES_PER_TASK // params.candidates, queries_per_core) + 1
        )
        shard_results = search_shards(
            codes, shard_queries, num_queries, scan, schema, queries_per_task
        )
        top_candidates = top_n_per_group(
            shard_results, ["id"], [F.desc("estimate"), "vec_id"], params.candidates
        )
        return materialize(top_candidates.select("id", "vec_id"))

    def _route(self, sizes: np.ndarray, cells: int, min_candidates: int) -> Column:
        """Return each query's ``cells``, extended to cover ``min_candidates``, and its similarity threshold (``reach``)."""
        quantiser = self._quantiser

        @F.arrow_udf("struct<reach float, cells array<int>>")
        def route(embeddings: pa.Array) -> pa.Array:
            return quantiser.route(sizes, cells, min_candidates, embeddings)

        return route("embedding")


def _with_hits(results: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add ``is_hit``, true when a result scores at least as high as its query's lowest-ranked true neighbour."""
    thresholds = ground_truth.groupBy("query_id").agg(
        (F.min("cosine") - _DOUBLE_ROUNDING).alias("worst")
    )
    return (
        results.join(thresholds, "query_id")
        .withColumn("is_hit", F.col("cosine") >= F.col("worst"))
        .drop("worst")
    )


def vector_store_recall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 10,
    recall: float = 0.95,
) -> DataFrame:
    """Load the embeddings into a vector store, query it with every hundredth id, and flag the true nearest neighbours."""
    embeddings = read_embeddings(spark, data_dir)
    store = VectorStore(spark, f"{resolve_output_dir(spark, output_dir)}/vector_store")
    store.add(embeddings)
    queries = embeddings.filter(F.col("vec_id") % 100 == 0).selectExpr(
        "vec_id AS query_id", "embedding"
    )
    results = store.search(queries, store.tune(queries, count, recall), count)
    return _with_hits(results, store.search_exactly(queries, count))
