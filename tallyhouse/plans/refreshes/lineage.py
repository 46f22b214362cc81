"""Table lineage: direct and transitive dependencies between tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import holds, present
from tallyhouse.functions.dates import duration_seconds
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.graph import propagate_labels, longest_paths, shortest_paths
from tallyhouse.operators.joins import lookup_join, iterative_lookup_join
from tallyhouse.session import run_together
from tallyhouse.sources.raw import read_table


def read_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table catalog, excluding deleted tables."""
    return read_table(spark, data_dir, "table_catalog").filter(
        F.col("deleted_at").isNull()
    )


def build_lineage_edges(tables: DataFrame) -> DataFrame:
    """Build an edge from each table (``source``) to each input (``target``), including inputs not in the catalog."""
    edges = tables.select(
        F.col("qualified_name").alias("source"), F.explode("inputs").alias("target")
    )
    return edges.filter(present("target"))


def _alias_as_endpoint(
    tables: DataFrame, endpoint: str, *columns: Column | str
) -> DataFrame:
    """Select ``qualified_name`` aliased as the given edge endpoint, along with ``columns``."""
    return tables.select(F.col("qualified_name").alias(endpoint), *columns)


def find_upstream_tables(tables: DataFrame) -> DataFrame:
    """Return each table's direct and transitive inputs. Unknown and deleted tables are included as leaf nodes."""
    live_tables = _alias_as_endpoint(tables, "target", F.lit(True).alias("is_live"))
    return lookup_join(
        shortest_paths(build_lineage_edges(tables)), live_tables, ["target"], "left"
    ).select(
        F.col("source").alias("qualified_name"),
        F.col("target").alias("upstream_name"),
        "hops",
        holds(F.col("is_live")).alias("upstream_is_live"),
    )


def compute_effective_lags(tables: DataFrame) -> DataFrame:
    """Compute the declared and effective target lag, in seconds, for each auto-refreshing table.

    A table whose lag is DOWNSTREAM inherits the minimum target lag of the consumers reachable directly or
    through DOWNSTREAM tables only.
    """
    inherits_lag = F.upper("target_lag") == "DOWNSTREAM"
    declared_lag = duration_seconds("target_lag").alias("declared_sec")
    edges = lookup_join(
        build_lineage_edges(tables),
        _alias_as_endpoint(tables.filter(inherits_lag), "target"),
        ["target"],
        "semi",
    )
    seed_lags = _alias_as_endpoint(tables, "node", declared_lag.alias("label")).filter(
        present("label")
    )
    effective_lags = propagate_labels(
        edges.toDF("target", "source"), seed_lags, least_only=True
    )
    return (
        tables.filter(present("target_lag"))
        .select("qualified_name", declared_lag)
        .join(
            effective_lags.toDF("qualified_name", "effective_sec"),
            "qualified_name",
            "left",
        )
    )


def compute_refresh_levels(tables: DataFrame) -> DataFrame:
    """Compute each table's ``refresh_level`` and whether it is suspended or blocked by a suspended upstream table.

    Levels give a topological order: refreshing from level 0 upwards processes every table after its dependencies.
    Tables in or downstream of a cycle have a null level.
    """
    is_suspended = holds(F.col("scheduling_state") == "SUSPENDED")
    edges = iterative_lookup_join(
        build_lineage_edges(tables),
        _alias_as_endpoint(tables, "target"),
        ["target"],
        "semi",
    )
    suspended = _alias_as_endpoint(
        tables.filter(is_suspended), "node", F.col("qualified_name").alias("label")
    )
    depths, labels = run_together(
        tables.sparkSession,
        lambda: longest_paths(edges),
        lambda: propagate_labels(edges, suspended),
    )
    suspended_counts = (
        labels.filter(F.col("node") != F.col("label"))
        .groupBy(F.col("node").alias("source"))
        .count()
    )
    # Both results grow with the catalog, so use sort-merge joins to avoid broadcasting them through the driver.
    return (
        _alias_as_endpoint(tables, "source", "scheduling_state")
        .join(
            depths.withColumn("has_inputs", F.lit(True)).hint("merge"), "source", "left"
        )
        .join(suspended_counts.hint("merge"), "source", "left")
        .select(
            F.col("source").alias("qualified_name"),
            F.when(F.col("has_inputs"), F.col("hops"))
            .otherwise(0)
            .alias("refresh_level"),
            zero_if_null("count").alias("suspended_upstreams"),
            (is_suspended | present("count")).alias("is_stalled"),
        )
    )


def compute_downstream_impact(tables: DataFrame) -> DataFrame:
    """Count each referenced table's downstream consumers, and find their maximum hop count and minimum target lag."""
    target_lags = _alias_as_endpoint(
        tables, "source", duration_seconds("target_lag").alias("goal")
    )
    paths = shortest_paths(build_lineage_edges(tables)).filter(
        F.col("source") != F.col("target")
    )
    return (
        lookup_join(paths, target_lags, ["source"])
        .groupBy(F.col("target").alias("qualified_name"))
        .agg(
            F.count_if(F.col("hops") == 1).alias("direct_consumers"),
            F.count("*").alias("all_consumers"),
            F.max("hops").alias("farthest_hops"),
            F.min("goal").alias("tightest_goal_sec"),
        )
    )


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's direct and transitive upstream tables, which a cascading refresh must include."""
    return find_upstream_tables(read_live_tables(spark, data_dir))


def effective_target_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the target lag that each DOWNSTREAM table inherits from its consumers."""
    return compute_effective_lags(read_live_tables(spark, data_dir))


def refresh_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topological refresh levels to tables, and flag those stalled by a suspended upstream table."""
    return compute_refresh_levels(read_live_tables(spark, data_dir))


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the downstream tables that would go stale if each table were suspended or dropped."""
    return compute_downstream_impact(read_live_tables(spark, data_dir))
