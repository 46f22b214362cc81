"""Skew-resistant operators return the same results as plain windows, joins and loops."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import constraints, ordered
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.graph import longest_paths, shortest_paths
from tallyhouse.operators.intervals import overlaps_and_depths
from tallyhouse.operators.joins import (
    as_of_join,
    key_join,
    lookup_join,
    many_to_many_join,
    semi_join_keys,
)
from tallyhouse.operators.picking import top_n_with_ties
from tallyhouse.operators.skew import HotKeys
from tests.support import assert_same_rows, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about a third of the rows share one key and another third have a null key."""
    rng = random.Random(1)
    rows = [
        (rng.choice([0, None, rng.randrange(40)]), n, rng.choice([None, *range(-3, 9)]))
        for n in range(900)
    ]
    return spark.createDataFrame([*rows, (77, 900, None)], "key int, n int, value int")


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_builtin_window_functions(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("n")
    expected = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
        F.lag("n").over(window),
        F.lead("n").over(window),
    )
    measures = {
        "position": ordered.position(),
        "running": ordered.running_sum("value"),
        "total": ordered.group_sum("value"),
        "before": ordered.previous("n"),
        "after": ordered.next_value("n"),
    }
    assert to_sorted_tuples(
        ordered.with_window_measures(skewed, keys, ["n"], **measures)
    ) == to_sorted_tuples(expected)


def test_hot_key_is_split_across_blocks(skewed):
    numbered = ordered.with_window_measures(
        skewed, ["key"], ["n"], keep_block=True, position=ordered.position()
    )
    assert numbered.filter("key = 0").select("_block").distinct().count() >= 3


def test_running_total_includes_ties_and_orders_nulls_last(skewed):
    df = skewed.withColumn("time", F.nullif(F.col("n") % 11, F.lit(3)))
    expected = df.withColumn(
        "total",
        F.sum("value").over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("time"))
        ),
    )
    assert to_sorted_tuples(
        ordered.with_running_total(df, ["key"], "time", "value", "total")
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("share", [0.0, 0.5, 0.95, 1.0])
def test_exact_quantiles(skewed, share):
    expected = skewed.groupBy("key").agg(F.count("value"), F.percentile("value", share))
    assert_same_rows(
        ordered.exact_quantile(skewed, ["key"], "value", share).collect(),
        expected.collect(),
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, how, null_safe):
    lookup = spark.createDataFrame(
        [(0, "a"), (0, "b"), (None, "c"), (5, "d"), (2**40, "e")],
        "key bigint, tag string",
    )
    salted, plain = (
        join(skewed, lookup, ["key"], how, null_safe=null_safe)
        for join in (lookup_join, key_join)
    )
    assert to_sorted_tuples(salted) == to_sorted_tuples(plain)


@pytest.mark.parametrize("keys", [[], [None], [7, 9], [0, None, 30]])
def test_semi_join_keys_is_null_safe(spark, skewed, keys):
    matched_df = semi_join_keys(
        skewed, spark.createDataFrame([(key,) for key in keys], "key int")
    )
    assert to_sorted_tuples(matched_df) == [
        row for row in to_sorted_tuples(skewed) if row[0] in keys
    ]


def test_many_to_many_join_splits_hot_keys_on_either_side(spark, as_if_large):
    left = spark.range(200).selectExpr(
        "IF(id < 60, -1, IF(id < 150, 550, id)) AS key", "id AS a"
    )
    right = spark.range(600).selectExpr(
        "IF(id < 99, -1, IF(id < 500, 170, id)) AS key", "id AS b"
    )
    joined = (
        many_to_many_join(left, right, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:3] for row in joined) == to_sorted_tuples(
        left.join(right, "key")
    )
    assert all(
        len({row.task for row in joined if row.key == key}) > 1
        for key in (-1, 170, 550)
    )


def test_top_n_with_ties_matches_window_rank(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "nullif(id % 3, 2) AS key", "IF(id < 10, id div 4 + 1, 0) AS score", "id"
    )
    window = Window.partitionBy("key").orderBy(F.desc("score"))
    ranked = df.withColumns(
        {"rank": F.rank().over(window), "dense_rank": F.dense_rank().over(window)}
    )
    assert to_sorted_tuples(
        top_n_with_ties(df, ["key"], "score", 4)
    ) == to_sorted_tuples(ranked.filter("rank <= 4"))


def test_salting_splits_only_hot_keys(spark, skewed):
    assert len(HotKeys.of(skewed, ["key"]).parts_by_hash) == 2
    joined = lookup_join(
        skewed, spark.range(40).toDF("key"), ["key"], "left"
    ).withColumn("task", F.spark_partition_id())
    tasks_per_key = dict(joined.groupBy("key").agg(F.count_distinct("task")).collect())
    assert min(tasks_per_key.pop(0), tasks_per_key.pop(None)) >= 3
    assert set(tasks_per_key.values()) == {1}


@pytest.mark.parametrize(
    ("strict", "expected"),
    [(False, [None, 1.0, 1.0, 2.0, 2.0]), (True, [None, None, 1.0, 1.0, 2.0])],
)
def test_as_of_join_never_looks_ahead(spark, strict, expected):
    series = spark.createDataFrame(
        [("A", date(2026, 1, 2), 1.0), ("A", date(2026, 1, 4), 2.0)],
        "k string, at date, v double",
    )
    left_rows = [("A", date(2026, 1, day)) for day in range(1, 6)] + [
        ("B", date(2026, 1, 9)),
        ("A", None),
    ]
    joined = as_of_join(
        spark.createDataFrame(left_rows, "k string, day date"),
        series,
        ["k"],
        "day",
        "at",
        strict=strict,
    )
    assert [value for *_, value in to_sorted_tuples(joined)] == [None, *expected, None]


def test_interval_depths_match_brute_force(spark):
    rng = random.Random(2)
    ranges = [
        (low, low + rng.choice([0, 0, 1, 5, 60]))
        for low in (rng.randrange(200) for _ in range(150))
    ]
    depths = [sum(low <= point <= high for low, high in ranges) for point in range(300)]
    expected = [
        (
            ranges.count((low, high)),
            sum(a <= high and low <= b for a, b in ranges) - 1,
            max(depths[low : high + 1]),
        )
        for low, high in set(ranges)
    ]
    assert to_sorted_tuples(
        overlaps_and_depths(spark.createDataFrame(ranges, "low int, high int"), [])
    ) == sorted(expected)


def test_path_lengths_with_deep_chain_shortcut_and_cycles(spark):
    chain = [(n + 1, n) for n in range(37)]
    edges = spark.createDataFrame(
        [*chain, *chain, (37, 1), (50, 51), (51, 52), (52, 50), (53, 50), (60, 60)],
        "source int, target int",
    )
    hops = {
        (source, target): count
        for source, target, count in shortest_paths(edges).collect()
    }
    assert len(hops) == 38 * 37 // 2 + 9 + 3 + 1
    assert (hops[36, 0], hops[37, 0], hops[50, 50], hops[53, 52], hops[60, 60]) == (
        36,
        2,
        3,
        3,
        1,
    )
    unbounded = dict.fromkeys((50, 51, 52, 53, 60))
    assert (
        dict(longest_paths(edges).collect()) == {n: n for n in range(1, 38)} | unbounded
    )


def test_longest_paths_on_random_graph_with_edges_leaving_cycles(spark):
    rng = random.Random(0)
    edges = [
        (node, rng.randrange(max(node - 30, 0), node))
        for node in range(1, 120)
        for _ in range(2)
    ]
    edges += [(95, 100), (100, 95), (200, 200), (200, 0), (201, 200), (201, 60)]
    hops = dict.fromkeys(range(202), 0)
    for _ in range(500):
        for source, target in edges:
            hops[source] = max(hops[source], hops[target] + 1)
    expected = {
        source: hops[source] if hops[source] < 202 else None for source, _ in edges
    }
    assert (
        dict(
            longest_paths(
                spark.createDataFrame(edges, "source int, target int")
            ).collect()
        )
        == expected
    )


def test_connected_components_of_chain_star_and_self_loop(spark, as_if_large):
    chain = [(node + 1, node) for node in range(300)]
    star = [(2000, node) for node in range(1000, 1200)]
    edges = spark.createDataFrame(
        [*chain, *star, (-5, -5)], "source bigint, target bigint"
    ).repartition(16, "target")
    expected = [
        (-5, -5),
        *((node, 0) for node in range(301)),
        *((node, 1000) for node in [*range(1000, 1200), 2000]),
    ]
    assert to_sorted_tuples(connected_components(edges)) == expected
    assert connected_components(edges.limit(0)).isEmpty()


def test_constraints_report_every_violating_key(spark):
    # The names and email addresses are synthetic test data.
    people = [
        (1, "a@x.example", "Ann"),
        (1, "a@x.example", "Ann"),
        (2, "a@x.example", None),
        (None, None, "Cy"),
    ]
    tables = {
        "people": spark.createDataFrame(people, "id int, email string, name string"),
        "orders": spark.createDataFrame(
            [(1,), (99999,), (99999,), (None,)], "buyer bigint"
        ),
    }
    table_constraints = [
        constraints.PrimaryKey("pk", "people", ["id"]),
        constraints.Unique("pair", "people", ["email", "name"]),
        constraints.NotNull("named", "people", ["name"]),
        constraints.ForeignKey("fk", "orders", ["buyer"], "people", ["id"]),
    ]
    assert to_sorted_tuples(
        constraints.check_constraints(tables, table_constraints).dropna()
    ) == [
        ("fk", '{"buyer":99999}', 2),
        ("fk", '{"buyer":null}', 1),
        ("named", '{"name":null}', 1),
        ("pair", '{"email":"a@x.example","name":"Ann"}', 2),
        ("pk", '{"id":1}', 2),
        ("pk", '{"id":null}', 1),
    ]
    with pytest.raises(
        constraints.ConstraintViolation, match="3 rows break fk; 1 rows break named"
    ):
        constraints.enforce_constraints(tables, table_constraints)
    constraints.enforce_constraints(
        {"people": tables["people"].dropna().distinct()}, table_constraints[:3]
    )
