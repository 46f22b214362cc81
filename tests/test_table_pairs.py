"""Tests for generic table reconciliation and column profiling."""

from datetime import date, datetime
from unittest.mock import patch

import pytest

from tallyhouse.operators import differences
from tallyhouse.operators.differences import diff_rows
from tallyhouse.plans.quality.profile import profile_columns
from tallyhouse.plans.quality.table_pairs import reconcile
from tests.support import stored, to_sorted_tuples

TABLE_SCHEMA = "region string, day int, a string, b string, tags array<int>, amount bigint, loaded int"


def test_reconcile_detects_all_diff_types_with_composite_key(spark, output):
    common_rows = [
        (None, None, "x", None, [1], 2**62, 1),
        ("n", 1, "", "", None, 2**62, 1),
    ]
    source = [
        *common_rows,
        ("n", 2, "x", None, [], 1, 1),
        ("n", 3, "x", "y ", [None, 1], 1, 1),
        ("s", 1, *[None] * 5),
    ]
    target = [
        *common_rows,
        ("n", 2, None, "x", [], 1, 2),
        ("n", 3, "x", "y ", [1, None], 1, 2),
        ("S", 1, *[None] * 5),
    ]
    source, target = (
        spark.createDataFrame(rows, TABLE_SCHEMA).coalesce(1)
        for rows in (source, target)
    )
    diff_df = reconcile(
        source,
        target.select(*target.columns[::-1]),
        ["region", "day"],
        output,
        ["amount"],
        ["loaded"],
    )
    assert to_sorted_tuples(
        diff_df, "key.*", "diff_type", "changed_columns", "source.a", "target.a"
    ) == [
        ("S", 1, "missing_in_source", [], None, None),
        ("n", 2, "changed", ["a", "b"], "x", None),
        ("n", 3, "changed", ["tags"], "x", "x"),
        ("s", 1, "missing_in_target", [], None, None),
    ]
    assert to_sorted_tuples(stored(spark, output, "side_totals")) == [
        (side, 5, 2**63 + 2) for side in ("source", "target")
    ]
    assert [
        count
        for _, count in to_sorted_tuples(stored(spark, output, "difference_counts"))
    ] == [2, 1, 1]


def test_maps_and_variants_are_compared_by_content_at_any_depth(spark):
    def make_df(*json_strings):
        raw_df = spark.createDataFrame(
            enumerate(json_strings), "id int, text string"
        ).coalesce(1)
        parsed_df = raw_df.selectExpr(
            "id",
            "from_json(text, 'map<string, int>') AS pairs",
            "parse_json(text) AS document",
        )
        return parsed_df.selectExpr(
            "*", "array(named_struct('inner', map('k', pairs))) AS nested"
        )

    source = make_df('{"a": 1, "b": 2}', '{"a": 1, "b": null}', "{}", None)
    target = make_df('{"b": 2, "a": 1}', '{"a": null, "b": 1}', None, None)
    diff_df = diff_rows(source, target, ["id"], trust_source_key=True)
    assert to_sorted_tuples(diff_df, "key.id", "changed_columns", "source.pairs") == [
        (1, ["document", "nested", "pairs"], {"a": 1, "b": None}),
        (2, ["document", "nested", "pairs"], {}),
    ]


@pytest.mark.parametrize(
    ("key", "max_ranges", "most_compared"),
    [("id * 7 - 999", 1000, 200), ("string(id)", 1000, 200), ("id", 2, 200_000)],
)
def test_compares_only_rows_in_mismatched_ranges(
    spark, monkeypatch, key, max_ranges, most_compared
):
    monkeypatch.setattr(differences, "MAX_RANGES", max_ranges)
    source = spark.range(100_000).selectExpr(f"{key} AS key", "id AS row")
    target = spark.range(1, 100_000).selectExpr(
        f"{key} AS key", "IF(id % 20000 = 7, -1, id) AS row"
    )
    original_suspect_rows = differences.suspect_rows
    compared_dfs = []
    with patch.object(
        differences,
        "suspect_rows",
        lambda df: compared_dfs.append(original_suspect_rows(df)) or compared_dfs[0],
    ):
        diff_df = diff_rows(source, target, ["key"], trust_source_key=True)
    assert to_sorted_tuples(diff_df, "source.row") == [
        (0,),
        *[(n,) for n in range(7, 100_000, 20_000)],
    ]
    assert compared_dfs[0].count() < most_compared


@pytest.mark.parametrize(
    ("source", "target", "complaint"),
    [
        ("(1, 'a'), (1, 'a')", "(1, 'a'), (1, 'a')", "source repeats 1 of its keys"),
        (
            "(1, 'a'), (9, 'b')",
            "(1, 'a'), (9, 'b'), (5, 'c'), (5, 'c')",
            "target repeats 1 of its keys",
        ),
        ("(1, 'a')", "(1, 2)", "don't agree on the columns v int, v string"),
    ],
)
def test_rejects_duplicate_keys_and_schema_mismatches(spark, source, target, complaint):
    with pytest.raises(ValueError, match=complaint):
        diff_rows(
            *(spark.sql(f"VALUES {rows} AS t(k, v)") for rows in (source, target)),
            ["k"],
        )


def test_profile_handles_edge_case_values_and_column_names(spark):
    rows = [
        (1, -0.0, "", True),
        (1, float("nan"), "😀é", None),
        (2, 0.0, "😀é", None),
        (2, float("inf"), None, None),
    ]
    schema = "day date, row double, `a.b` string, ok boolean"
    df = spark.createDataFrame([(date(2026, 1, n), *row) for n, *row in rows], schema)
    assert to_sorted_tuples(profile_columns(df, "day")) == [
        ("a.b", 4, 1, 2, 2, 0, 2, None, None, date(2026, 1, 2), 50),
        (
            "day",
            4,
            0,
            2,
            2,
            None,
            None,
            datetime(2026, 1, 1),
            datetime(2026, 1, 2),
            None,
            None,
        ),
        ("ok", 4, 3, 1, 1, None, None, None, None, date(2026, 1, 2), 100),
        ("row", 4, 2, 1, 2, 0, 0, None, None, date(2026, 1, 1), 50),
    ]
