"""Tests for lineage on a synthetic catalog that is too large to collect to the driver at every step."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.plans.refreshes.lineage import compute_refresh_levels
from tallyhouse.sources.scratch import materialize
from tests.support import to_sorted_tuples


def test_compute_refresh_levels_does_not_broadcast_large_tables(spark):
    table_count = 16_000
    original_write = DataFrame.write.fget
    plans = []
    # Build three-table dependency chains off a shared root. The first table in each chain is suspended.
    tables_df = spark.range(table_count).selectExpr(
        "sha2(string(id), 256) AS qualified_name",
        "if(id % 3 = 1, 'SUSPENDED', 'ACTIVE') AS scheduling_state",
        "if(id = 0, array(), array(sha2(string(if(id % 3 = 1, 0, id - 1)), 256))) AS inputs",
    )
    tables_df = materialize(tables_df)

    def capture_plan_on_write(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(capture_plan_on_write))
        levels_df = materialize(compute_refresh_levels(tables_df))
    assert [plan for plan in plans if "Broadcast" in plan] == []
    counts_df = levels_df.groupBy(
        "refresh_level", "suspended_upstreams", "is_stalled"
    ).count()
    assert to_sorted_tuples(counts_df) == [
        (0, 0, False, 1),
        (1, 0, True, 5333),
        (2, 1, True, 5333),
        (3, 1, True, 5333),
    ]
