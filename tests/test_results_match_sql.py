"""Every job expressible in SQL returns the same columns, types and rows as its reference query."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import JOBS, SQL
from tallyhouse.plans.costs import sql as costs_sql
from tallyhouse.plans.layout import sql as layout_sql
from tallyhouse.plans.shop import sql as shop_sql
from tallyhouse.plans.star import sql as star_sql
from tallyhouse.session import settings
from tests.support import DATASET_CONFS, assert_matches_sql, connect_duckdb

# These jobs need a looser tolerance because Spark and DuckDB sum many large doubles in different orders.
TOLERANCES = dict.fromkeys(
    [
        "average_cost_pnl",
        "fct_corporate_actions_load",
        "margin_exposure",
        "portfolio_value_at_risk",
    ],
    1e-6,
)

DATE_RANGE_PREDICATE = (
    "start_time >= DATE '2026-04-01' AND start_time < DATE '2026-07-01'"
)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one job on small data leaves most cores idle."""

    def compare(dataset, job_name, data_dir):
        session = spark.newSession()
        with settings(session, DATASET_CONFS[dataset]):
            assert_matches_sql(
                JOBS[job_name](session, data_dir),
                SQL[job_name],
                data_dir,
                TOLERANCES.get(job_name, 1e-9),
            )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["dataset"], params["name"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(compare, *case, request.getfixturevalue(f"{case[0]}_dir"))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("dataset", DATASET_CONFS)
def test_job_matches_reference_sql(comparisons, dataset, name):
    comparisons[dataset, name].result()


def run_and_compare_with_sql(spark, data_dir, job_name, sql, *ignored_columns):
    """Compare a job with its SQL, ignoring the given columns (no single correct value), and return the full rows."""
    result = JOBS[job_name](spark, data_dir)
    assert_matches_sql(result.drop(*ignored_columns), sql, data_dir)
    return result.collect()


def assert_near_95th_percentile(estimate, values):
    values = sorted(float(value) for value in values if value is not None)
    if not values:
        assert estimate is None
    else:
        min_rank = max(1, math.floor(0.94 * len(values)))
        max_rank = math.ceil(0.96 * len(values))
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_securities_get_unique_positive_surrogate_keys(spark, data_dir):
    rows = run_and_compare_with_sql(
        spark,
        data_dir,
        "dim_security_merge",
        star_sql.SECURITIES_WITHOUT_KEYS,
        "security_key",
    )
    assert len({row.security_key for row in rows if row.security_key > 0}) == len(rows)


def test_accounts_and_users_get_unique_positive_surrogate_keys(spark, data_dir):
    sql = star_sql.ACCOUNTS_WITHOUT_KEYS
    rows = run_and_compare_with_sql(
        spark, data_dir, "dim_account_merge", sql, "account_key", "user_key"
    )
    assert len({row.account_key for row in rows if row.account_key > 0}) == len(rows)
    user_key_pairs = {(row.user_id, row.user_key) for row in rows}
    assert (
        len(user_key_pairs)
        == len({key for _, key in user_key_pairs if key > 0})
        == len({user_id for user_id, _ in user_key_pairs})
    )


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("warehouse_recommendations", costs_sql.WAREHOUSE_FINDINGS_WITHOUT_ADVICE),
        ("query_recommendations", costs_sql.QUERY_FINDINGS_WITHOUT_ADVICE),
        ("step_change_recommendations", costs_sql.STEP_CHANGES_WITHOUT_ADVICE),
    ],
    ids=["warehouses", "queries", "step_changes"],
)
def test_findings_include_advice(spark, data_dir, name, sql):
    assert all(
        row.advice
        for row in run_and_compare_with_sql(spark, data_dir, name, sql, "advice")
    )


def test_fingerprints(spark, data_dir):
    rows = run_and_compare_with_sql(
        spark,
        data_dir,
        "query_fingerprints",
        costs_sql.FINGERPRINTS_WITHOUT_P95,
        "p95_exec_s",
    )
    from_clause = f"FROM query_history WHERE {DATE_RANGE_PREDICATE} AND warehouse_size IS NOT NULL AND execution_time > 0"
    exec_seconds = dict(
        connect_duckdb(data_dir)
        .sql(f"SELECT query_hash, list(execution_time / 1000) {from_clause} GROUP BY 1")
        .fetchall()
    )
    for row in rows:
        assert_near_95th_percentile(row.p95_exec_s, exec_seconds[row.query_hash])


def test_fingerprint_trend(spark, data_dir):
    rows = run_and_compare_with_sql(
        spark,
        data_dir,
        "fingerprint_trend",
        costs_sql.FINGERPRINT_TREND_WITHOUT_P95,
        "p95_exec_s",
    )
    exec_seconds_sql = "SELECT row(query_hash, start_time::DATE), list(execution_time / 1000) FROM query_history GROUP BY 1"
    exec_seconds = dict(connect_duckdb(data_dir).sql(exec_seconds_sql).fetchall())
    for row in rows:
        assert_near_95th_percentile(
            row.p95_exec_s, exec_seconds[row.query_hash, row.run_day]
        )


def test_product_sketches(spark, data_dir):
    sql = shop_sql.PRODUCT_TICKETS_WITHOUT_SKETCHES
    rows = run_and_compare_with_sql(
        spark, data_dir, "product_ticket_sketches", sql, "p95_ticket", "approx_buyers"
    )
    exact_stats_sql = """
        SELECT row(product_sku, date_trunc('month', order_ts)::DATE), row(list(amount), count(DISTINCT customer_id))
        FROM raw_orders GROUP BY 1"""
    exact_stats = dict(connect_duckdb(data_dir).sql(exact_stats_sql).fetchall())
    for row in rows:
        amounts, buyer_count = exact_stats[row.product_sku, row.month_start]
        assert_near_95th_percentile(row.p95_ticket, amounts)
        assert abs(row.approx_buyers - buyer_count) <= max(2, buyer_count / 10)


def test_reclustered_files_are_ordered_by_day(spark, data_dir):
    rows = run_and_compare_with_sql(
        spark,
        data_dir,
        "orders_recluster",
        layout_sql.ORDERS_PER_DAY,
        "first_file",
        "last_file",
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row.order_day is not None, row.order_day)
    )
    file_numbers = [
        number for row in sorted_rows for number in (row.first_file, row.last_file)
    ]
    assert file_numbers == sorted(file_numbers)
    assert not rows or (file_numbers[0], file_numbers[-1]) == (1, 8)
