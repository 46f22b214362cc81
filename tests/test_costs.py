import csv
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import costs, workload
from tallyhouse.plans.costs.intents import FALLBACK_INTENT, INTENT_KEYWORDS
from tallyhouse.plans.costs.investigation import CostAnalysisConfig
from tallyhouse.sources.exports import export_csv, get_latest_export
from tallyhouse.sources.raw import SourceError
from tallyhouse.sources.stored import FORMAT_OPTIONS
from tests.support import (
    connect_duckdb,
    append_raw_rows,
    records,
    stored,
    to_sorted_tuples,
)

METERING_COLUMNS = "service_type entity_name start_time credits_used"
SINGLE_FILE_EXPORTS = ("recommendations", "query_fingerprints", "database_compute")


def get_export_path(output_dir, name):
    [pointer] = Path(output_dir).glob("*/LATEST")
    return pointer.with_name(pointer.read_text()) / (
        f"{name}.csv" if name in SINGLE_FILE_EXPORTS else name
    )


def read_export(output_dir, name):
    """Read an export with the standard library CSV reader, as a non-Spark consumer would."""
    path, rows = get_export_path(output_dir, name), []
    for part in (
        [path] if name in SINGLE_FILE_EXPORTS else sorted(path.glob("part-*.csv"))
    ):
        with part.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def build_daily_credits(name, *credits):
    """Build a warehouse's daily metering rows, starting 14 days before April and skipping zero-credit days."""
    start = datetime(2026, 3, 18)
    return [
        ("WAREHOUSE_METERING", name, start + timedelta(days=n), value)
        for n, value in enumerate(credits)
        if value
    ]


def test_analysis_config_derives_periods_and_validates_arguments():
    config = CostAnalysisConfig(date(2026, 6, 1), date(2026, 6, 7))
    assert (config.days, config.prior_start, config.midpoint) == (
        7,
        date(2026, 5, 25),
        date(2026, 6, 4),
    )
    with pytest.raises(ValueError, match="before it starts"):
        CostAnalysisConfig(date(2026, 6, 2), date(2026, 6, 1))
    with pytest.raises(ValueError, match="granularity"):
        CostAnalysisConfig(granularity="hour")


def test_changepoint_detection_at_threshold_boundaries(spark, inbox):
    series = [
        *build_daily_credits("exactly_half_more", *[0.3] * 14, 0.45),
        *build_daily_credits("just_over", *[0.3] * 14, 0.450001),
        *build_daily_credits("too_small", *[0.2] * 14, 9),
        *build_daily_credits("mostly_absent", *[0] * 8, *[5] * 6, 50),
        *build_daily_credits("by_deviation", *[10, 11] * 7, 10, 12),
    ]
    changepoints_df = costs.cost_changepoints(
        spark,
        append_raw_rows(inbox, "metering_history", records(METERING_COLUMNS, *series)),
    )
    assert to_sorted_tuples(
        changepoints_df.filter("scope = 'WAREHOUSE'"),
        "subject",
        "change_date",
        "baseline",
        "zscore",
    ) == [
        ("by_deviation", date(2026, 4, 2), 10, pytest.approx(3.873, abs=1e-3)),
        ("just_over", date(2026, 4, 1), 0.3, None),
    ]


def test_report_exports_configured_scope_and_rerun_replaces_it(
    spark, sample_dir, output
):
    costs.cost_forensics_report(spark, sample_dir, output)
    findings = [
        (row["priority"], row["area"]) for row in read_export(output, "recommendations")
    ]
    rule_jobs = (
        costs.warehouse_recommendations,
        costs.query_recommendations,
        costs.step_change_recommendations,
    )
    assert findings == sorted(findings)
    assert len(findings) == sum(job(spark, sample_dir).count() for job in rule_jobs)
    for name in (
        "period_rankings",
        "changepoints",
        "query_fingerprints",
        "database_compute",
        "transfers",
    ):
        export_df = spark.read.csv(
            str(get_export_path(output, name)), **FORMAT_OPTIONS["csv"]
        )
        assert len(read_export(output, name)) == export_df.count() > 0
    assert any(row["flags"] for row in read_export(output, "query_fingerprints"))

    warehouse = read_export(output, "warehouse_health")[0]["warehouse_name"]
    filtered_config = CostAnalysisConfig(
        date(2026, 6, 1), date(2026, 6, 30), "week", Decimal(0), [warehouse], ["PIPE"]
    )
    summary = costs.cost_forensics_report(
        spark, sample_dir, output, filtered_config
    ).first()
    trend = read_export(output, "credit_trend")
    assert {(row["granularity"], row["subject"]) for row in trend} == {
        ("WEEK", s) for s in ("TOTAL ACCOUNT", "PIPE", warehouse)
    }
    assert summary.credits_current == sum(
        Decimal(row["credits"]) for row in trend if row["subject"] == "PIPE"
    )
    assert {row["service_type"] for row in read_export(output, "serverless_spend")} == {
        "PIPE"
    }
    assert len(read_export(output, "warehouse_health")) == 1
    assert (
        len(
            list(Path(get_latest_export(spark, f"{output}/cost_report")).glob("[a-z]*"))
        )
        == 11
    )


def test_source_with_missing_columns_is_rejected(spark, tmp_path):
    pq.write_table(
        pa.table({"service_type": ["PIPE"]}), tmp_path / "metering_history.parquet"
    )
    with pytest.raises(SourceError, match="lacks the columns entity_name, start_time"):
        costs.cost_forensics_report(spark, str(tmp_path))


def test_digest_covers_every_intent_and_reports_total_credits(spark, data_dir):
    topics = {
        topic: markdown
        for topic, _, markdown in costs.findings_digest(spark, data_dir).collect()
    }
    briefing = topics.pop("briefing")
    assert {*INTENT_KEYWORDS, FALLBACK_INTENT} <= set(topics)
    assert all(answer and answer in briefing for answer in topics.values())
    assert briefing.startswith("# Cost briefing, 2026-04-01 to 2026-06-30\n\n## Totals")
    assert "null" not in briefing
    total_sql = "SELECT sum(credits_used) FROM metering_history WHERE date_trunc('quarter', start_time) = '2026-04-01'"
    [(total,)] = connect_duckdb(data_dir).sql(total_sql).fetchall()
    assert topics["why"].startswith(
        f"- **{total:,.1f} credits**" if total else "Nothing was billed"
    )


def test_questions_are_answered_by_routed_intent(spark, tiny_dir):
    answers = costs.cost_question_answers(spark, tiny_dir).collect()
    assert sorted((row.payload_id, row.intent) for row in answers) == to_sorted_tuples(
        costs.cost_question_routing(spark, tiny_dir)
    )
    assert len({(row.intent, row.answer) for row in answers if row.answer}) == len(
        {row.intent for row in answers}
    )


def test_exports_only_latest_completed_events(spark, inbox, output):
    def build_event(minute, state):
        details = {
            "event_name": "resume_warehouse",
            "event_state": state,
            "cluster_number": minute,
        }
        return "EVENT", "W", datetime(2026, 5, 1) + timedelta(minutes=minute), details

    events = [
        *(build_event(minute, None) for minute in range(510)),
        build_event(999, "Started"),
    ]
    append_raw_rows(
        inbox,
        "account_log",
        records("record_type entity_name logged_at wh_event", *events),
    )
    assert to_sorted_tuples(
        costs.warehouse_event_churn(spark, inbox, output), "resumes"
    ) == [(510,)]
    assert sorted(
        int(row["cluster_number"]) for row in read_export(output, "warehouse_events")
    ) == list(range(10, 510))


def test_events_are_exported_in_parallel_and_smaller_rerun_leaves_no_stale_rows(
    spark, inbox, output, as_if_large
):
    # The synthetic event reason contains characters that require CSV quoting.
    details = {"event_name": "resume_warehouse", "event_reason": ' a,"b"\nc → é'}
    events = [
        ("EVENT", f"W{n:02d}", datetime(2026, 5, 1 + n), details) for n in range(30)
    ]
    append_raw_rows(
        inbox,
        "account_log",
        records("record_type entity_name logged_at wh_event", *events),
    )
    for days in (30, 1):
        costs.warehouse_event_churn(
            spark,
            inbox,
            output,
            CostAnalysisConfig(date(2026, 5, 1), date(2026, 5, days)),
        )
        export_dir = get_export_path(output, "warehouse_events")
        assert (len(list(export_dir.glob("part-*.csv"))) > 1) == (days > 1)
        rows = [
            (row["warehouse_name"], row["event_reason"])
            for row in read_export(output, "warehouse_events")
        ]
        assert rows == [(f"W{n:02d}", details["event_reason"]) for n in range(days)]
        assert spark.read.csv(str(export_dir), **FORMAT_OPTIONS["csv"]).count() == days


def test_failed_export_leaves_previous_export_intact(spark, output):
    export_csv(f"{output}/report", {"first": spark.range(2), "second": spark.range(3)})
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.sql("SELECT int(raise_error('stopped'))")
        export_csv(f"{output}/report", {"first": spark.range(9), "second": failing_df})
    assert [len(read_export(output, name)) for name in ("first", "second")] == [2, 3]
    assert [
        path.name for path in Path(output, "report").iterdir() if path.is_dir()
    ] == ["000001"]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (costs.cost_forensics_report, "recommendations"),
        (costs.warehouse_event_churn, "warehouse_events"),
    ],
)
def test_exports_support_hadoop_filesystem_uris(spark, tiny_dir, tmp_path, job, name):
    mount = name.replace("_", "-")
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./reports", tmp_path.as_uri()
    )
    job(spark, tiny_dir, f"viewfs://{mount}/reports/output")
    assert read_export(tmp_path / "output", name)


def test_pivot_has_one_column_per_service(spark, inbox, output):
    services = {"PIPE": 1, "pipe": 2, "A.I `x`": 4, "usage date": 8}
    append_raw_rows(
        inbox,
        "metering_history",
        records(
            METERING_COLUMNS,
            *[(name, None, "2026-01-01", n) for name, n in services.items()],
        ),
    )
    assert to_sorted_tuples(
        costs.credits_service_pivot(spark, inbox, output),
        "pipe",
        "other_services",
        "total_credits",
    ) == [(1, 14, 15)]
    pivot_df = stored(spark, output, "credits_by_service").drop("usage_date")
    assert pivot_df.first().asDict() == {
        "pipe": 1,
        "pipe_": 2,
        "a_i__x_": 4,
        "usage_date_": 8,
    }


def test_fingerprint_trends_roll_up_by_month(spark, tiny_dir):
    daily, monthly = (
        costs.fingerprint_trend(spark, tiny_dir, granularity=grain).collect()
        for grain in ("day", "month")
    )
    assert {row.run_day.day for row in monthly} == {1}
    assert sum(row.runs for row in monthly) == sum(row.runs for row in daily)


def test_patterns_match_full_query_text_and_diagnoses_filter_by_query_id(spark, inbox):
    texts = ["SELECT *\nFROM t", " select * from t", "a\\b", "É", None]
    rows = [(str(n), text, 20_000, 7, 8) for n, text in enumerate(texts)]
    append_raw_rows(
        inbox,
        "query_history",
        records(
            "query_id query_text execution_time partitions_scanned partitions_total",
            *rows,
        ),
    )
    patterns = {"star": "Select *%", "slash": "_\\_", "accent": "é", "any": "%"}
    matches = workload.query_pattern_matches(spark, inbox, patterns)
    assert to_sorted_tuples(matches, "pattern_name", "queries") == [
        ("any", 4),
        ("slash", 1),
        ("star", 1),
    ]
    assert to_sorted_tuples(
        workload.query_diagnoses(spark, inbox, "3"),
        "execution_s",
        "pct_scanned",
        "symptoms",
    ) == [(20, 87.5, "slow")]


def test_pivot_supports_more_than_1000_services(spark, inbox, output):
    append_raw_rows(
        inbox,
        "metering_history",
        records(
            METERING_COLUMNS, *[(f"S{n}", None, "2026-01-01", 1) for n in range(1001)]
        ),
    )
    assert to_sorted_tuples(
        costs.credits_service_pivot(spark, inbox, output), "other_services"
    ) == [(1001,)]
    assert stored(spark, output, "credits_by_service").first()[1:] == (1,) * 1001


def test_digest_stores_all_findings_and_shows_top_n_by_cost(spark, inbox, output):
    idle_metering = [
        ("WAREHOUSE_METERING", f"W{n}", "2026-05-01", 30 + n) for n in range(7)
    ]
    append_raw_rows(
        inbox, "metering_history", records(METERING_COLUMNS, *idle_metering)
    )
    loads = [("LOAD", f"W{n}", "2026-05-01", {"avg_running": 0}) for n in range(7)]
    append_raw_rows(
        append_raw_rows(inbox, "query_history", []),
        "account_log",
        records("record_type entity_name logged_at wh_load", *loads),
    )
    [(recommendations,)] = to_sorted_tuples(
        costs.findings_digest(spark, inbox, output, lines_per_topic=2).filter(
            "topic = 'fix'"
        ),
        "markdown",
    )
    assert recommendations.split("`")[1::2] == ["W6", "W5"]
    assert recommendations.endswith("*Showing 2 of 7.*")
    assert stored(spark, output, "all_findings").filter("topic = 'fix'").count() == 7
