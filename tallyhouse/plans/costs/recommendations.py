"""Threshold-based cost recommendations. Each finding includes its target and the metric that triggered it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.billing import WAREHOUSE_SERVICE
from tallyhouse.functions.columns import (
    all_matching_labels,
    first_matching_label,
    holds,
    optional_isin,
    present,
    record,
    translate,
)
from tallyhouse.functions.numbers import growth_percent, sum_if
from tallyhouse.operators.changepoints import find_first_breaches
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.plans.costs import warehouses
from tallyhouse.plans.costs.fingerprints import (
    top_fingerprints_by_cost,
    compute_fingerprint_metrics,
)
from tallyhouse.plans.costs.investigation import (
    DEFAULT_ANALYSIS_CONFIG,
    CostAnalysisConfig,
)
from tallyhouse.plans.costs.services import MIN_OBJECT_DAILY_CREDITS
from tallyhouse.plans.costs.spend import MIN_DAILY_CREDITS, aggregate_daily_usage
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize

PRIORITIES = {"High": 1, "Medium": 2, "Low": 3}

# A rule is triggered when its metric exceeds the threshold.
IDLE_PCT_THRESHOLD = 30
SEVERE_IDLE_CREDITS = 25
QUEUE_PCT_THRESHOLD = 20
RESIZE_COUNT_THRESHOLD = 10
RESUMES_PER_DAY_THRESHOLD = 10
SLOWDOWN_PCT_THRESHOLD = 50
REMOTE_SPILL_GB_THRESHOLD = 1
LOCAL_SPILL_GB_THRESHOLD = 50
SCAN_RATIO_THRESHOLD = 0.8
PRUNING_PARTITIONS_THRESHOLD = 10_000

MIN_RUNS_PER_HALF = 5
MAX_REVIEWED_FINGERPRINTS = 50
MAX_REVIEWED_STEP_CHANGES = 10


@dataclass(frozen=True)
class RecommendationRule:
    """A rule defining a finding's area, trigger condition, severity, reported metric and advice."""

    area: str
    fires: Column
    severity: Column | str
    metric: Column
    advice: str


def apply_rules(
    df: DataFrame,
    target_col: str,
    rules: Sequence[RecommendationRule],
    *detail_cols: str,
) -> DataFrame:
    """Return one finding per input row and triggered rule, including any ``detail_cols`` from the row."""
    rule_structs = [
        record(
            fires=rule.fires,
            area=F.lit(rule.area),
            severity=F.lit(rule.severity),
            metric=rule.metric.cast("double"),
            advice=F.lit(rule.advice),
        )
        for rule in rules
    ]
    findings = df.select(
        F.col(target_col).alias("target"),
        *detail_cols,
        F.inline(F.array(*rule_structs)),
    ).filter("fires")
    priority = translate("severity", PRIORITIES).alias("priority")
    return findings.select(
        "area", "target", "severity", "metric", priority, *detail_cols, "advice"
    )


def warehouse_findings(
    health: DataFrame, churn: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    """Return findings for warehouses with excessive idle spend, queuing, resizes or resumes."""
    total_credits = F.col("total_credits")
    idle_credits = F.col("idle_credits")
    meets_noise_floor = total_credits >= investigation.noise_floor
    usage_rules = [
        RecommendationRule(
            "Warehouse idle",
            meets_noise_floor
            & (idle_credits * 100 > total_credits * IDLE_PCT_THRESHOLD),
            first_matching_label(
                {"High": idle_credits > SEVERE_IDLE_CREDITS}, "Medium"
            ),
            F.col("idle_pct"),
            "It is billed for hours in which almost nothing runs. Let it suspend sooner, or share a busier one.",
        ),
        RecommendationRule(
            "Queuing / overload",
            meets_noise_floor & (F.col("queue_pct") > QUEUE_PCT_THRESHOLD),
            "High",
            F.col("queue_pct"),
            "Work keeps waiting for a free slot. Add clusters for the peaks, or spread out the scheduled jobs.",
        ),
    ]
    event_rules = [
        RecommendationRule(
            "Frequent resizes",
            F.col("resizes") > RESIZE_COUNT_THRESHOLD,
            "Medium",
            F.col("resizes"),
            "No one size suits its work. Give the heavy and the light jobs a warehouse each.",
        ),
        RecommendationRule(
            "Suspend/resume churn",
            F.col("resumes_per_day") > RESUMES_PER_DAY_THRESHOLD,
            "Low",
            F.col("resumes_per_day"),
            "Every wake-up has a minimum charge and a cold cache. Group the small jobs, or suspend a little later.",
        ),
    ]
    return apply_rules(health, "warehouse_name", usage_rules).union(
        apply_rules(churn, "warehouse_name", event_rules)
    )


def slowdown_pct() -> Column:
    """Return the percent change in average runtime between halves of the range, or null if either has too few runs."""
    has_enough_runs = F.least("runs_early", "runs_late") >= MIN_RUNS_PER_HALF
    return F.when(has_enough_runs, growth_percent("avg_late_s", "avg_early_s"))


def _query_rules(investigation: CostAnalysisConfig) -> list[RecommendationRule]:
    spills_remotely = holds(F.col("gb_spill_remote") > REMOTE_SPILL_GB_THRESHOLD)
    return [
        RecommendationRule(
            "Query regression",
            slowdown_pct() > SLOWDOWN_PCT_THRESHOLD,
            "High",
            slowdown_pct(),
            "The same statement now takes much longer. Compare an early and a late run for plan or data changes.",
        ),
        RecommendationRule(
            "New expensive query",
            (F.col("runs_early") == 0)
            & (F.col("est_credits") >= max(investigation.noise_floor, 1)),
            "Medium",
            F.col("est_credits"),
            "It appeared in the second half of the range and is already costly. Find its owner and agree a budget.",
        ),
        RecommendationRule(
            "Remote spill",
            spills_remotely,
            "High",
            F.col("gb_spill_remote"),
            "It overflows both memory and local disk. Cut the rows and columns it carries, or use a larger size.",
        ),
        RecommendationRule(
            "Local spill",
            ~spills_remotely & (F.col("gb_spill_local") > LOCAL_SPILL_GB_THRESHOLD),
            "Medium",
            F.col("gb_spill_local"),
            "It overflows memory. Filter and aggregate earlier, or try the next size up.",
        ),
        RecommendationRule(
            "Poor pruning",
            (F.col("partitions_total") > PRUNING_PARTITIONS_THRESHOLD)
            & (F.col("scan_ratio") > SCAN_RATIO_THRESHOLD),
            "Medium",
            F.col("scan_ratio"),
            "It reads nearly all of a large table. Filter on bare columns, and cluster the table by the main one.",
        ),
    ]


def query_findings(
    fingerprint_metrics: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    """Return findings for query fingerprints that regressed, are new and expensive, spill or prune poorly."""
    return apply_rules(fingerprint_metrics, "query_hash", _query_rules(investigation))


def with_flags(
    fingerprint_metrics: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    """Add ``slowdown_pct`` and a ``flags`` column listing the areas of the rules each fingerprint triggers."""
    flags = all_matching_labels(
        {rule.area: rule.fires for rule in _query_rules(investigation)}
    )
    return fingerprint_metrics.withColumns(
        {"slowdown_pct": slowdown_pct(), "flags": flags}
    )


def step_change_series(
    usage: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    """Build daily credit time series for each ``service`` and each ``reclustered`` table, labelled by ``family``."""
    is_reclustering = F.col("service_type") == "AUTO_CLUSTERING"
    series_keys = F.array(
        record(family=F.lit("service"), name=F.col("service_type")),
        record(
            family=F.lit("reclustered"),
            name=F.when(is_reclustering, F.col("entity_name")),
        ),
    )
    filtered_usage = usage.filter(optional_isin("service_type", investigation.services))
    exploded_usage = filtered_usage.select(
        F.inline(series_keys), "day", "credits"
    ).filter(present("name"))
    return exploded_usage.groupBy("family", "name", "day").agg(
        F.sum("credits").alias("credits")
    )


def step_change_findings(
    series: DataFrame,
    investigation: CostAnalysisConfig,
    top_n: int | None = MAX_REVIEWED_STEP_CHANGES,
) -> DataFrame:
    """Return findings for each family's ``top_n`` step changes by percent increase, or all if ``top_n`` is None.

    Warehouse metering produces no findings here because the warehouse rules cover it.
    """
    is_service = F.col("family") == "service"
    min_baseline = F.when(is_service, MIN_DAILY_CREDITS).otherwise(
        MIN_OBJECT_DAILY_CREDITS
    )
    breaches = find_first_breaches(
        series, "family", "name", "credits", investigation.start, min_baseline
    )
    top_breaches = (
        top_n_per_group(breaches, ["family"], [F.desc("pct_jump"), "name"], top_n)
        if top_n
        else breaches
    )
    total_spend = series.groupBy("family", "name").agg(
        sum_if(F.col("day") >= investigation.start, "credits").alias("spent")
    )
    rules = [
        RecommendationRule(
            "Runaway auto-clustering",
            ~is_service & (F.col("spent") >= max(investigation.noise_floor, 1)),
            "High",
            F.col("pct_jump"),
            "Writes keep undoing this table's order. Load it sorted and in larger batches, or give up the key.",
        ),
        RecommendationRule(
            "Service cost step-change",
            is_service & (F.col("name") != WAREHOUSE_SERVICE),
            "Medium",
            F.col("pct_jump"),
            "Find the service's object that began to climb on this date, and what was deployed then.",
        ),
    ]
    return apply_rules(
        top_breaches.join(total_spend, ["family", "name"]),
        "name",
        rules,
        "change_date",
        "baseline",
        "observed",
    )


def warehouse_recommendations(
    spark: SparkSession,
    data_dir: str,
    investigation: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
) -> DataFrame:
    """Return prioritised findings for warehouses that are idle, overloaded, or frequently resized or resumed."""
    account_log = read_table(spark, data_dir, "account_log")
    health = warehouses.health(
        read_table(spark, data_dir, "metering_history"), account_log, investigation
    )
    churn = warehouses.compute_event_churn(
        warehouses.get_completed_events(account_log, investigation), investigation
    )
    return warehouse_findings(health, churn, investigation)


def query_recommendations(
    spark: SparkSession,
    data_dir: str,
    investigation: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
) -> DataFrame:
    """Flag the most expensive query fingerprints that regressed, are new, spill or prune poorly."""
    top_fingerprints = top_fingerprints_by_cost(
        compute_fingerprint_metrics(
            read_table(spark, data_dir, "query_history"), investigation
        ),
        MAX_REVIEWED_FINGERPRINTS,
    )
    return query_findings(top_fingerprints, investigation).drop("priority")


def step_change_recommendations(
    spark: SparkSession,
    data_dir: str,
    investigation: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
) -> DataFrame:
    """Return findings for runaway auto-clustering and step increases in service cost."""
    usage = aggregate_daily_usage(
        read_table(spark, data_dir, "metering_history"), investigation
    )
    series = materialize(step_change_series(usage, investigation))
    return step_change_findings(series, investigation).drop("metric", "priority")
