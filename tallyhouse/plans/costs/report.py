"""End-to-end cost analysis report."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label
from tallyhouse.functions.dates import in_time_range
from tallyhouse.functions.numbers import growth_percent, sum_if
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.costs import (
    fingerprints,
    recommendations,
    services,
    spend,
    warehouses,
)
from tallyhouse.plans.costs.investigation import (
    DEFAULT_ANALYSIS_CONFIG,
    CostAnalysisConfig,
)
from tallyhouse.sources.exports import export_csv
from tallyhouse.sources.raw import read_validated_tables
from tallyhouse.sources.scratch import materialize_all, resolve_output_dir

# Limit the freshness check to the last few days, which allows for late-arriving billing data.
FRESHNESS_LOOKBACK = timedelta(days=3)


@dataclass(frozen=True)
class Evidence:
    """Source tables and small materialized aggregates shared by the cost analyses."""

    investigation: CostAnalysisConfig
    metering: DataFrame
    account_log: DataFrame
    query_history: DataFrame
    health: DataFrame
    churn: DataFrame
    shapes: DataFrame
    scoped: DataFrame
    serverless: DataFrame
    step_series: DataFrame

    @classmethod
    def gather(
        cls, spark: SparkSession, data_dir: str, investigation: CostAnalysisConfig
    ) -> "Evidence":
        """Read and validate the three source tables, then materialize their aggregates concurrently."""
        sources = read_validated_tables(
            spark, data_dir, "metering_history", "account_log", "query_history"
        )
        metering, account_log, query_history = sources
        usage, *summaries = materialize_all(
            spend.aggregate_daily_usage(metering, investigation),
            warehouses.health(metering, account_log, investigation),
            warehouses.compute_event_churn(
                warehouses.get_completed_events(account_log, investigation),
                investigation,
            ),
            fingerprints.compute_fingerprint_metrics(query_history, investigation),
        )
        daily_series = materialize_all(
            spend.credits_by_scope(usage, investigation),
            services.serverless_usage(usage, investigation),
            recommendations.step_change_series(usage, investigation),
        )
        return cls(investigation, *sources, *summaries, *daily_series)

    def comparison(self) -> DataFrame:
        """Compare each subject's credits in the current and prior periods."""
        return spend.compare_periods(self.scoped, self.investigation)

    def findings(self, shortlisted: bool = True) -> DataFrame:
        """Return findings from all rules. If ``shortlisted``, check only the top fingerprints and step changes."""
        fingerprint_metrics = (
            fingerprints.top_fingerprints_by_cost(
                self.shapes, recommendations.MAX_REVIEWED_FINGERPRINTS
            )
            if shortlisted
            else self.shapes
        )
        max_step_changes = (
            recommendations.MAX_REVIEWED_STEP_CHANGES if shortlisted else None
        )
        warehouse_findings = recommendations.warehouse_findings(
            self.health, self.churn, self.investigation
        )
        query_findings = recommendations.query_findings(
            fingerprint_metrics, self.investigation
        )
        step_change_findings = recommendations.step_change_findings(
            self.step_series, self.investigation, max_step_changes
        )
        return union_all(
            [
                warehouse_findings,
                query_findings,
                step_change_findings.select(*query_findings.columns),
            ]
        )


def verdict(
    comparison: DataFrame, metering: DataFrame, investigation: CostAnalysisConfig
) -> DataFrame:
    """Return one row with the change in spend, the top service and warehouse by increase, and data freshness."""
    recent_end_times = metering.filter(
        in_time_range("start_time", investigation.stop - FRESHNESS_LOOKBACK, None)
    ).select("end_time")
    current, prior, delta = [
        sum_if(F.col("scope") == "TOTAL", col_name)
        for col_name in ("credits_current", "credits_prior", "credits_delta")
    ]

    def get_top_contributor(scope: str) -> Column:
        has_increased = (F.col("scope") == scope) & (F.col("credits_delta") > 0)
        return F.min_by(
            "subject",
            F.when(has_increased, F.struct(-F.col("credits_delta"), "subject")),
        )

    direction = first_matching_label(
        {"NO_PRIOR": prior <= 0, "UP": delta > 0, "DOWN": delta < 0}, "FLAT"
    )
    return comparison.unionByName(
        recent_end_times.agg(F.max("end_time").alias("end_time")),
        allowMissingColumns=True,
    ).agg(
        current.alias("credits_current"),
        prior.alias("credits_prior"),
        delta.alias("credits_delta"),
        growth_percent(current, prior).alias("pct_change"),
        direction.alias("verdict"),
        get_top_contributor("SERVICE").alias("top_service"),
        get_top_contributor("WAREHOUSE").alias("top_warehouse"),
        F.max("end_time").alias("latest_record"),
    )


def cost_forensics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    investigation: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
) -> DataFrame:
    """Run every cost analysis for one date range, export each as CSV, and return a one-row spend summary."""
    inputs = Evidence.gather(spark, data_dir, investigation)
    output_path = resolve_output_dir(spark, output_dir)
    granularities = [investigation.granularity]
    findings = inputs.findings().orderBy("priority", "area", "target")
    top_serverless_objects = services.top_objects_by_cost(
        inputs.serverless, investigation
    )
    credit_trend = spend.trend(inputs.scoped, investigation, granularities)
    load_trend = warehouses.load_trend(inputs.account_log, investigation, granularities)
    unbounded_tables = {
        "serverless_spend": top_serverless_objects.orderBy(
            "service_type", "spend_rank"
        ),
        "changepoints": spend.changepoints(inputs.scoped, investigation).orderBy(
            "scope", "subject"
        ),
        "period_rankings": spend.rank_changes(inputs.comparison()).orderBy(
            "scope", "delta_rank"
        ),
        "credit_trend": credit_trend.orderBy("scope", "subject", "bucket_start"),
        "load_trend": load_trend.orderBy("warehouse_name", "bucket_start"),
        "warehouse_health": inputs.health.orderBy("warehouse_name"),
        "warehouse_churn": inputs.churn.orderBy("warehouse_name"),
        "transfers": services.transfers(inputs.account_log, investigation).orderBy(
            "route", "transfer_day"
        ),
    }
    top_n_tables = {
        "query_fingerprints": recommendations.with_flags(
            fingerprints.top_fingerprints_by_cost(inputs.shapes), investigation
        ),
        "database_compute": fingerprints.top_databases_by_cost(
            inputs.query_history, investigation
        ),
    }
    export_csv(
        f"{output_path}/cost_report",
        unbounded_tables,
        {"recommendations": findings} | top_n_tables,
    )
    return verdict(inputs.comparison(), inputs.metering, investigation)
