"""Render the cost analysis as a Markdown briefing and a short answer for each question intent.

Each analysis contributes findings to a topic, weighted by impact. All findings are persisted. Each topic displays its
highest-weighted findings, plus the total count if the list is truncated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    ColumnOrName,
    column,
    present,
    record,
    translate,
)
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.operators.reshape import union_all, with_placeholder_rows
from tallyhouse.plans.costs import recommendations as rules
from tallyhouse.plans.costs import services, spend
from tallyhouse.plans.costs.intents import (
    FALLBACK_INTENT,
    INTENT_KEYWORDS,
    route_questions,
)
from tallyhouse.plans.costs.investigation import (
    DEFAULT_ANALYSIS_CONFIG,
    CostAnalysisConfig,
)
from tallyhouse.plans.costs.report import Evidence
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize, resolve_output_dir
from tallyhouse.sources.stored import write_tables

LINES_PER_TOPIC = 5

# Topic -> (heading, fallback text when there are no findings), in briefing order.
TOPICS = {
    "why": ("Totals", "Nothing was billed in either period."),
    "services": ("Costliest services", "No service is above the noise floor."),
    "warehouses": ("Costliest warehouses", "No warehouse is above the noise floor."),
    "when": (
        "When spend stepped up",
        "No series broke above its baseline, so any growth was gradual.",
    ),
    "slow": ("Queries that slowed down", "No query shape became much slower."),
    "fix": ("What to fix first", "No rule fired."),
    "idle": ("Idle warehouses", "No warehouse spends much of its time idle."),
    "queue": ("Queuing", "No warehouse keeps its queries waiting."),
    "spill": ("Spilling queries", "No query shape spills much."),
    "clustering": ("Automatic clustering", "No notable spend."),
    "materialized_views": ("Materialized views", "No notable spend."),
    "ingest": ("Continuous loading", "No notable spend."),
    "search_optimization": ("Search optimization", "No notable spend."),
    "tasks": ("Serverless tasks", "No notable spend."),
    "acceleration": ("Query acceleration", "No notable spend."),
    "replication": ("Replication", "No notable spend."),
    "transfer": ("Data transfer", "No data was transferred."),
    FALLBACK_INTENT: (
        "What you can ask about",
        ", ".join(keywords[0] for keywords in INTENT_KEYWORDS.values()),
    ),
}
_TOPIC_OF_SERVICE = {
    "AUTO_CLUSTERING": "clustering",
    "MATERIALIZED_VIEW": "materialized_views",
    "PIPE": "ingest",
    "SEARCH_OPTIMIZATION": "search_optimization",
    "SERVERLESS_TASK": "tasks",
    "QUERY_ACCELERATION": "acceleration",
    "REPLICATION": "replication",
}


def _digest_line(
    topic: Column | str,
    weight: ColumnOrName,
    text: Column,
    condition: Column | None = None,
) -> Column:
    topic_expr = F.lit(topic) if condition is None else F.when(condition, topic)
    return record(topic=topic_expr, weight=column(weight).cast("double"), text=text)


def _lines(df: DataFrame, *lines: Column) -> DataFrame:
    return df.select(F.inline(F.array(*lines))).filter(present("topic"))


def _format_text(template: str, *values: ColumnOrName) -> Column:
    return F.format_string(template, *values)


def _spend_lines(comparison: DataFrame) -> DataFrame:
    amounts = {
        name: F.col(f"credits_{name}").cast("double")
        for name in ("current", "prior", "delta")
    }
    scope = F.col("scope")
    max_weight = F.lit(float("inf"))
    change_text = F.when(
        present("pct_change"), _format_text("%+.1f%%", "pct_change")
    ).otherwise("nothing to compare with")
    total_text = _format_text(
        "**%,.1f credits**, against %,.1f in the period before (%s)",
        "current",
        "prior",
        change_text,
    )
    subject_text = _format_text(
        "`%s`: %,.1f credits (%+,.1f)", "subject", "current", "delta"
    )
    increase_text = _format_text(
        "%s `%s` added %,.1f credits", F.initcap("scope"), "subject", "delta"
    )
    return _lines(
        comparison.withColumns(amounts),
        _digest_line("why", max_weight, total_text, scope == "TOTAL"),
        _digest_line(
            "why", "delta", increase_text, (scope != "TOTAL") & (F.col("delta") > 0)
        ),
        _digest_line(
            translate(scope, {"SERVICE": "services", "WAREHOUSE": "warehouses"}),
            "current",
            subject_text,
        ),
        _digest_line(
            translate("subject", _TOPIC_OF_SERVICE),
            max_weight,
            subject_text,
            scope == "SERVICE",
        ),
    )


def _warehouse_lines(health: DataFrame, config: CostAnalysisConfig) -> DataFrame:
    idle_credits = F.col("idle_credits").cast("double")
    idle_text = _format_text(
        "`%s`: %,.1f credits (%.0f%%) while idle",
        "warehouse_name",
        idle_credits,
        "idle_pct",
    )
    queue_text = _format_text(
        "`%s`: queued load is %.0f%% of running load", "warehouse_name", "queue_pct"
    )
    return _lines(
        health.filter(F.col("total_credits") >= config.noise_floor),
        _digest_line(
            "idle",
            idle_credits,
            idle_text,
            F.col("idle_pct") > rules.IDLE_PCT_THRESHOLD,
        ),
        _digest_line(
            "queue",
            "queue_pct",
            queue_text,
            F.col("queue_pct") > rules.QUEUE_PCT_THRESHOLD,
        ),
    )


def _fingerprint_lines(fingerprints: DataFrame) -> DataFrame:
    slowdown_pct = rules.slowdown_pct()
    remote_gb = F.col("gb_spill_remote")
    local_gb = F.col("gb_spill_local")
    query_label = F.concat_ws(
        " on ", _format_text("`%s`", "query_hash"), "warehouse_name"
    )
    slowdown_text = _format_text(
        "%s: from %.1f s to %.1f s (%+.0f%%)",
        query_label,
        "avg_early_s",
        "avg_late_s",
        slowdown_pct,
    )
    seconds_lost = (F.col("avg_late_s") - F.col("avg_early_s")) * F.col("runs_late")
    spill_text = _format_text(
        "%s: %.1f GB remote, %.1f GB local", query_label, remote_gb, local_gb
    )
    return _lines(
        fingerprints.fillna(0.0, ["gb_spill_remote", "gb_spill_local"]),
        _digest_line(
            "slow",
            seconds_lost,
            slowdown_text,
            slowdown_pct > rules.SLOWDOWN_PCT_THRESHOLD,
        ),
        _digest_line(
            "spill",
            remote_gb,
            spill_text,
            (remote_gb > rules.REMOTE_SPILL_GB_THRESHOLD)
            | (local_gb > rules.LOCAL_SPILL_GB_THRESHOLD),
        ),
    )


def _recommendation_lines(evidence: Evidence) -> DataFrame:
    """Build recommendation lines, weighted first by severity and then by the target's credit spend."""
    spend_dfs = [
        evidence.health.select("warehouse_name", "total_credits"),
        evidence.shapes.select("query_hash", "est_credits"),
        evidence.step_series.filter(
            F.col("day") >= evidence.investigation.start
        ).select("name", "credits"),
    ]
    spend_by_target = (
        union_all(df.toDF("target", "credits") for df in spend_dfs)
        .groupBy("target")
        .sum("credits")
    )
    findings = evidence.findings(shortlisted=False).join(
        spend_by_target.toDF("target", "credits"), "target", "left"
    )
    credits = F.abs(zero_if_null("credits")).cast("double")
    recommendation_text = _format_text(
        "**%s** (%s) `%s`: %s", "area", "severity", "target", "advice"
    )
    return _lines(
        findings,
        _digest_line(
            "fix", credits / (1 + credits) - F.col("priority"), recommendation_text
        ),
    )


def all_findings(evidence: Evidence) -> DataFrame:
    """Return the ``topic``, ``weight`` and ``text`` of every finding."""
    config = evidence.investigation
    change_date = F.col("change_date").cast("string")
    step_text = _format_text(
        "`%s`: from %.2f to %.2f credits a day on %s",
        "subject",
        "baseline",
        "observed",
        change_date,
    )
    spend_text = _format_text(
        "`%s`: %,.2f credits", "object_name", F.col("credits").cast("double")
    )
    route_text = _format_text(
        "%s: %,.3f TB", F.coalesce("route", F.lit("unknown route")), "route_tb"
    )
    routes = (
        services.transfers(evidence.account_log, config)
        .select("route", "route_tb")
        .distinct()
    )
    return union_all(
        [
            _spend_lines(evidence.comparison()),
            _warehouse_lines(evidence.health, config),
            _fingerprint_lines(evidence.shapes),
            _lines(
                spend.changepoints(evidence.scoped, config),
                _digest_line("when", F.col("observed") - F.col("baseline"), step_text),
            ),
            _recommendation_lines(evidence),
            _lines(
                services.compute_object_spend(evidence.serverless, config),
                _digest_line(
                    translate("service_type", _TOPIC_OF_SERVICE),
                    "credits",
                    F.concat_ws(", climbing since ", spend_text, change_date),
                ),
            ),
            _lines(
                routes.filter(present("route_tb")),
                _digest_line("transfer", "route_tb", route_text),
            ),
        ]
    )


def build_digest(findings: DataFrame, lines_per_topic: int) -> DataFrame:
    """Return one row per topic, with its ``title`` and its highest-weighted findings as ``markdown``."""
    top_findings = top_n_per_group(
        findings, ["topic"], [F.desc("weight"), "text"], lines_per_topic
    )
    with_counts = top_findings.unionByName(
        findings.groupBy("topic").count(), allowMissingColumns=True
    )
    bullets = F.sort_array(
        F.collect_list(record(rank=F.col("rank"), text=F.concat(F.lit("- "), "text")))
    ).text
    footer = F.when(
        F.max("count") > lines_per_topic,
        _format_text(f"\n*Showing {lines_per_topic} of %,d.*", F.max("count")),
    )
    fallback_text = translate(
        "topic", {topic: fallback for topic, (_, fallback) in TOPICS.items()}
    )
    title = translate(
        "topic", {topic: heading for topic, (heading, _) in TOPICS.items()}
    ).alias("title")
    markdown = F.coalesce(
        F.nullif(F.concat_ws("\n", bullets, footer), F.lit("")), fallback_text
    ).alias("markdown")
    return (
        with_placeholder_rows(with_counts, topic=TOPICS)
        .groupBy("topic")
        .agg(title, markdown)
    )


def briefing(answers: DataFrame, config: CostAnalysisConfig) -> DataFrame:
    """Combine all topics into one Markdown document, returned as a single row with the topic ``briefing``."""
    title = f"Cost briefing, {config.start} to {config.end}"
    section = record(
        place=F.array_position(F.lit(list(TOPICS)), F.col("topic")),
        text=_format_text("## %s\n\n%s", "title", "markdown"),
    )
    document = F.concat_ws(
        "\n\n", F.lit(f"# {title}"), F.sort_array(F.collect_list(section)).text
    )
    return answers.agg(
        F.lit("briefing").alias("topic"),
        F.lit(title).alias("title"),
        document.alias("markdown"),
    )


def findings_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
    lines_per_topic: int = LINES_PER_TOPIC,
) -> DataFrame:
    """Compile the cost analysis into one Markdown briefing, plus a short answer for each question intent.

    All findings, including those not displayed, are written to the ``all_findings`` table.
    """
    output_path = resolve_output_dir(spark, output_dir)
    evidence = Evidence.gather(spark, data_dir, config)
    findings = write_tables(output_path, all_findings=all_findings(evidence))[
        "all_findings"
    ]
    answers = materialize(build_digest(findings, lines_per_topic))
    return write_tables(
        output_path, findings_digest=briefing(answers, config).union(answers)
    )["findings_digest"]


def cost_question_answers(
    spark: SparkSession,
    data_dir: str,
    config: CostAnalysisConfig = DEFAULT_ANALYSIS_CONFIG,
    lines_per_topic: int = LINES_PER_TOPIC,
) -> DataFrame:
    """Answer each free-text cost question with the findings for its intent."""
    answers = build_digest(
        materialize(all_findings(Evidence.gather(spark, data_dir, config))),
        lines_per_topic,
    )
    # Safe to broadcast: one short row per topic, and the list of topics is fixed.
    answers_by_intent = F.broadcast(
        answers.select(
            F.col("topic").alias("intent"), F.col("markdown").alias("answer")
        )
    )
    questions = route_questions(read_table(spark, data_dir, "raw_payloads"))
    return questions.join(answers_by_intent, "intent").select(
        *questions.columns, "answer"
    )
