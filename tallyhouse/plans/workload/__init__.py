"""Operational monitoring of queries, users, optimizer insights and logins."""

from tallyhouse.plans.workload.insights import (
    insight_adoption,
    insight_details,
    insight_landscape,
    insight_pruning_payoff,
)
from tallyhouse.plans.workload.logins import login_failure_audit
from tallyhouse.plans.workload.statements import (
    query_pattern_matches,
    repeated_query_texts,
)
from tallyhouse.plans.workload.triage import query_diagnoses, query_triage_lists
from tallyhouse.plans.workload.usage import (
    user_credit_attribution,
    user_performance_summary,
    warehouse_daily_latency,
)

__all__ = [
    "insight_adoption",
    "insight_details",
    "insight_landscape",
    "insight_pruning_payoff",
    "login_failure_audit",
    "query_diagnoses",
    "query_pattern_matches",
    "query_triage_lists",
    "repeated_query_texts",
    "user_credit_attribution",
    "user_performance_summary",
    "warehouse_daily_latency",
]
