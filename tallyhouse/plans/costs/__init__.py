"""Cost forensics: credit attribution, changepoint detection and optimization recommendations."""

from tallyhouse.plans.costs.digest import cost_question_answers, findings_digest
from tallyhouse.plans.costs.fingerprints import (
    compute_by_database,
    fingerprint_trend,
    query_fingerprints,
)
from tallyhouse.plans.costs.intents import cost_question_routing
from tallyhouse.plans.costs.recommendations import (
    query_recommendations,
    step_change_recommendations,
    warehouse_recommendations,
)
from tallyhouse.plans.costs.report import cost_forensics_report
from tallyhouse.plans.costs.services import (
    credits_service_pivot,
    ingest_and_replication_daily,
    serverless_spend,
    transfer_by_route,
)
from tallyhouse.plans.costs.spend import (
    cost_changepoints,
    credit_period_comparison,
    credit_trend,
)
from tallyhouse.plans.costs.storage import cost_summary_30d, table_storage_review
from tallyhouse.plans.costs.warehouses import (
    cloud_services_alerts,
    idle_warehouse_settings,
    warehouse_credit_summary,
    warehouse_event_churn,
    warehouse_health,
    warehouse_load_trend,
)

__all__ = [
    "cloud_services_alerts",
    "compute_by_database",
    "cost_changepoints",
    "cost_forensics_report",
    "cost_question_answers",
    "cost_question_routing",
    "cost_summary_30d",
    "credit_period_comparison",
    "credit_trend",
    "credits_service_pivot",
    "findings_digest",
    "fingerprint_trend",
    "idle_warehouse_settings",
    "ingest_and_replication_daily",
    "query_fingerprints",
    "query_recommendations",
    "serverless_spend",
    "step_change_recommendations",
    "table_storage_review",
    "transfer_by_route",
    "warehouse_credit_summary",
    "warehouse_event_churn",
    "warehouse_health",
    "warehouse_load_trend",
    "warehouse_recommendations",
]
