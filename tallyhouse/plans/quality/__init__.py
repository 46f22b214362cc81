"""Data quality checks: key constraints, row-level rules, freshness, reconciliation, anomalies and join health."""

from tallyhouse.plans.quality.anomalies import credit_anomaly_flags
from tallyhouse.plans.quality.audits import (
    key_constraint_audit,
    rule_violations,
    source_freshness,
)
from tallyhouse.plans.quality.join_health import (
    join_fanout_check,
    join_key_skew_report,
    sampled_row_estimates,
)
from tallyhouse.plans.quality.profile import landing_column_profile
from tallyhouse.plans.quality.reconciliation import price_feed_reconciliation

__all__ = [
    "credit_anomaly_flags",
    "join_fanout_check",
    "join_key_skew_report",
    "key_constraint_audit",
    "landing_column_profile",
    "price_feed_reconciliation",
    "rule_violations",
    "sampled_row_estimates",
    "source_freshness",
]
