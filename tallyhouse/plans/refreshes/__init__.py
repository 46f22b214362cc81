"""Lineage and refresh health metrics for auto-refreshing tables."""

from tallyhouse.plans.refreshes.health import refresh_health, slowest_refreshes
from tallyhouse.plans.refreshes.lineage import (
    downstream_impact,
    effective_target_lag,
    refresh_levels,
    table_lineage_closure,
)

__all__ = [
    "downstream_impact",
    "effective_target_lag",
    "refresh_health",
    "refresh_levels",
    "slowest_refreshes",
    "table_lineage_closure",
]
