"""Data layout jobs: table clustering and data skipping analysis."""

from tallyhouse.plans.layout.clustering import clustering_depth_report, orders_recluster
from tallyhouse.plans.layout.lookup_index import lookup_index_build
from tallyhouse.plans.layout.multikey import orders_multikey_cluster
from tallyhouse.plans.layout.pruning import block_pruning_report
from tallyhouse.plans.layout.range_scans import orders_range_scan
from tallyhouse.plans.layout.searchable import orders_point_lookup

__all__ = [
    "block_pruning_report",
    "clustering_depth_report",
    "lookup_index_build",
    "orders_multikey_cluster",
    "orders_point_lookup",
    "orders_range_scan",
    "orders_recluster",
]
