"""Batch jobs for shop orders: refreshed and versioned tables, sales reports, and external data sharing."""

from tallyhouse.plans.shop.change_feed import orders_change_feed
from tallyhouse.plans.shop.consumption import share_consumption_daily
from tallyhouse.plans.shop.frozen_tables import (
    hourly_revenue_frozen,
    orders_backfill_migration,
)
from tallyhouse.plans.shop.refreshed_tables import (
    customer_median_full_refresh,
    orders_incremental_upsert,
    orders_table_versions,
)
from tallyhouse.plans.shop.sales import (
    customer_retention_sets,
    global_running_revenue,
    product_ticket_sketches,
)
from tallyhouse.plans.shop.sharing import entitled_orders_share

__all__ = [
    "customer_median_full_refresh",
    "customer_retention_sets",
    "entitled_orders_share",
    "global_running_revenue",
    "hourly_revenue_frozen",
    "orders_backfill_migration",
    "orders_change_feed",
    "orders_incremental_upsert",
    "orders_table_versions",
    "product_ticket_sketches",
    "share_consumption_daily",
]
