"""Tables maintained incrementally with Structured Streaming.

Each ``maintain_*`` function takes streams, an output directory and a ``Schedule``. Each job takes
``(spark, data_dir)``, runs one of these functions over all available raw data, and returns the resulting table.
Rerunning a job with the same ``output_dir`` processes only new files. With a continuous schedule, a job runs until
its streaming queries are stopped.

Late rows are never dropped. Only closed hours, which track late rows separately, depend on micro-batch boundaries.
"""

from tallyhouse.streaming.bars import trade_ohlcv_bars
from tallyhouse.streaming.closing import hourly_close_stream
from tallyhouse.streaming.marts import order_marts_refresh, region_revenue_refresh
from tallyhouse.streaming.monitors import budget_burn_alerts, refresh_failure_alerts
from tallyhouse.streaming.order_feeds import clean_orders_stream, order_events_stream
from tallyhouse.streaming.order_tables import (
    daily_revenue_stream,
    latest_order_per_customer,
    orders_without_refunds,
    running_customer_total,
)

__all__ = [
    "budget_burn_alerts",
    "clean_orders_stream",
    "daily_revenue_stream",
    "hourly_close_stream",
    "latest_order_per_customer",
    "order_events_stream",
    "order_marts_refresh",
    "orders_without_refunds",
    "refresh_failure_alerts",
    "region_revenue_refresh",
    "running_customer_total",
    "trade_ohlcv_bars",
]
