"""DuckDB reference queries that fully recompute the expected result of each streaming job."""

from tallyhouse.plans.shop.sql import customers

_ENRICHED_ORDERS_FROM_CLAUSE = f"FROM raw_orders JOIN {customers()} USING (customer_id) WHERE order_status <> 'returned'"

CLEAN_ORDERS_STREAM = "SELECT order_id, customer_id, order_ts, amount FROM raw_orders WHERE order_status <> 'returned'"

ORDER_EVENTS_STREAM = """
SELECT order_id, 'order' AS event_source, order_ts AS event_ts FROM raw_orders
UNION ALL SELECT order_id, 'refund', order_ts FROM raw_orders WHERE order_status = 'returned'"""

DAILY_REVENUE_STREAM = """
SELECT order_ts::DATE AS order_day, count(*) AS order_count, sum(amount) AS revenue FROM raw_orders GROUP BY 1"""

LATEST_ORDER_PER_CUSTOMER = """
SELECT customer_id, order_id, order_ts, amount FROM raw_orders
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_ts DESC NULLS FIRST, _seq DESC) = 1"""

RUNNING_CUSTOMER_TOTAL = """
SELECT order_id, customer_id, order_ts,
       sum(amount) OVER (PARTITION BY customer_id ORDER BY order_ts NULLS LAST) AS running_total
FROM raw_orders"""

ORDERS_WITHOUT_REFUNDS = """
SELECT order_id, customer_id, amount FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_orders r WHERE r.order_id = o.order_id AND r.order_status = 'returned')"""

ORDER_MARTS_REFRESH = f"""
SELECT customer_id, user_name, sales_region, count(*) AS order_count, sum(amount) AS lifetime_value,
       max(order_ts) AS last_order_ts
{_ENRICHED_ORDERS_FROM_CLAUSE} GROUP BY ALL"""

HOURLY_REGION_REVENUE = f"""
SELECT sales_region, date_trunc('hour', order_ts) AS order_hour, count(*) AS order_count, sum(amount) AS revenue
{_ENRICHED_ORDERS_FROM_CLAUSE} GROUP BY ALL"""

REGION_REVENUE_REFRESH = f"""
SELECT sales_region, order_ts::DATE AS order_day, count(*) AS order_count, sum(amount) AS revenue
{_ENRICHED_ORDERS_FROM_CLAUSE} GROUP BY ALL"""

BUDGET_BURN_ALERTS = """
SELECT warehouse_name, month_start, threshold_pct, start_time AS crossed_at, credits_to_date, alert_action
FROM (
    SELECT entity_name AS warehouse_name, date_trunc('month', start_time)::DATE AS month_start, start_time,
           sum(credits_used) OVER (PARTITION BY entity_name, month_start ORDER BY start_time) AS credits_to_date
    FROM metering_history WHERE service_type = 'WAREHOUSE_METERING' AND entity_name IS NOT NULL)
JOIN (VALUES (75, 'NOTIFY'), (90, 'NOTIFY'), (100, 'SUSPEND'), (110, 'SUSPEND_IMMEDIATE'))
    t(threshold_pct, alert_action) ON credits_to_date * 2 >= threshold_pct
QUALIFY row_number() OVER (PARTITION BY warehouse_name, month_start, threshold_pct ORDER BY start_time) = 1"""

REFRESH_FAILURE_ALERTS = """
SELECT time_bucket(INTERVAL 10 MINUTE, logged_at) AS window_start,
       count(DISTINCT row(entity_name, logged_at)) AS failures, count(DISTINCT entity_name) AS failed_tables,
       first(entity_name ORDER BY logged_at, entity_name) AS first_table
FROM account_log WHERE record_type = 'REFRESH' AND refresh_run.refresh_state = 'FAILED' AND entity_name IS NOT NULL
GROUP BY 1"""

TRADE_OHLCV_BARS = """
SELECT upper(ticker) AS ticker, trade_date, first(price ORDER BY trade_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY trade_id) AS close_price, sum(quantity)::BIGINT AS volume,
       count(*) AS trades
FROM (SELECT * FROM raw_trades WHERE trade_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY _seq DESC) = 1)
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND price IS NOT NULL AND quantity > 0 GROUP BY 1, 2"""

HOURLY_CLOSE_STREAM = f"""
WITH kept AS (
    SELECT sales_region, order_ts, date_trunc('hour', order_ts) AS order_hour, amount,
           1 + (raw_orders._ingested_at >= '2026-04-01')::INT + (raw_orders._ingested_at >= '2026-05-01')::INT
             + (raw_orders._ingested_at >= '2026-06-01')::INT AS delivery
    {_ENRICHED_ORDERS_FROM_CLAUSE} AND order_ts IS NOT NULL),
marks AS (SELECT delivery, max(order_ts) - INTERVAL 7 DAY AS mark FROM kept GROUP BY ALL),
closed AS (
    SELECT *, (SELECT min(m.delivery) FROM marks m WHERE order_hour + INTERVAL 1 HOUR <= mark) AS closed_by FROM kept)
SELECT sales_region, order_hour, closed_by,
       count(*) FILTER (delivery <= closed_by) AS order_count, sum(amount) FILTER (delivery <= closed_by) AS revenue,
       count(*) FILTER (delivery > closed_by) AS late_count, sum(amount) FILTER (delivery > closed_by) AS late_revenue
FROM closed WHERE closed_by IS NOT NULL GROUP BY ALL"""
