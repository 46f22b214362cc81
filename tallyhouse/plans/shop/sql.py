"""Independent DuckDB reference queries for the shop's batch jobs. Sketch-based estimates are excluded."""


def customers(cutoff: str = "9999-12-31") -> str:
    """Build a subquery for each customer's latest version ingested before ``cutoff``."""
    return f"""(
    SELECT user_id AS customer_id, user_name, sales_region FROM raw_users WHERE _ingested_at < DATE '{cutoff}'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _seq DESC) = 1)"""


def _hourly_revenue_sql(cutoff: str, time_predicate: str) -> str:
    return f"""
SELECT sales_region, date_trunc('hour', order_ts) AS order_hour, count(*) AS order_count, sum(amount) AS revenue,
       coalesce(order_hour < DATE '2026-06-24', false) AS is_frozen
FROM raw_orders JOIN {customers(cutoff)} USING (customer_id)
WHERE order_status <> 'returned' AND _ingested_at < DATE '{cutoff}' AND ({time_predicate}) GROUP BY 1, 2"""


HOURLY_REVENUE_FROZEN = f"""
{_hourly_revenue_sql("2026-06-21", "order_ts < DATE '2026-06-19'")}
UNION ALL {_hourly_revenue_sql("2026-06-26", "order_ts >= DATE '2026-06-19' AND order_ts < DATE '2026-06-24'")}
UNION ALL {_hourly_revenue_sql("9999-12-31", "order_ts >= DATE '2026-06-24' OR order_ts IS NULL")}"""

ORDERS_BACKFILL_MIGRATION = """
SELECT freeze_days, order_id, customer_id, order_ts, amount,
       if(is_frozen, NULL, amount * 0.1)::DECIMAL(13,3) AS est_tax, is_frozen
FROM (SELECT *, coalesce(order_ts < DATE '2026-07-01' - freeze_days, false) AS is_frozen
      FROM raw_orders, (VALUES (30), (90)) w(freeze_days))
WHERE NOT is_frozen OR _ingested_at < DATE '2026-06-05'"""

CUSTOMER_MEDIAN_FULL_REFRESH = """
SELECT customer_id, count(amount) AS amounts, median(amount::DOUBLE) AS median_amount FROM raw_orders GROUP BY 1"""

ORDERS_TABLE_VERSIONS = """
SELECT reading, order_ts::DATE AS order_day, version_time::TIMESTAMP AS version_time, count(*) AS order_count,
       sum(amount) AS revenue
FROM raw_orders,
     (VALUES ('past', '2026-06-25'), ('clone', '2026-06-28'), ('current', '2026-07-01')) r(reading, version_time)
WHERE order_status <> 'returned' AND (reading = 'current' OR _ingested_at < version_time::TIMESTAMP) GROUP BY ALL"""

ORDERS_INCREMENTAL_UPSERT = """
SELECT order_id, customer_id, order_ts, order_status, amount, min(run) OVER (PARTITION BY order_id) AS first_run,
       run AS last_run
FROM (SELECT *, CASE WHEN _ingested_at < DATE '2026-04-01' THEN 1 WHEN _ingested_at < DATE '2026-06-01' THEN 2
                     ELSE 3 END AS run FROM raw_orders)
WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _seq DESC) = 1"""

GLOBAL_RUNNING_REVENUE = """
SELECT order_id, order_ts, amount, sum(amount) OVER (ORDER BY order_ts NULLS LAST) AS running_revenue
FROM raw_orders"""

CUSTOMER_RETENTION_SETS = """
WITH buyers AS (SELECT customer_id, strftime(order_ts, '%Y-%m') AS m FROM raw_orders WHERE order_status <> 'returned'),
may AS (SELECT customer_id FROM buyers WHERE m = '2026-05'),
june AS (SELECT customer_id FROM buyers WHERE m = '2026-06')
SELECT *, 'retained' AS membership FROM (FROM may INTERSECT FROM june)
UNION ALL SELECT *, 'lost' FROM (FROM may EXCEPT FROM june)
UNION ALL SELECT *, 'gained' FROM (FROM june EXCEPT FROM may)"""

PRODUCT_TICKETS_WITHOUT_SKETCHES = """
SELECT product_sku, date_trunc('month', order_ts)::DATE AS month_start, count(*) AS order_count,
       sum(amount) AS revenue, avg(amount) AS avg_ticket
FROM raw_orders GROUP BY 1, 2"""

ENTITLED_ORDERS_SHARE = f"""
SELECT consumer, order_id, sales_region, order_ts, amount
FROM raw_orders JOIN {customers()} USING (customer_id)
JOIN (VALUES ('READER_A', 'NORTH'), ('READER_B', 'SOUTH'), ('READER_B', 'EAST'), ('READER_C', 'NORTH'),
             ('READER_C', 'ISLES')) e(consumer, sales_region) USING (sales_region)
WHERE amount > 0"""

SHARE_CONSUMPTION_DAILY = """
SELECT accessed_at::DATE AS usage_date, share_name, consumer, count(*) AS queries,
       len(list_distinct(flatten(list(coalesce(objects_accessed, []))))) AS distinct_objects,
       sum(len(list_distinct(coalesce(objects_accessed, []))))::BIGINT AS object_reads,
       sum(rows_returned)::BIGINT AS rows_returned, sum(bytes_scanned)::BIGINT AS bytes_scanned
FROM (SELECT DISTINCT * FROM share_access_log) GROUP BY 1, 2, 3"""

ORDERS_CHANGE_FEED = """
WITH states AS (
    SELECT run_no, order_id, amount, customer_id, order_status, order_ts, product_sku
    FROM raw_orders JOIN (VALUES (1), (2)) runs(run_no) ON run_no = 2 OR _ingested_at < TIMESTAMP '2026-06-01'
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY _seq DESC) = 1
        AND order_status IS DISTINCT FROM 'returned'),
earlier AS (SELECT * REPLACE (run_no + 1 AS run_no) FROM states WHERE run_no = 1),
compared AS (
    SELECT run_no, order_id,
           CASE WHEN b.order_id IS NULL THEN 'insert' WHEN a.order_id IS NULL THEN 'delete' ELSE 'update' END AS change,
           list_filter([
               if(a.amount IS DISTINCT FROM b.amount, 'amount', NULL),
               if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
               if(a.order_status IS DISTINCT FROM b.order_status, 'order_status', NULL),
               if(a.order_ts IS DISTINCT FROM b.order_ts, 'order_ts', NULL),
               if(a.product_sku IS DISTINCT FROM b.product_sku, 'product_sku', NULL)
           ], lambda name: name IS NOT NULL) AS unequal,
           (coalesce(a.amount, 0) - coalesce(b.amount, 0))::DECIMAL(38, 2) AS amount_change
    FROM states a FULL JOIN earlier b USING (run_no, order_id))
SELECT run_no, order_id, change, if(change = 'update', unequal, []) AS changed_columns, amount_change
FROM compared WHERE change <> 'update' OR len(unequal) > 0"""
