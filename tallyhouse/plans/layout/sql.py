"""Independent DuckDB reference queries for the layout jobs. File counts are omitted."""

_BLOCK_CTES = """
layouts(layout) AS (VALUES ('arrival'), ('clustered')),
blocked AS (
    SELECT *, coalesce(if(layout = 'arrival', _ingested_at, order_ts)::DATE::VARCHAR, '') AS block
    FROM raw_orders, layouts)"""

ORDERS_PER_DAY = """
SELECT order_ts::DATE AS order_day, count(*) AS row_count, sum(amount) AS amount_total, min(order_ts) AS first_ts,
       max(order_ts) AS last_ts
FROM raw_orders GROUP BY 1"""

CLUSTERING_DEPTH_REPORT = f"""
WITH {_BLOCK_CTES},
names(column_name) AS (VALUES ('order_ts'), ('customer_id')),
ranges AS (
    SELECT layout, column_name, block, min(v) AS low, max(v) AS high
    FROM (SELECT *, if(column_name = 'order_ts', epoch_us(order_ts), customer_id) AS v FROM blocked, names)
    WHERE v IS NOT NULL GROUP BY ALL),
starts AS (
    SELECT layout, column_name, a.block, a.low AS point, count(*) AS covering
    FROM ranges a JOIN ranges b USING (layout, column_name) WHERE a.low BETWEEN b.low AND b.high GROUP BY ALL),
measured AS (
    SELECT layout, column_name,
           (SELECT count(*) - 1 FROM ranges b WHERE b.layout = a.layout AND b.column_name = a.column_name
            AND b.low <= a.high AND a.low <= b.high) AS others,
           (SELECT max(covering) FROM starts s WHERE s.layout = a.layout AND s.column_name = a.column_name
            AND point BETWEEN a.low AND a.high) AS depth
    FROM ranges a)
SELECT layout, column_name, count(depth) AS blocks, avg(others) AS avg_overlaps, avg(depth) AS avg_depth,
       max(depth) AS max_depth, coalesce(avg_depth > 3 OR avg_overlaps > 5, false) AS needs_recluster
FROM (SELECT * FROM layouts, names) LEFT JOIN measured USING (layout, column_name) GROUP BY 1, 2"""

BLOCK_PRUNING_REPORT = f"""
WITH {_BLOCK_CTES},
probes(probe, n) AS (VALUES ('march', 1), ('sku', 2), ('shipped', 3), ('cancelled', 4), ('march_sku', 5)),
blocks AS (
    SELECT layout, max(order_ts) >= DATE '2026-03-01' AND min(order_ts) < DATE '2026-04-01' AS spans_march,
           'P-0000017' BETWEEN min(product_sku) AND max(product_sku) AS spans_sku,
           [spans_march, spans_sku, 'shipped' BETWEEN min(order_status) AND max(order_status),
            'cancelled' BETWEEN min(order_status) AND max(order_status), spans_march AND spans_sku] AS scanned,
           [count(*) FILTER (in_march), count(*) FILTER (is_sku), count(*) FILTER (order_status = 'shipped'),
            count(*) FILTER (order_status = 'cancelled'), count(*) FILTER (in_march AND is_sku)] AS hits
    FROM (SELECT *, strftime(order_ts, '%Y-%m') = '2026-03' AS in_march, product_sku = 'P-0000017' AS is_sku
          FROM blocked)
    GROUP BY layout, block)
SELECT layout, probe, count(hits) AS blocks_total, count(*) FILTER (scanned[n]) AS blocks_scanned,
       count(*) FILTER (hits[n] > 0) AS blocks_matching, coalesce(sum(hits[n]), 0)::BIGINT AS rows_matching,
       100 * blocks_scanned / nullif(blocks_total, 0) AS pct_scanned
FROM (SELECT * FROM layouts, probes) LEFT JOIN blocks USING (layout) GROUP BY 1, 2"""


def _lookup_index_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS column_name, {name}::VARCHAR AS lookup_value, count(*) AS row_count,
       count(DISTINCT block) AS blocks_holding,
       (SELECT count(*) FROM (SELECT min({name}) AS low, max({name}) AS high FROM days GROUP BY block)
        WHERE d.{name} BETWEEN low AND high) AS blocks_in_range
FROM days d WHERE {name} IS NOT NULL GROUP BY {name}"""


LOOKUP_INDEX_BUILD = f"""
WITH {_BLOCK_CTES}, days AS (SELECT * FROM blocked WHERE layout = 'clustered')
SELECT *, CASE WHEN blocks_holding * 5 >= (SELECT count(DISTINCT block) FROM days) THEN 'scattered'
               WHEN blocks_holding = blocks_in_range THEN 'redundant' ELSE 'index_helps' END AS advice
FROM ({" UNION ALL ".join(map(_lookup_index_sql, ("customer_id", "product_sku", "order_status")))})"""

ORDERS_PER_FILTER_VALUE = """
SELECT 'order_day' AS column_name, order_ts::DATE::VARCHAR AS filter_value, count(*) AS row_count,
       sum(amount) AS amount_total
FROM raw_orders WHERE order_ts IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'customer_id', customer_id::VARCHAR, count(*), sum(amount)
FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY ALL"""

ORDERS_POINT_LOOKUP = """
SELECT probe, _seq AS row_seq, count(*) AS copies, order_id, customer_id, order_ts, order_status, amount, product_sku
FROM raw_orders, (VALUES ('customer'), ('sku'), ('order'), ('cancelled'), ('customer_june')) probes(probe)
WHERE CASE probe
    WHEN 'customer' THEN customer_id = 1042
    WHEN 'sku' THEN product_sku = 'P-0000099'
    WHEN 'order' THEN order_id = 7000000042
    WHEN 'cancelled' THEN order_status = 'cancelled'
    ELSE customer_id = 1042 AND date_trunc('month', order_ts) = '2026-06-01' END
GROUP BY ALL"""

ORDERS_RANGE_SCAN = """
SELECT probe, order_status, count(*) AS row_count, sum(amount) AS amount_total
FROM raw_orders, (VALUES ('week'), ('customers'), ('customers_june')) probes(probe)
WHERE CASE probe
    WHEN 'week' THEN order_ts BETWEEN '2026-03-02' AND '2026-03-09'
    WHEN 'customers' THEN customer_id BETWEEN 1000 AND 1050
    ELSE customer_id BETWEEN 1000 AND 1050 AND order_ts BETWEEN '2026-06-01' AND '2026-07-01' END
GROUP BY ALL"""
