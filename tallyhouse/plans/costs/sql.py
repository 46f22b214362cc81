"""Independent DuckDB reference queries for the cost jobs. Approximate percentiles are excluded."""

_WAREHOUSE_SIZES = "['X-Small','Small','Medium','Large','X-Large','2X-Large','3X-Large','4X-Large','5X-Large','6X-Large']"
_GIB = "1073741824"


def credit_rate_sql(num_sizes: int, default_rate: int) -> str:
    """Build SQL mapping the ``num_sizes`` smallest warehouse sizes to hourly credits, and others to ``default_rate``."""
    return f"coalesce(1 << (list_position({_WAREHOUSE_SIZES}[:{num_sizes}], warehouse_size) - 1), {default_rate})"


def _in_range_sql(timestamp_col: str, start_date: str = "2026-04-01") -> str:
    return f"{timestamp_col}::DATE BETWEEN DATE '{start_date}' AND DATE '2026-06-30'"


def _first_breach_sql(relation: str, min_baseline: str) -> str:
    """Build SQL to find each series' first baseline breach in a relation of scope, subject, day and credits."""
    return f"""
SELECT scope, subject, day AS change_date, middle / 1e6 AS baseline, micro / 1e6 AS observed,
       100 * (micro - middle) / middle AS pct_jump, if(flat, NULL, (micro - middle) / spread) AS zscore
FROM (
    SELECT *, count(*) OVER w AS n, median(micro) OVER w AS middle, stddev_samp(micro) OVER w AS spread,
           min(micro) OVER w = max(micro) OVER w AS flat
    FROM (
        SELECT scope, subject, day, (coalesce(sum(credits), 0) * 1000000)::BIGINT AS micro
        FROM (SELECT DISTINCT scope, subject FROM {relation})
        JOIN (SELECT scope, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
              FROM {relation} GROUP BY 1) USING (scope)
        LEFT JOIN {relation} USING (scope, subject, day) GROUP BY ALL)
    WINDOW w AS (PARTITION BY scope, subject ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
WHERE day >= DATE '2026-04-01' AND n >= 14 AND baseline >= {min_baseline} AND (zscore > 2 OR pct_jump > 50)
QUALIFY row_number() OVER (PARTITION BY scope, subject ORDER BY day) = 1"""


_BILLED_CTES = f"""
billed AS (
    SELECT *, start_time::DATE AS day, credits_used AS credits FROM metering_history
    WHERE {_in_range_sql("start_time", "2025-12-31")}),
scoped AS (
    SELECT 'TOTAL' AS scope, 'TOTAL ACCOUNT' AS subject, day, credits FROM billed
    UNION ALL SELECT 'SERVICE', service_type, day, credits FROM billed
    UNION ALL SELECT 'WAREHOUSE', entity_name, day, credits FROM billed
    WHERE service_type = 'WAREHOUSE_METERING' AND entity_name IS NOT NULL),
compared AS (
    SELECT scope, subject, sum(if(day >= DATE '2026-04-01', credits, 0)) AS credits_current,
           sum(if(day < DATE '2026-04-01', credits, 0)) AS credits_prior,
           credits_current - credits_prior AS credits_delta,
           if(credits_prior > 0, 100 * credits_delta::DOUBLE / credits_prior::DOUBLE, NULL) AS pct_change
    FROM scoped GROUP BY 1, 2),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY scope ORDER BY credits_delta DESC, subject))::INT AS delta_rank
    FROM compared WHERE scope <> 'TOTAL' AND (credits_current >= 1 OR credits_prior >= 1))"""

CREDIT_PERIOD_COMPARISON = f"WITH {_BILLED_CTES} SELECT * FROM ranked"

COST_FORENSICS_REPORT = f"""
WITH {_BILLED_CTES},
total AS (
    SELECT coalesce(max(credits_current), 0) AS credits_current, coalesce(max(credits_prior), 0) AS credits_prior,
           coalesce(max(credits_delta), 0) AS credits_delta, max(pct_change) AS pct_change
    FROM compared WHERE scope = 'TOTAL')
SELECT *, CASE WHEN pct_change IS NULL THEN 'NO_PRIOR' WHEN credits_delta > 0 THEN 'UP'
               WHEN credits_delta < 0 THEN 'DOWN' ELSE 'FLAT' END AS verdict,
       (SELECT subject FROM ranked r WHERE scope = 'SERVICE' AND delta_rank = 1 AND r.credits_delta > 0)
           AS top_service,
       (SELECT subject FROM ranked r WHERE scope = 'WAREHOUSE' AND delta_rank = 1 AND r.credits_delta > 0)
           AS top_warehouse,
       (SELECT max(end_time) FROM metering_history WHERE start_time >= TIMESTAMP '2026-06-28') AS latest_record
FROM total"""

CREDIT_TREND = f"""
WITH {_BILLED_CTES}
SELECT granularity, date_trunc(granularity, day)::DATE AS bucket_start, scope, subject, sum(credits) AS credits
FROM scoped, (VALUES ('DAY'), ('WEEK'), ('MONTH')) g(granularity) WHERE day >= DATE '2026-04-01' GROUP BY ALL"""

COST_CHANGEPOINTS = f"WITH {_BILLED_CTES} {_first_breach_sql('scoped', '0.25')}"

SERVERLESS_SPEND = f"""
WITH {_BILLED_CTES},
objects AS (
    SELECT *, service_type AS scope, coalesce(entity_name, '(unnamed)') AS subject FROM billed
    WHERE service_type <> 'WAREHOUSE_METERING')
SELECT scope AS service_type, subject AS object_name, t.* EXCLUDE (scope, subject), change_date
FROM (
    SELECT scope, subject,
           (row_number() OVER (PARTITION BY scope ORDER BY sum(credits) DESC, subject))::INT AS spend_rank,
           sum(credits) AS credits, sum(bytes_processed) / {_GIB} AS gb_processed,
           sum(rows_processed)::BIGINT AS rows_processed, sum(files_processed)::BIGINT AS files_processed
    FROM objects WHERE day >= DATE '2026-04-01' GROUP BY 1, 2) t
LEFT JOIN ({_first_breach_sql("objects", "0.05")}) USING (scope, subject) WHERE spend_rank <= 15"""

STEP_CHANGES_WITHOUT_ADVICE = f"""
WITH {_BILLED_CTES},
series AS (
    SELECT * FROM scoped WHERE scope = 'SERVICE'
    UNION ALL SELECT 'OBJECT', entity_name, day, credits FROM billed
    WHERE service_type = 'AUTO_CLUSTERING' AND entity_name IS NOT NULL),
steepest AS (
    SELECT * FROM ({_first_breach_sql("series", "if(scope = 'SERVICE', 0.25, 0.05)")})
    QUALIFY row_number() OVER (PARTITION BY scope ORDER BY observed / baseline DESC, subject) <= 10)
SELECT if(scope = 'SERVICE', 'Service cost step-change', 'Runaway auto-clustering') AS area, subject AS target,
       if(scope = 'SERVICE', 'Medium', 'High') AS severity, change_date, baseline, observed
FROM steepest
WHERE if(scope = 'SERVICE', subject <> 'WAREHOUSE_METERING', subject IN (
    SELECT subject FROM series WHERE scope = 'OBJECT' AND day >= DATE '2026-04-01'
    GROUP BY 1 HAVING sum(credits) >= 1))"""

WAREHOUSE_HEALTH = f"""
SELECT entity_name AS warehouse_name, sum(credits_used) AS total_credits,
       sum(if(coalesce(running, 0) < 0.05, credits_used, 0)) AS idle_credits,
       avg(coalesce(running, 0)) AS avg_running_load, avg(coalesce(queued, 0)) AS avg_queued_load,
       max(coalesce(running, 0)) AS peak_running_load,
       if(total_credits = 0, 0, 100 * idle_credits / total_credits) AS idle_pct,
       if(avg_running_load = 0, 0, 100 * avg_queued_load / avg_running_load) AS queue_pct
FROM (SELECT *, date_trunc('hour', start_time) AS hour FROM metering_history)
LEFT JOIN (
    SELECT entity_name, date_trunc('hour', logged_at) AS hour, avg(wh_load.avg_running) AS running,
           avg(wh_load.avg_queued_load) AS queued
    FROM account_log WHERE record_type = 'LOAD' GROUP BY ALL) USING (entity_name, hour)
WHERE service_type = 'WAREHOUSE_METERING' AND entity_name IS NOT NULL AND {_in_range_sql("start_time")} GROUP BY 1"""

WAREHOUSE_EVENT_CHURN = f"""
SELECT entity_name AS warehouse_name, count(*) FILTER (wh_event.event_name ILIKE '%resize%') AS resizes,
       count(*) FILTER (wh_event.event_name ILIKE '%suspend%') AS suspends,
       count(*) FILTER (wh_event.event_name ILIKE '%resume%') AS resumes, resumes / 91 AS resumes_per_day
FROM account_log
WHERE record_type = 'EVENT' AND entity_name IS NOT NULL AND {_in_range_sql("logged_at")}
  AND lower(wh_event.event_state) IS DISTINCT FROM 'started'
GROUP BY 1"""

WAREHOUSE_FINDINGS_WITHOUT_ADVICE = f"""
WITH health AS (SELECT * FROM ({WAREHOUSE_HEALTH}) WHERE total_credits >= 1), churn AS ({WAREHOUSE_EVENT_CHURN})
SELECT *, list_position(['High', 'Medium', 'Low'], severity)::INT AS priority FROM (
    SELECT 'Warehouse idle' AS area, warehouse_name AS target, if(idle_credits > 25, 'High', 'Medium') AS severity,
           idle_pct AS metric FROM health WHERE idle_pct > 30
    UNION ALL SELECT 'Queuing / overload', warehouse_name, 'High', queue_pct FROM health WHERE queue_pct > 20
    UNION ALL SELECT 'Frequent resizes', warehouse_name, 'Medium', resizes FROM churn WHERE resizes > 10
    UNION ALL SELECT 'Suspend/resume churn', warehouse_name, 'Low', resumes_per_day FROM churn
    WHERE resumes_per_day > 10)"""

WAREHOUSE_LOAD_TREND = f"""
SELECT entity_name AS warehouse_name, granularity, date_trunc(granularity, logged_at)::DATE AS bucket_start,
       avg(wh_load.avg_running) AS avg_running, max(wh_load.avg_running)::DOUBLE AS peak_running,
       avg(wh_load.avg_queued_load) AS avg_queued, avg(wh_load.avg_blocked) AS avg_blocked
FROM account_log, (VALUES ('DAY'), ('WEEK'), ('MONTH')) g(granularity)
WHERE record_type = 'LOAD' AND entity_name IS NOT NULL AND {_in_range_sql("logged_at")} GROUP BY ALL"""

_BILLABLE_CTE = f"""
billable AS (
    SELECT *, execution_time * {credit_rate_sql(10, 1)} AS cost, start_time < TIMESTAMP '2026-05-16' AS early
    FROM query_history WHERE {_in_range_sql("start_time")} AND warehouse_size IS NOT NULL AND execution_time > 0)"""


def _most_frequent_sql(col_name: str) -> str:
    return f"""(
    SELECT {col_name} FROM billable m WHERE m.query_hash = b.query_hash AND {col_name} IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS {col_name}"""


FINGERPRINTS_WITHOUT_P95 = f"""
WITH {_BILLABLE_CTE}
SELECT query_hash, min(query_text[:140]) AS sample_text, {_most_frequent_sql("warehouse_name")},
       {_most_frequent_sql("warehouse_size")}, count(*) FILTER (early) AS runs_early,
       count(*) FILTER (NOT early) AS runs_late, avg(execution_time) FILTER (early) / 1000 AS avg_early_s,
       avg(execution_time) FILTER (NOT early) / 1000 AS avg_late_s, sum(queued_overload_time) / 1000 AS queued_s,
       sum(bytes_scanned) / {_GIB} AS gb_scanned, sum(bytes_spilled_local) / {_GIB} AS gb_spill_local,
       sum(bytes_spilled_remote) / {_GIB} AS gb_spill_remote, sum(partitions_total)::BIGINT AS partitions_total,
       sum(partitions_scanned) / nullif(sum(b.partitions_total), 0) AS scan_ratio, sum(cost) / 3.6e6 AS est_credits
FROM billable b WHERE query_hash IS NOT NULL GROUP BY 1 ORDER BY est_credits DESC, 1 LIMIT 200"""

QUERY_FINDINGS_WITHOUT_ADVICE = f"""
WITH shapes AS (SELECT * FROM ({FINGERPRINTS_WITHOUT_P95}) ORDER BY est_credits DESC, query_hash LIMIT 50)
SELECT 'Query regression' AS area, query_hash AS target, 'High' AS severity,
       100 * (avg_late_s / avg_early_s - 1) AS metric
FROM shapes WHERE runs_early >= 5 AND runs_late >= 5 AND metric > 50
UNION ALL SELECT 'New expensive query', query_hash, 'Medium', est_credits FROM shapes
WHERE runs_early = 0 AND est_credits >= 1
UNION ALL SELECT 'Remote spill', query_hash, 'High', gb_spill_remote FROM shapes WHERE gb_spill_remote > 1
UNION ALL SELECT 'Local spill', query_hash, 'Medium', gb_spill_local FROM shapes
WHERE coalesce(gb_spill_remote, 0) <= 1 AND gb_spill_local > 50
UNION ALL SELECT 'Poor pruning', query_hash, 'Medium', scan_ratio FROM shapes
WHERE partitions_total > 10000 AND scan_ratio > 0.8"""

FINGERPRINT_TREND_WITHOUT_P95 = f"""
SELECT query_hash, start_time::DATE AS run_day, count(*) AS runs, avg(execution_time) / 1000 AS avg_exec_s,
       sum(bytes_scanned) / {_GIB} AS gb_scanned,
       sum(bytes_spilled_local + bytes_spilled_remote) / {_GIB} AS gb_spilled,
       if(sum(partitions_total) > 0, 100 * (1 - sum(partitions_scanned) / sum(partitions_total)), NULL)
           AS pct_pruned
FROM query_history WHERE query_hash IS NOT NULL AND {_in_range_sql("start_time")} GROUP BY 1, 2"""

COMPUTE_BY_DATABASE = f"""
WITH {_BILLABLE_CTE}
SELECT coalesce(database_name, '(no database context)') AS database_name, count(*) AS runs,
       sum(execution_time) / 1000 AS total_exec_s, sum(cost) / 3.6e6 AS est_credits,
       sum(if(early, cost, 0)) / 3.6e6 AS credits_early, sum(if(early, 0, cost)) / 3.6e6 AS credits_late,
       if(credits_early > 0, 100 * (credits_late / credits_early - 1), NULL) AS delta_pct
FROM billable GROUP BY 1 ORDER BY est_credits DESC, 1 LIMIT 100"""

TRANSFER_BY_ROUTE = f"""
SELECT *, sum(tb_transferred) OVER (PARTITION BY route) AS route_tb FROM (
    SELECT printf('%s: %s/%s → %s/%s', t.transfer_type, t.source_cloud, t.source_region, t.target_cloud,
                  t.target_region) AS route,
           logged_at::DATE AS transfer_day, sum(t.bytes_transferred) / {_GIB} / 1024 AS tb_transferred
    FROM (SELECT *, transfer AS t FROM account_log)
    WHERE record_type = 'TRANSFER' AND {_in_range_sql("logged_at")} GROUP BY ALL)"""

_RECENT_WAREHOUSE_ROWS = """
FROM metering_history WHERE service_type = 'WAREHOUSE_METERING' AND start_time >= TIMESTAMP '2026-06-01'"""
_CREDIT_SUMS = """
sum(credits_used) AS total_credits, sum(credits_used_compute) AS compute_credits,
sum(credits_used_cloud_services) AS cloud_credits"""

CLOUD_SERVICES_ALERTS = f"""
SELECT *, 100 * cloud_credits / nullif(compute_credits, 0) AS cloud_pct,
       coalesce(round(cloud_pct, 12) > 10, false) AS above_threshold
FROM (
    SELECT 'ACCOUNT' AS scope, start_time::DATE AS usage_date, NULL AS warehouse_name, {_CREDIT_SUMS}
    {_RECENT_WAREHOUSE_ROWS} GROUP BY 2
    UNION ALL SELECT 'WAREHOUSE', start_time::DATE, entity_name, {_CREDIT_SUMS}
    {_RECENT_WAREHOUSE_ROWS} AND start_time >= TIMESTAMP '2026-06-24' GROUP BY 2, 3)"""

WAREHOUSE_CREDIT_SUMMARY = f"""
SELECT entity_name AS warehouse_name, {_CREDIT_SUMS}, count(*) AS hours_active,
       total_credits / hours_active AS avg_credits_per_hour, count(DISTINCT start_time::DATE) AS active_days,
       min(start_time) AS first_active, max(start_time) AS last_active
{_RECENT_WAREHOUSE_ROWS} GROUP BY 1"""

IDLE_WAREHOUSE_SETTINGS = f"""
WITH events AS (SELECT entity_name, logged_at, wh_event.* FROM account_log WHERE record_type = 'EVENT')
SELECT entity_name AS warehouse_name, warehouse_size, auto_suspend, {credit_rate_sql(6, 0)}::INT AS credits_per_idle_hour
FROM (SELECT * FROM events WHERE entity_name IS NOT NULL AND auto_suspend IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY entity_name ORDER BY logged_at DESC, auto_suspend DESC, warehouse_size DESC) = 1) s
WHERE auto_suspend > 300 AND NOT EXISTS (
    SELECT 1 FROM events d
    WHERE d.entity_name = s.entity_name AND d.event_name = 'DROP_WAREHOUSE' AND d.logged_at >= s.logged_at)"""

COST_SUMMARY_30D = f"""
SELECT compute_credits, cloud_credits, compute_credits + cloud_credits AS total_credits, s.*,
       avg_database_gb + avg_stage_gb + avg_failsafe_gb AS total_storage_gb
FROM (SELECT {_CREDIT_SUMS} {_RECENT_WAREHOUSE_ROWS}), (
    SELECT avg(a) / {_GIB} AS avg_database_gb, avg(b) / {_GIB} AS avg_stage_gb, avg(c) / {_GIB} AS avg_failsafe_gb
    FROM (SELECT sum(a) AS a, sum(b) AS b, sum(c) AS c FROM (
        SELECT entity_name, logged_at::DATE AS day, max(storage_use.storage_bytes) AS a,
               max(storage_use.stage_bytes) AS b, max(storage_use.failsafe_bytes) AS c
        FROM account_log WHERE record_type = 'STORAGE' AND logged_at >= TIMESTAMP '2026-06-01' GROUP BY ALL)
    GROUP BY day)) s"""

TABLE_STORAGE_REVIEW = f"""
SELECT list_name, qualified_name,
       (row_number() OVER (PARTITION BY list_name ORDER BY size DESC, qualified_name))::INT AS list_rank,
       total_rows, retention_days, clustering_key, active_bytes / {_GIB} AS active_gb,
       retained_bytes / {_GIB} AS retained_gb, 100 * (retained_bytes / nullif(active_bytes, 0)) AS retained_pct
FROM (
    SELECT 'largest' AS list_name, active_bytes AS size, * FROM table_catalog WHERE active_bytes IS NOT NULL
    UNION ALL SELECT 'retained', retained_bytes, * FROM table_catalog WHERE retained_bytes > 0
    UNION ALL SELECT 'unclustered', active_bytes, * FROM table_catalog
    WHERE total_rows > 1e7 AND clustering_key IS NULL)
WHERE deleted_at IS NULL QUALIFY list_rank <= 20"""

INGEST_AND_REPLICATION_DAILY = """
SELECT *, row_number() OVER (PARTITION BY service_type ORDER BY credits DESC, usage_date, entity_name) AS cost_rank
FROM (
    SELECT service_type, entity_name, start_time::DATE AS usage_date, sum(credits_used) AS credits,
           sum(bytes_processed) / 1048576 AS mb_processed, sum(files_processed)::BIGINT AS files_processed
    FROM metering_history WHERE service_type IN ('PIPE', 'REPLICATION') AND start_time >= TIMESTAMP '2026-06-01'
    GROUP BY ALL)"""

_SERVICES = (
    "warehouse_metering auto_clustering pipe serverless_task materialized_view search_optimization "
    "query_acceleration replication data_quality_monitoring"
).split()

CREDITS_SERVICE_PIVOT = f"""
SELECT start_time::DATE AS usage_date,
       {", ".join(f"sum(if(service_type = '{name.upper()}', credits_used, 0)) AS {name}" for name in _SERVICES)},
       sum(credits_used) - {" - ".join(_SERVICES)} AS other_services, sum(credits_used) AS total_credits
FROM metering_history GROUP BY 1"""

COST_QUESTION_ROUTING = r"""
SELECT payload_id, CASE
    WHEN regexp_matches(q, 'cluster') THEN 'clustering'
    WHEN regexp_matches(q, 'materialized|mview') THEN 'materialized_views'
    WHEN regexp_matches(q, 'pipe|ingest') THEN 'ingest'
    WHEN regexp_matches(q, 'search[ -]opt') THEN 'search_optimization'
    WHEN regexp_matches(q, 'task') THEN 'tasks'
    WHEN regexp_matches(q, 'acceleration|qas') THEN 'acceleration'
    WHEN regexp_matches(q, 'replicat') THEN 'replication'
    WHEN regexp_matches(q, 'transfer|egress|cross[ -]region') THEN 'transfer'
    WHEN regexp_matches(q, 'slow|regress|longer|duration|took') THEN 'slow'
    WHEN regexp_matches(q, 'idle|waste|wasting|suspend') THEN 'idle'
    WHEN regexp_matches(q, 'queu|wait|overload') THEN 'queue'
    WHEN regexp_matches(q, 'spill') THEN 'spill'
    WHEN regexp_matches(q, 'fix|recommend|should i|action|resolve|remediat') THEN 'fix'
    WHEN regexp_matches(q, 'when|start|since|date') THEN 'when'
    WHEN regexp_matches(q, 'why|bill|increase|went up|go up|up\?|expensive|cost more|spike') THEN 'why'
    WHEN regexp_matches(q, 'warehouse') THEN 'warehouses'
    ELSE 'help' END AS intent
FROM (SELECT *, lower(body) AS q FROM raw_payloads) WHERE payload_kind = 'cost_question'"""
