"""Independent DuckDB reference queries for the workload jobs."""

from tallyhouse.plans.costs.sql import credit_rate_sql

_CREDIT_RATE = credit_rate_sql(8, 0)


def _rounded_pct(numerator: str, scale: int) -> str:
    """Return SQL for a percentage of ``partitions_total``, rounded half away from zero using integer arithmetic."""
    scaled = f"({numerator})::HUGEINT * {200 * 10**scale}"
    units = f"sign({scaled}) * ((abs({scaled}) + partitions_total) // (2 * nullif(partitions_total, 0)))"
    return f"(({units})::DECIMAL(18,0) * {10**-scale})::DECIMAL(18,{scale})"


def _insights_subquery(since: str) -> str:
    return f"""(
    SELECT logged_at, entity_name, insight.* FROM account_log
    WHERE record_type = 'INSIGHT' AND logged_at >= DATE '{since}')"""


def _triage_list_sql(
    name: str, limit: int, since: str, condition: str, order_by: str
) -> str:
    return f"""
SELECT '{name}' AS list_name, query_id, (row_number() OVER (ORDER BY {order_by}, query_id))::INT AS list_rank,
       query_text[:100] AS preview, warehouse_name, execution_time / 1000 AS execution_s, pct_scanned
FROM (SELECT *, {_rounded_pct("partitions_scanned", 2)} AS pct_scanned FROM query_history)
WHERE start_time >= DATE '{since}' AND ({condition}) QUALIFY list_rank <= {limit}"""


_IS_SUCCESSFUL_READ = "execution_status = 'SUCCESS' AND query_type = 'SELECT'"
_IS_POORLY_PRUNED = (
    "pct_scanned > 80 AND partitions_total > 100 AND execution_time > 5000"
)
_HAS_SPILL = "greatest(bytes_spilled_remote, bytes_spilled_local) > 0"

QUERY_TRIAGE_LISTS = " UNION ALL ".join(
    [
        _triage_list_sql(
            "slow",
            50,
            "2026-06-30",
            f"execution_time > 10000 AND {_IS_SUCCESSFUL_READ}",
            "execution_time DESC",
        ),
        _triage_list_sql(
            "queued",
            20,
            "2026-06-30",
            "queued_overload_time > 5000",
            "queued_overload_time DESC",
        ),
        _triage_list_sql(
            "pruning",
            30,
            "2026-06-24",
            _IS_POORLY_PRUNED,
            "pct_scanned DESC, execution_time DESC",
        ),
        _triage_list_sql(
            "spill",
            30,
            "2026-06-24",
            _HAS_SPILL,
            "bytes_spilled_remote DESC, bytes_spilled_local DESC",
        ),
        _triage_list_sql(
            "expensive",
            30,
            "2026-06-24",
            "execution_status = 'SUCCESS'",
            f"execution_time * {_CREDIT_RATE} DESC",
        ),
    ]
)

QUERY_DIAGNOSES = f"""
SELECT query_id, warehouse_name, warehouse_size, total_elapsed_time / 1000 AS elapsed_s,
       execution_time / 1000 AS execution_s, queued_overload_time / 1000 AS queued_s,
       queued_provisioning_time / 1000 AS provisioning_s, bytes_scanned / 2 ** 30 AS gb_scanned,
       bytes_spilled_local / 2 ** 30 AS gb_spill_local, bytes_spilled_remote / 2 ** 30 AS gb_spill_remote,
       partitions_scanned, partitions_total, {_rounded_pct("partitions_scanned", 2)} AS pct_scanned,
       100 * queued_overload_time / nullif(total_elapsed_time, 0) AS pct_queued,
       concat_ws(',', if(execution_time > 10000, 'slow', NULL), if(queued_overload_time > 5000, 'queued', NULL),
                 if({_IS_POORLY_PRUNED}, 'pruning', NULL), if({_HAS_SPILL}, 'spill', NULL)) AS symptoms
FROM query_history"""

REPEATED_QUERY_TEXTS = f"""
SELECT trim(query_text, ' ') AS query_text, count(*) AS runs, sum(execution_time) / 1000 AS total_seconds,
       total_seconds / runs AS avg_seconds, min(start_time) AS first_seen, max(start_time) AS last_seen
FROM query_history
WHERE start_time >= DATE '2026-06-30' AND {_IS_SUCCESSFUL_READ} AND execution_time > 2000 AND query_text IS NOT NULL
GROUP BY 1 HAVING runs > 3 ORDER BY total_seconds DESC, 1 LIMIT 20"""

QUERY_PATTERN_MATCHES = """
SELECT pattern_name, warehouse_name, count(*) AS queries, sum(execution_time)::BIGINT AS total_exec_ms
FROM query_history
JOIN (VALUES ('star', 'select *%'), ('cross_join', '%cross join%'), ('sorted_distinct', '%distinct%order by%'),
             ('single_digit', '% = _')) p(pattern_name, pattern) ON query_text ILIKE pattern
GROUP BY ALL"""

USER_CREDIT_ATTRIBUTION = f"""
SELECT user_name, warehouse_name, count(*) AS query_count, sum(execution_time) / 3.6e6 AS compute_hours,
       coalesce(sum(execution_time * {_CREDIT_RATE}), 0) / 3.6e6 AS est_credits
FROM query_history WHERE start_time >= DATE '2026-06-01' AND execution_status = 'SUCCESS'
GROUP BY 1, 2 ORDER BY est_credits DESC, 1, 2 LIMIT 30"""

USER_PERFORMANCE_SUMMARY = f"""
SELECT user_name, count(*) AS queries, avg(execution_time) / 1000 AS avg_exec_s,
       max(execution_time) / 1000 AS max_exec_s, sum(bytes_scanned) / 2 ** 30 AS gb_scanned,
       avg(partitions_scanned) AS avg_partitions, count(*) FILTER (bytes_spilled_local > 0) AS spilling_queries
FROM query_history WHERE start_time >= DATE '2026-06-24' AND {_IS_SUCCESSFUL_READ}
GROUP BY 1 ORDER BY avg_exec_s DESC, 1 LIMIT 20"""

WAREHOUSE_DAILY_LATENCY = """
SELECT warehouse_name, end_time::DATE AS end_day, count(*) AS queries, avg(total_elapsed_time) AS avg_elapsed_ms,
       avg(execution_time) AS avg_exec_ms, avg(q) AS avg_overload_ms,
       avg(queued_provisioning_time) AS avg_provisioning_ms, count(*) FILTER (q > 0) AS queued_queries,
       max(q) FILTER (q > 0) / 1000 AS max_queue_s,
       avg(100 * q / nullif(execution_time + q, 0)) FILTER (q > 0) AS avg_pct_queued
FROM (SELECT *, queued_overload_time AS q FROM query_history)
WHERE start_time >= DATE '2026-06-24' AND warehouse_name IS NOT NULL GROUP BY 1, 2"""

INSIGHT_LANDSCAPE = f"""
SELECT insight_topic, insight_type, count(*) AS occurrences, count(DISTINCT query_hash) AS distinct_shapes,
       count(*) FILTER (is_opportunity) AS opportunities,
       list_sort(list_distinct(flatten(list(suggestions)))) AS suggestions
FROM {_insights_subquery("2026-06-24")} GROUP BY 1, 2"""

INSIGHT_DETAILS = f"""
SELECT * EXCLUDE (message), message ->> field_name AS field_value FROM (
    SELECT * EXCLUDE (message_json), unnest(if(len(json_keys(message)) > 0, json_keys(message), [NULL])) AS field_name
    FROM (SELECT DISTINCT logged_at, entity_name AS warehouse_name, query_id, insight_topic, insight_type,
                 is_opportunity, suggestions, message_json,
                 if(json_valid(message_json), message_json, NULL) AS message
          FROM {_insights_subquery("2026-06-24")}))"""

_IS_PRUNING_INSIGHT = "insight_type IN ('AUTO_PRUNING', 'INDEX_AND_AUTO_PRUNING')"
_ADOPTION_METRICS = f"""
count(*) AS runs, count(DISTINCT query_hash) AS distinct_shapes, min(logged_at) AS first_seen,
max(logged_at) AS last_seen, avg(total_elapsed_time) / 1000 AS avg_elapsed_s
FROM {_insights_subquery("2026-06-01")} WHERE {_IS_PRUNING_INSIGHT}"""

INSIGHT_ADOPTION = f"""
SELECT 'DAY' AS scope, strftime(logged_at, '%Y-%m-%d') AS subject, {_ADOPTION_METRICS} GROUP BY 2
UNION ALL (SELECT 'SHAPE', query_hash, {_ADOPTION_METRICS} AND query_hash IS NOT NULL
           GROUP BY 2 HAVING runs > 1 ORDER BY runs DESC, 2 LIMIT 50)"""

INSIGHT_PRUNING_PAYOFF = f"""
SELECT query_id, insight_type, partitions_scanned, partitions_total,
       if(partitions_total > 0, {_rounded_pct("partitions_total - partitions_scanned", 1)}, NULL) AS pct_pruned,
       bytes_scanned, execution_time / 1000 AS execution_s, query_text[:200] AS preview
FROM (SELECT DISTINCT query_id, insight_type FROM {_insights_subquery("2026-06-24")} WHERE {_IS_PRUNING_INSIGHT})
JOIN query_history USING (query_id) ORDER BY pct_pruned DESC, 1, 2 LIMIT 50"""

LOGIN_FAILURE_AUDIT = """
SELECT logged_at, entity_name AS user_name, login_try.*, rank() OVER (ORDER BY logged_at DESC) AS recency
FROM account_log
WHERE record_type = 'LOGIN' AND date_trunc('hour', logged_at) = TIMESTAMP '2026-06-30 23:00:00'
  AND login_try.error_code IS NOT NULL"""
