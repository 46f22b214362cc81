"""Independent DuckDB SQL reference queries for the refresh and lineage jobs."""

_LIVE_TABLES_CTE = """
live AS (
    SELECT *, if(regexp_full_match(lower(target_lag), '[0-9]+ (second|minute|hour|day)s?'),
                 epoch(TRY_CAST(target_lag AS INTERVAL))::BIGINT, NULL) AS goal
    FROM table_catalog WHERE deleted_at IS NULL),
edges AS (
    SELECT DISTINCT * FROM (SELECT qualified_name AS a, unnest(inputs) AS b FROM live) WHERE b IS NOT NULL)"""


def _transitive_closure_cte(edges: str) -> str:
    """Return a recursive CTE that runs a breadth-first search from every table at once."""
    return f"""
paths(a, b, hops) USING KEY (a, b) AS (
    SELECT a, b, 1 FROM {edges}
    UNION ALL
    SELECT DISTINCT p.a, e.b, p.hops + 1 FROM paths p JOIN {edges} e ON e.a = p.b
    ANTI JOIN recurring.paths seen ON seen.a = p.a AND seen.b = e.b)"""


TABLE_LINEAGE_CLOSURE = f"""
WITH RECURSIVE {_LIVE_TABLES_CTE}, {_transitive_closure_cte("edges")}
SELECT a AS qualified_name, b AS upstream_name, hops, b IN (SELECT qualified_name FROM live) AS upstream_is_live
FROM paths"""

DOWNSTREAM_IMPACT = f"""
WITH RECURSIVE {_LIVE_TABLES_CTE}, {_transitive_closure_cte("edges")}
SELECT b AS qualified_name, count(*) FILTER (hops = 1) AS direct_consumers, count(*) AS all_consumers,
       max(hops) AS farthest_hops, min(goal) AS tightest_goal_sec
FROM paths JOIN live ON qualified_name = a WHERE a <> b GROUP BY 1"""

EFFECTIVE_TARGET_LAG = f"""
WITH RECURSIVE {_LIVE_TABLES_CTE},
passing AS (SELECT a, b FROM edges JOIN live ON qualified_name = b WHERE target_lag ILIKE 'downstream'),
{_transitive_closure_cte("passing")}
SELECT qualified_name, goal AS declared_sec,
       if(target_lag ILIKE 'downstream',
          (SELECT min(c.goal) FROM paths JOIN live c ON c.qualified_name = a WHERE b = t.qualified_name),
          goal) AS effective_sec
FROM live t WHERE target_lag IS NOT NULL"""

REFRESH_LEVELS = f"""
WITH RECURSIVE {_LIVE_TABLES_CTE},
known AS (SELECT a, b FROM edges JOIN live ON qualified_name = b),
{_transitive_closure_cte("known")},
tangled AS (SELECT a FROM paths WHERE b IN (SELECT a FROM paths WHERE a = b)),
levels(name, level) AS (
    SELECT qualified_name, 0 FROM live WHERE qualified_name NOT IN (SELECT a FROM known)
    UNION SELECT a, level + 1 FROM levels JOIN known ON b = name WHERE a NOT IN (SELECT a FROM tangled))
SELECT *, suspended_upstreams > 0 OR qualified_name IN (
    SELECT qualified_name FROM live WHERE scheduling_state = 'SUSPENDED') AS is_stalled
FROM (
    SELECT qualified_name, (SELECT max(level) FROM levels WHERE name = t.qualified_name) AS refresh_level,
           (SELECT count(*) FROM paths JOIN live s ON s.qualified_name = b
            WHERE a = t.qualified_name AND a <> b AND s.scheduling_state = 'SUSPENDED') AS suspended_upstreams
    FROM live t)"""

_RUNS_CTE = """
runs AS (
    SELECT *, if(refresh_state = 'SUCCEEDED', date_diff('second', logged_at, end_time), NULL) AS took
    FROM (SELECT DISTINCT entity_name AS qualified_name, logged_at, refresh_run.* FROM account_log
          WHERE record_type = 'REFRESH' AND logged_at >= DATE '2026-06-24'))"""

REFRESH_HEALTH = f"""
WITH {_LIVE_TABLES_CTE}, {_RUNS_CTE},
gaps AS (
    SELECT qualified_name,
           date_diff('second', lag(end_time) OVER (PARTITION BY qualified_name ORDER BY end_time), end_time) AS gap
    FROM runs WHERE took IS NOT NULL),
ratios AS (
    SELECT qualified_name, sum(least(gap, goal)) / sum(gap) AS within_lag_ratio
    FROM gaps JOIN live USING (qualified_name) WHERE gap > 0 AND goal IS NOT NULL GROUP BY 1)
SELECT qualified_name, refresh_mode, refresh_mode_reason,
       count(*) FILTER (refresh_state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (refresh_state = 'FAILED') AS failed, avg(took) AS avg_sec, max(took) AS max_sec,
       coalesce(sum(took) FILTER (refresh_action = 'FULL'), 0)::BIGINT AS full_sec, within_lag_ratio
FROM live LEFT JOIN runs USING (qualified_name) LEFT JOIN ratios USING (qualified_name)
WHERE target_lag IS NOT NULL GROUP BY ALL"""

SLOWEST_REFRESHES = f"""
WITH {_LIVE_TABLES_CTE}, {_RUNS_CTE}
SELECT qualified_name, logged_at, refresh_action, refresh_trigger, took AS duration_sec, refresh_mode,
       took > goal AS outlasted_goal
FROM runs LEFT JOIN live USING (qualified_name) WHERE qualified_name IS NOT NULL AND took IS NOT NULL
ORDER BY took DESC, 1, 2, 3 NULLS FIRST, 4 NULLS FIRST LIMIT 20"""
