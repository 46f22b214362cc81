"""Independent DuckDB reference queries for the customer jobs."""

USERS_DEDUP_UPSERT = """
SELECT user_id, user_name, email, sales_region, segment,
       CASE WHEN NOT second THEN 'untouched' WHEN bool_and(second) OVER (PARTITION BY user_id) THEN 'inserted'
            ELSE 'updated' END AS last_action
FROM (SELECT *, _ingested_at >= DATE '2026-01-01' AS second FROM raw_users)
WHERE user_id IS NOT NULL AND user_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY second DESC, _seq DESC) = 1"""

USER_HISTORY_SCD2 = """
WITH openings AS (
    SELECT *, first_value(user_name) OVER (PARTITION BY user_id ORDER BY _ingested_at DESC, _seq DESC) AS last_name
    FROM (SELECT DISTINCT *, to_json([segment, country, sales_region])::VARCHAR AS state FROM raw_users)
    WHERE user_id IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY _ingested_at, _seq))
SELECT user_id, (row_number() OVER w)::INT AS version_no, segment, country, sales_region,
       lag(segment) OVER w AS previous_segment, last_name AS user_name, _ingested_at AS valid_from,
       lead(_ingested_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM openings WINDOW w AS (PARTITION BY user_id ORDER BY _ingested_at, _seq)"""


def _erasure_counts_sql(table: str, join_key: str, closed_ids_cte: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows_before, count(id) AS rows_deleted,
       count(*) - count(id) AS rows_after, count(DISTINCT id) AS ids_deleted
FROM {table} LEFT JOIN {closed_ids_cte} ON id = {join_key}"""


USER_DELETE_CASCADE = f"""
WITH closed_users AS (
    SELECT user_id AS id FROM raw_users WHERE user_id IS NOT NULL
    GROUP BY 1 HAVING arg_max_null(segment, _seq) = 'closed'),
closed_accounts AS (
    SELECT account_id AS id FROM raw_accounts WHERE account_id IS NOT NULL
    GROUP BY 1 HAVING arg_max_null(user_id, _seq) IN (SELECT id FROM closed_users))
{_erasure_counts_sql("raw_users", "user_id", "closed_users")}
UNION ALL {_erasure_counts_sql("raw_orders", "customer_id", "closed_users")}
UNION ALL {_erasure_counts_sql("raw_accounts", "account_id", "closed_accounts")}
UNION ALL {_erasure_counts_sql("raw_trades", "account_id", "closed_accounts")}"""
