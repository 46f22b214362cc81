"""Independent DuckDB SQL reference queries for the data-quality jobs."""


def _constraint_audit_sql(
    name: str, table: str, key: str, violation_condition: str
) -> str:
    return f"""
SELECT '{name}' AS constraint_name, count(*) AS checked_rows, count(*) FILTER (bad) AS violating_rows,
       count(DISTINCT row({key})) FILTER (bad) AS violating_keys, violating_rows = 0 AS trusted
FROM (SELECT *, {violation_condition} AS bad FROM {table} t)"""


def _unique_audit_sql(name: str, table: str, key: str) -> str:
    return _constraint_audit_sql(
        name, table, key, f"count(*) OVER (PARTITION BY {key}) > 1"
    )


def _foreign_key_audit_sql(
    name: str, table: str, key: str, parent_table: str, parent_key: str
) -> str:
    return _constraint_audit_sql(
        name,
        table,
        key,
        f"NOT EXISTS (SELECT 1 FROM {parent_table} p WHERE p.{parent_key} = t.{key})",
    )


KEY_CONSTRAINT_AUDIT = " UNION ALL ".join(
    [
        _unique_audit_sql("users_pk", "raw_users", "user_id"),
        _unique_audit_sql("users_email", "raw_users", "email"),
        _unique_audit_sql("accounts_pk", "raw_accounts", "account_id"),
        _unique_audit_sql("trades_pk", "raw_trades", "trade_id"),
        _unique_audit_sql("prices_pk", "raw_prices", "ticker, price_date"),
        _unique_audit_sql("securities_pk", "security_ref", "ticker"),
        _constraint_audit_sql(
            "users_name", "raw_users", "user_name", "user_name IS NULL"
        ),
        _foreign_key_audit_sql(
            "accounts_user", "raw_accounts", "user_id", "raw_users", "user_id"
        ),
        _foreign_key_audit_sql(
            "orders_customer", "raw_orders", "customer_id", "raw_users", "user_id"
        ),
        _foreign_key_audit_sql(
            "trades_account", "raw_trades", "account_id", "raw_accounts", "account_id"
        ),
    ]
)

RULE_VIOLATIONS = r"""
SELECT 'trade_side' AS rule_name, _seq AS row_seq, side AS bad_value FROM raw_trades
WHERE side IS NULL OR upper(side) NOT IN ('BUY', 'SELL')
UNION SELECT 'trade_quantity', _seq, quantity::VARCHAR FROM raw_trades WHERE quantity <= 0
UNION SELECT 'trade_notional', _seq, notional::VARCHAR FROM raw_trades
WHERE abs(notional - quantity::DECIMAL(19,0) * price) > 0.01
UNION SELECT 'trade_freshness', _seq, trade_date::VARCHAR FROM raw_trades WHERE trade_date < _ingested_at::DATE - 3
UNION SELECT 'user_email', _seq, email FROM raw_users
WHERE NOT regexp_full_match(email, '[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+')
UNION SELECT 'order_amount', _seq, amount::VARCHAR FROM raw_orders WHERE amount < 0
UNION SELECT 'order_customer', _seq, NULL FROM raw_orders WHERE customer_id IS NULL"""

SOURCE_FRESHNESS = """
SELECT *, date_diff('second', latest_record, TIMESTAMP '2026-07-01') AS lag_sec,
       CASE WHEN lag_sec IS NULL THEN 'EMPTY' WHEN lag_sec > 86400 THEN 'STALE' WHEN lag_sec > 10800 THEN 'LATE'
            ELSE 'FRESH' END AS status
FROM (
    SELECT 'raw_trades' AS table_name, max(_ingested_at) FILTER (_ingested_at <= '2026-07-01') AS latest_record
    FROM raw_trades
    UNION ALL SELECT 'raw_prices', max(_ingested_at) FILTER (_ingested_at <= '2026-07-01') FROM raw_prices
    UNION ALL SELECT 'raw_users', max(_ingested_at) FILTER (_ingested_at <= '2026-07-01') FROM raw_users
    UNION ALL SELECT 'raw_accounts', max(_ingested_at) FILTER (_ingested_at <= '2026-07-01') FROM raw_accounts
    UNION ALL SELECT 'raw_orders', max(_ingested_at) FILTER (_ingested_at <= '2026-07-01') FROM raw_orders
    UNION ALL SELECT 'metering_history', max(end_time) FILTER (end_time <= '2026-07-01') FROM metering_history
    UNION ALL SELECT 'query_history', max(end_time) FILTER (end_time <= '2026-07-01') FROM query_history
    UNION ALL SELECT 'account_log', max(logged_at) FILTER (logged_at <= '2026-07-01') FROM account_log)"""

PRICE_FEED_RECONCILIATION = """
WITH quotes AS (
    SELECT _source, upper(p.ticker) AS ticker, price_date, if(isfinite(close_price), close_price, NULL) AS c, volume
    FROM raw_prices p WHERE p.ticker IS NOT NULL AND price_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _source, upper(p.ticker), price_date ORDER BY _seq DESC) = 1),
m AS (SELECT * FROM quotes WHERE _source = 'main_feed'),
b AS (SELECT * FROM quotes WHERE _source = 'backup_feed')
SELECT ticker, price_date,
       CASE WHEN m._source IS NULL THEN 'missing_in_main' WHEN b._source IS NULL THEN 'missing_in_backup'
            WHEN m.c IS DISTINCT FROM b.c THEN 'close_mismatch'
            WHEN m.volume IS DISTINCT FROM b.volume THEN 'volume_mismatch' END AS break_type,
       m.c AS main_close, b.c AS backup_close, m.volume AS main_volume, b.volume AS backup_volume
FROM m FULL JOIN b USING (ticker, price_date) WHERE break_type IS NOT NULL AND ticker IN (SELECT ticker FROM b)"""

CREDIT_ANOMALY_FLAGS = """
WITH daily AS (
    SELECT entity_name AS warehouse_name, start_time::DATE AS usage_date, sum(credits_used) AS credits,
           (credits * 1000000)::BIGINT AS x
    FROM metering_history WHERE service_type = 'WAREHOUSE_METERING' AND entity_name IS NOT NULL GROUP BY 1, 2),
whole AS (
    SELECT warehouse_name, avg(x) AS mean, stddev_samp(x) AS spread, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.75) AS q3 FROM daily GROUP BY 1),
compared AS (
    SELECT *, median(x) OVER (PARTITION BY warehouse_name, isodow(usage_date)) AS usual,
           (SELECT y.x FROM daily y WHERE y.warehouse_name = d.warehouse_name AND y.usage_date = d.usage_date - 1)
               AS before
    FROM daily d)
SELECT warehouse_name, usage_date, credits, coalesce(abs(x - mean) > 3 * spread, false) AS by_stddev,
       x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS by_iqr,
       coalesce(before > 0 AND abs(x - before) > before / 2, false) AS by_change,
       usual > 0 AND abs(x - usual) > usual / 2 AS by_weekday
FROM compared JOIN whole USING (warehouse_name)"""


def _fanout_sql(
    name: str,
    left_table: str,
    left_key: str,
    right_table: str,
    right_key: str,
    measure: str,
) -> str:
    return f"""
SELECT '{name}' AS join_name, left_rows, right_rows, joined_rows, joined_sum, safe_sum, multiplying_keys,
       joined_rows / nullif(left_rows, 0) AS fanout, joined_rows / nullif(left_rows * right_rows, 0) AS cross_share
FROM (SELECT count(*) AS left_rows, sum({measure}) AS safe_sum FROM {left_table}),
     (SELECT count(*) AS right_rows FROM {right_table}),
     (SELECT count(*) AS joined_rows, sum({measure}) AS joined_sum
      FROM {left_table} l LEFT JOIN {right_table} r ON l.{left_key} = r.{right_key}),
     (SELECT count(*) AS multiplying_keys FROM (
         SELECT 1 FROM {right_table} WHERE {right_key} IN (SELECT {left_key} FROM {left_table})
         GROUP BY {right_key} HAVING count(*) > 1))"""


JOIN_FANOUT_CHECK = " UNION ALL ".join(
    [
        _fanout_sql(
            "orders_users",
            "raw_orders",
            "customer_id",
            "raw_users",
            "user_id",
            "amount",
        ),
        _fanout_sql(
            "trades_accounts",
            "raw_trades",
            "account_id",
            "raw_accounts",
            "account_id",
            "notional",
        ),
        _fanout_sql(
            "trades_prices", "raw_trades", "ticker", "raw_prices", "ticker", "notional"
        ),
    ]
)

JOIN_KEY_SKEW_REPORT = """
WITH counts AS (
    SELECT 'raw_trades.account_id' AS key_name, account_id::VARCHAR AS key_value, count(*) AS row_count
    FROM raw_trades GROUP BY 2
    UNION ALL SELECT 'raw_trades.ticker', ticker, count(*) FROM raw_trades GROUP BY 2
    UNION ALL SELECT 'raw_orders.customer_id', customer_id::VARCHAR, count(*) FROM raw_orders GROUP BY 2
    UNION ALL SELECT 'query_history.query_hash', query_hash, count(*) FROM query_history GROUP BY 2)
SELECT key_name, (row_number() OVER (PARTITION BY key_name ORDER BY row_count DESC, key_value))::INT AS hot_rank,
       key_value, row_count, row_count / sum(row_count) OVER k AS row_share,
       quantile_cont(row_count, 0.5) OVER k AS median_rows, quantile_cont(row_count, 0.99) OVER k AS p99_rows,
       row_count / median_rows AS skew_ratio
FROM counts WINDOW k AS (PARTITION BY key_name) QUALIFY hot_rank <= 10"""

_LANDING_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, day, cell.kind, cell.text FROM (
        UNPIVOT (SELECT _ingested_at::DATE AS day, {{kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR}} AS "\\0"
                 FROM {table})
        ON COLUMNS(* EXCLUDE day) INTO NAME column_name VALUE cell)"""
    for table in ("raw_trades", "raw_prices", "raw_users", "raw_accounts", "raw_orders")
)

LANDING_COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT *, CASE WHEN kind <> 'DOUBLE' THEN text WHEN isfinite(text::DOUBLE) THEN (text::DOUBLE + 0)::VARCHAR END AS v
    FROM ({_LANDING_CELLS})),
measured AS (
    SELECT *, count(v) OVER (PARTITION BY table_name, column_name, v) AS frequency,
           100.0 * count_if(v IS NULL) OVER days / count(*) OVER days AS null_pct,
           CASE WHEN kind IN ('DATE', 'TIMESTAMP') THEN v::TIMESTAMP END AS moment,
           CASE WHEN kind = 'VARCHAR' THEN length(v) WHEN kind NOT IN ('DATE', 'TIMESTAMP') THEN v::DOUBLE END AS number
    FROM cells WINDOW days AS (PARTITION BY table_name, column_name, day))
SELECT table_name, column_name, count(kind) AS row_count, count(kind) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count, coalesce(max(frequency), 0) AS top_count, min(number) AS min_number,
       max(number) AS max_number, min(moment) AS min_time, max(moment) AS max_time,
       first(day ORDER BY null_pct DESC, day) FILTER (null_pct > 0) AS worst_day,
       max(null_pct) FILTER (null_pct > 0) AS worst_null_pct
FROM information_schema.columns LEFT JOIN measured USING (table_name, column_name)
WHERE table_name IN ('raw_trades', 'raw_prices', 'raw_users', 'raw_accounts', 'raw_orders') GROUP BY ALL"""
