"""Independent DuckDB reference queries for the star-schema jobs. Surrogate keys are excluded."""


def _model(cutoff: str = "9999-12-31") -> str:
    """Return the CTEs that build the model from rows ingested before the cutoff."""
    cutoff_filter = f"_ingested_at < TIMESTAMP '{cutoff}'"
    return f"""
dates AS (
    SELECT price_date AS d FROM raw_prices WHERE {cutoff_filter} AND price_date IS NOT NULL
    UNION SELECT trade_date FROM raw_trades WHERE {cutoff_filter} AND trade_date IS NOT NULL),
securities AS (
    SELECT upper(ticker) AS ticker, min(_ingested_at) AS first_seen FROM raw_prices
    WHERE {cutoff_filter} AND ticker IS NOT NULL GROUP BY 1),
users AS (
    SELECT * FROM raw_users WHERE {cutoff_filter} AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _ingested_at, _seq) = 1),
accounts AS (
    SELECT * FROM (
        SELECT * FROM raw_accounts WHERE {cutoff_filter} AND account_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY _ingested_at, _seq) = 1)
    WHERE user_id IN (SELECT user_id FROM users)),
bars AS (
    SELECT * REPLACE (upper(p.ticker) AS ticker), TRY_CAST(close_price::VARCHAR AS DECIMAL(18,4)) AS close4
    FROM raw_prices p
    WHERE {cutoff_filter} AND ticker IS NOT NULL AND price_date IS NOT NULL AND isfinite(close_price)
    QUALIFY row_number() OVER (PARTITION BY upper(p.ticker), price_date ORDER BY _seq DESC) = 1),
trades AS (
    SELECT t.trade_id, t.trade_date, s.ticker, t.account_id, a.user_id, upper(t.side) AS side, t.quantity,
           t.price, t.notional, t.commission,
           CASE WHEN upper(t.side) = 'BUY' THEN t.quantity ELSE -t.quantity END AS signed_quantity,
           CASE WHEN upper(t.side) = 'BUY' THEN -t.notional ELSE t.notional END AS signed_cashflow
    FROM (SELECT * FROM raw_trades WHERE {cutoff_filter} AND trade_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY _seq DESC) = 1) t
    JOIN securities s ON s.ticker = upper(t.ticker)
    JOIN accounts a ON a.account_id = t.account_id
    WHERE t.trade_date IS NOT NULL),
mart AS (
    SELECT p.*, l.last_price,
           round(p.net_quantity::DECIMAL(20,0) * l.last_price, 2)::DECIMAL(38,2) AS market_value,
           (p.net_cashflow + market_value)::DECIMAL(38,2) AS unrealized_pnl
    FROM (SELECT account_id, ticker, user_id, sum(signed_quantity)::BIGINT AS net_quantity,
                 sum(signed_cashflow) AS net_cashflow, sum(commission) AS total_commission,
                 count(*) AS trade_count
          FROM trades GROUP BY ALL HAVING sum(signed_quantity) <> 0) p
    LEFT JOIN (SELECT ticker, close4 AS last_price FROM bars
               QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY price_date DESC) = 1) l USING (ticker))"""


def _table_sizes_sql(cutoff: str = "9999-12-31") -> str:
    return f"""
WITH {_model(cutoff)}
SELECT 'dim_date' AS table_name, count(*) AS n, NULL::DECIMAL(38,4) AS total FROM dates
UNION ALL SELECT 'dim_security', count(*), NULL FROM securities
UNION ALL SELECT 'dim_user', count(*), NULL FROM users
UNION ALL SELECT 'dim_account', count(*), NULL FROM accounts
UNION ALL SELECT 'fct_daily_prices', count(*), sum(close4) FROM bars
UNION ALL SELECT 'fct_trades', count(*), sum(signed_cashflow)::DECIMAL(38,4) FROM trades
UNION ALL SELECT 'mart_portfolio_pnl', count(*), sum(market_value)::DECIMAL(38,4) FROM mart"""


STAR_SCHEMA_LOAD = f"""
SELECT table_name, a.n AS first_rows, b.n AS final_rows, b.total AS control_total, 0::BIGINT AS key_violations
FROM ({_table_sizes_sql("2026-04-01")}) a JOIN ({_table_sizes_sql()}) b USING (table_name)"""

DIM_DATE_MERGE = f"""
WITH {_model()}
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, strftime(d, '%b') AS month_name, day(d)::INT AS day_of_month,
       dayofweek(d)::INT AS day_of_week, dayofweek(d) BETWEEN 1 AND 5 AS is_weekday
FROM dates"""

SECURITIES_WITHOUT_KEYS = f"""
WITH {_model()}
SELECT ticker, coalesce(company_name, ticker) AS company_name, coalesce(sector, 'Unknown') AS sector,
       CASE WHEN first_seen < TIMESTAMP '2026-04-01' THEN 1 ELSE 2 END AS load_no
FROM securities LEFT JOIN security_ref USING (ticker)"""

ACCOUNTS_WITHOUT_KEYS = f"""
WITH {_model()}
SELECT account_id, account_type, opening_balance, user_id, user_name, country, segment, signup_date
FROM accounts JOIN users USING (user_id)"""


def _price_facts_sql(cutoff: str = "9999-12-31") -> str:
    return f"""
WITH {_model(cutoff)}
SELECT ticker, strftime(price_date, '%Y%m%d')::INT AS date_key,
       TRY_CAST(open_price::VARCHAR AS DECIMAL(18,4)) AS open_price,
       TRY_CAST(high_price::VARCHAR AS DECIMAL(18,4)) AS high_price,
       TRY_CAST(low_price::VARCHAR AS DECIMAL(18,4)) AS low_price, close4 AS close_price, volume,
       lag(close4) OVER w AS prev_close,
       b.close_price / nullif(lag(b.close_price) OVER w, 0) - 1 AS daily_return,
       b.close_price / nullif(first_value(b.close_price) OVER w, 0) - 1 AS cumulative_return
FROM bars b WINDOW w AS (PARTITION BY ticker ORDER BY price_date)"""


FCT_DAILY_PRICES_LOAD = _price_facts_sql()

PRICE_FACT_PARTITION_RELOAD = f"""
WITH runs AS (
    SELECT 1 AS run_no, f FROM ({_price_facts_sql("2026-05-01")}) f
    UNION ALL SELECT 2, f FROM ({_price_facts_sql("2026-06-05")}) f
    UNION ALL SELECT 3, f FROM ({_price_facts_sql()}) f),
compared AS (SELECT *, lag(f) OVER (PARTITION BY f.ticker, f.date_key ORDER BY run_no) AS earlier FROM runs)
SELECT run_no, f.date_key // 100 AS month_key, count(*) FILTER (earlier IS NULL) AS rows_added,
       count(earlier) FILTER (earlier IS DISTINCT FROM f) AS rows_changed, count(*) AS row_count,
       sum(f.close_price) AS close_total, sum(f.prev_close) AS prev_close_total
FROM compared GROUP BY ALL HAVING rows_added + rows_changed > 0"""

CATALOG_TABLES_PUBLISH = """
WITH trades AS (
    FROM raw_trades WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY _seq DESC) = 1),
accounts AS (FROM raw_accounts QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY _seq DESC) = 1)
SELECT account_id, a._seq IS NOT NULL AS is_known, user_id, account_type, count(trade_id) AS trades,
       sum(notional) AS traded_notional, max(trade_date) AS last_trade_date
FROM trades FULL JOIN accounts a USING (account_id) WHERE account_id IS NOT NULL GROUP BY ALL"""

FCT_TRADES_LOAD = f"""
WITH {_model()}
SELECT trade_id, strftime(trade_date, '%Y%m%d')::INT AS trade_date_key, * EXCLUDE (trade_id, trade_date)
FROM trades"""

PORTFOLIO_PNL_MART = f"WITH {_model()} SELECT * FROM mart"

SECTOR_EXPOSURE = f"""
WITH {_model()}
SELECT coalesce(r.sector, 'Unknown') AS sector, count(*) AS positions, sum(market_value) AS market_value,
       sum(unrealized_pnl) AS pnl
FROM mart LEFT JOIN security_ref r USING (ticker) GROUP BY 1"""

MONTHLY_NOTIONAL_BY_SEGMENT = f"""
WITH {_model()},
months AS (
    SELECT segment, date_trunc('month', trade_date) AS m, count(*) AS trades, sum(notional) AS traded_notional
    FROM trades JOIN users USING (user_id) GROUP BY ALL)
SELECT a.segment, year(a.m)::INT AS year, month(a.m)::INT AS month, a.trades, a.traded_notional,
       100 * (a.traded_notional::DOUBLE / nullif(b.traded_notional::DOUBLE, 0) - 1) AS change_pct
FROM months a LEFT JOIN months b ON a.segment IS NOT DISTINCT FROM b.segment AND b.m = a.m - INTERVAL 1 MONTH"""
