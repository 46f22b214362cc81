"""Independent DuckDB SQL reference queries for the market jobs."""

CLEAN_PRICES = """
closes AS (
    SELECT upper(p.ticker) AS ticker, price_date, close_price, volume FROM raw_prices p
    WHERE p.ticker IS NOT NULL AND price_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY upper(p.ticker), price_date ORDER BY _seq DESC) = 1),
last_closes AS (SELECT ticker, arg_max(close_price, price_date) AS last_close FROM closes GROUP BY 1),
returns AS (
    SELECT *, close_price / lag(close_price) OVER w - 1 AS r, 1 - close_price / max(close_price) OVER w AS fall
    FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY price_date))"""


def _ema_ctes(start_date: str) -> str:
    return f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY price_date) AS n,
           row_number() OVER (PARTITION BY ticker ORDER BY price_date DESC) AS back,
           close_price - lag(close_price) OVER (PARTITION BY ticker ORDER BY price_date) AS change
    FROM closes WHERE price_date >= DATE '{start_date}'),
averages(ticker, n, fast, slow, signal) AS (
    SELECT ticker, n, close_price, close_price, 0::DOUBLE FROM numbered WHERE n = 1
    UNION ALL
    SELECT ticker, n, f, s, signal + 0.2 * (f - s - signal) FROM (
        SELECT b.ticker, b.n, a.signal, a.fast + 2 / 13 * (b.close_price - a.fast) AS f,
               a.slow + 2 / 27 * (b.close_price - a.slow) AS s
        FROM averages a JOIN numbered b ON b.ticker = a.ticker AND b.n = a.n + 1))"""


MACD_DAILY_SERIES = f"""
WITH RECURSIVE {CLEAN_PRICES}, {_ema_ctes("0001-01-01")}
SELECT ticker, price_date, fast AS ema_12, slow AS ema_26, fast - slow AS macd_line, signal AS signal_line,
       fast - slow - signal AS histogram,
       CASE WHEN fast - slow - signal > 1e-9 THEN 'BULLISH' ELSE 'BEARISH' END AS crossover
FROM averages JOIN numbered USING (ticker, n)"""

TECHNICAL_INDICATOR_SNAPSHOT = f"""
WITH RECURSIVE {CLEAN_PRICES}, {_ema_ctes("2026-01-01")},
latest AS (
    SELECT ticker, arg_max(close_price, n) AS current_price, arg_max(fast - slow, n) AS line,
           arg_max(signal, n) AS signal,
           if(count(*) >= 20, avg(close_price) FILTER (back <= 20), NULL) AS sma_20,
           if(count(*) >= 50, avg(close_price) FILTER (back <= 50), NULL) AS sma_50,
           if(count(*) >= 20, min(close_price) FILTER (back <= 20), NULL) AS support_level,
           if(count(*) >= 20, max(close_price) FILTER (back <= 20), NULL) AS resistance_level,
           if(count(*) >= 15, avg(greatest(change, 0)) FILTER (back <= 14), NULL) AS gain,
           avg(greatest(-change, 0)) FILTER (back <= 14) AS loss,
           if(count(volume) FILTER (back <= 20) = 20, sum(volume) FILTER (back <= 20), NULL) AS volumes,
           max(volume) FILTER (back = 1) AS last_volume,
           coalesce(max(close_price) FILTER (back = 22), arg_min(close_price, n)) AS month_ago
    FROM averages JOIN numbered USING (ticker, n) GROUP BY 1)
SELECT ticker, current_price, sma_20, sma_50,
       if(current_price - sma_20 > 1e-9, 'ABOVE', 'BELOW') AS price_vs_sma20,
       if(current_price - sma_50 > 1e-9, 'ABOVE', 'BELOW') AS price_vs_sma50,
       100 - 100 / (1 + gain / if(loss = 0, 1e-9, loss)) AS rsi_14,
       CASE WHEN rsi_14 > 70 THEN 'OVERBOUGHT' WHEN rsi_14 < 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS rsi_signal,
       line AS macd_line, signal AS macd_signal_line, line - signal AS macd_histogram,
       if(line - signal > 1e-9, 'BULLISH', 'BEARISH') AS macd_crossover, support_level, resistance_level,
       CASE WHEN last_volume * 100 > volumes * 6 THEN 'HIGH' WHEN last_volume * 100 < volumes * 4 THEN 'LOW'
            ELSE 'NORMAL' END AS volume_vs_avg,
       100 * (current_price - month_ago) / month_ago AS monthly_change_pct
FROM latest"""

QUOTE_SNAPSHOT = f"""
WITH {CLEAN_PRICES},
quotes AS (
    SELECT ticker, list(close_price ORDER BY price_date DESC) AS newest,
           max(close_price) FILTER (price_date >= DATE '2025-07-01') AS high_52w,
           min(close_price) FILTER (price_date >= DATE '2025-07-01') AS low_52w
    FROM closes GROUP BY 1),
sized AS (
    SELECT *, newest[1]::VARCHAR::DECIMAL(22,6) * shares_outstanding::DECIMAL(16,0) AS cap
    FROM quotes LEFT JOIN security_ref USING (ticker))
SELECT ticker, newest[1] AS current_price, newest[2] AS previous_close,
       coalesce(100 * (newest[1] - newest[2]) / greatest(newest[2], 1), 0) AS day_change_pct, high_52w, low_52w,
       (ask - bid)::DECIMAL(18,4) AS spread, newest[1] * shares_outstanding AS market_cap,
       CASE WHEN coalesce(cap, 0) = 0 THEN 'N/A'
            WHEN cap >= 1e12 THEN printf('$%.2fT', round(cap, -10)::DOUBLE / 1e12)
            WHEN cap >= 1e9 THEN printf('$%.2fB', round(cap, -7)::DOUBLE / 1e9)
            WHEN cap >= 1e6 THEN printf('$%.2fM', round(cap, -4)::DOUBLE / 1e6)
            ELSE printf('$%,d', round(cap)::BIGINT) END AS market_cap_label
FROM sized"""

OPTION_MONEYNESS = f"""
WITH {CLEAN_PRICES},
options AS (
    SELECT DISTINCT ticker, o.option_type, o.strike, o.expiry
    FROM (SELECT ticker, unnest(option_chain) AS o FROM security_ref)
    WHERE o.option_type IN ('CALL', 'PUT') AND o.strike IS NOT NULL AND o.expiry >= DATE '2026-07-01')
SELECT ticker, option_type, strike, expiry, TRY_CAST(last_close::VARCHAR AS DECIMAL(18,4)) AS spot,
       if(spot IS NULL, NULL, greatest(if(option_type = 'CALL', spot - strike, strike - spot), 0))::DECIMAL(18,4)
           AS intrinsic_value,
       CASE WHEN spot IS NULL THEN NULL WHEN abs(strike - spot) <= spot::DECIMAL(30,4) * 0.01 THEN 'ATM'
            WHEN intrinsic_value > 0 THEN 'ITM' ELSE 'OTM' END AS moneyness
FROM options LEFT JOIN last_closes USING (ticker)"""

SECURITY_RISK_METRICS = f"""
WITH {CLEAN_PRICES},
paired AS (SELECT *, if(r IS NULL, NULL, avg(r) OVER (PARTITION BY price_date)) AS m FROM returns)
SELECT ticker, count(r) AS return_days, stddev_samp(r) AS volatility, avg(r) / nullif(stddev_samp(r), 0) AS sharpe,
       covar_samp(r, m) / nullif(var_samp(m), 0) AS beta, avg(r - m) AS alpha, max(fall) AS max_drawdown
FROM paired GROUP BY 1"""

ROLLING_PRICE_STATISTICS = f"""
WITH {CLEAN_PRICES}
SELECT ticker, price_date, close_price, r AS daily_return,
       if(count(*) OVER w = 20, avg(close_price) OVER w, NULL) AS moving_average,
       if(count(*) OVER w = 20, min(close_price) OVER w, NULL) AS support_level,
       if(count(*) OVER w = 20, max(close_price) OVER w, NULL) AS resistance_level,
       if(count(r) OVER w = 20, stddev_samp(r) OVER w, NULL) AS volatility, fall AS drawdown
FROM returns WINDOW w AS (PARTITION BY ticker ORDER BY price_date ROWS 19 PRECEDING)"""

SPLIT_ADJUSTED_PRICES = f"""
WITH {CLEAN_PRICES},
splits AS (
    SELECT DISTINCT ticker, a.ex_date, a.amount
    FROM (SELECT ticker, unnest(corporate_actions) AS a FROM security_ref)
    WHERE a.action_type = 'SPLIT' AND a.amount > 0 AND a.ex_date <= DATE '2026-07-01')
SELECT c.ticker, price_date, close_price, coalesce(product(amount::DOUBLE), 1) AS split_factor,
       close_price / split_factor AS adjusted_close, volume::DOUBLE * split_factor AS adjusted_volume
FROM closes c LEFT JOIN splits s ON s.ticker = c.ticker AND s.ex_date > c.price_date
GROUP BY c.ticker, price_date, close_price, volume"""
