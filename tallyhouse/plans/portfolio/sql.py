"""Independent DuckDB SQL reference queries for the portfolio jobs."""

from tallyhouse.plans.markets.sql import CLEAN_PRICES

_CLEAN_CTES = f"""{CLEAN_PRICES},
trades AS (
    SELECT * REPLACE (upper(ticker) AS ticker, coalesce(commission, 0) AS commission),
           coalesce(upper(side) = 'BUY', false) AS buys, if(buys, quantity, -quantity) AS shares,
           coalesce(if(buys, -notional, notional), 0) AS cash,
           trade_date + CASE isodow(trade_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS settles
    FROM (SELECT * FROM raw_trades WHERE trade_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY _seq DESC) = 1)
    WHERE account_id IS NOT NULL AND ticker IS NOT NULL AND trade_date IS NOT NULL AND quantity IS NOT NULL),
accounts AS (
    SELECT * FROM raw_accounts WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY _seq DESC) = 1),
positions AS (
    SELECT account_id, ticker, sum(shares)::BIGINT AS held, sum(cash - commission) AS net_cash,
           held * any_value(last_close) AS worth
    FROM trades LEFT JOIN last_closes USING (ticker) GROUP BY 1, 2)"""

AVERAGE_COST_PNL = f"""
WITH RECURSIVE {_CLEAN_CTES},
steps AS (
    SELECT account_id, ticker, shares, price::DOUBLE AS price, commission,
           row_number() OVER (PARTITION BY account_id, ticker ORDER BY trade_date, trade_id) AS n
    FROM trades WHERE quantity > 0 AND price IS NOT NULL),
walk(account_id, ticker, n, held, cost, invested, realized) AS (
    SELECT account_id, ticker, n, shares, price, abs(shares) * price, 0::DOUBLE FROM steps WHERE n = 1
    UNION ALL
    SELECT s.account_id, s.ticker, s.n, held + shares,
           CASE WHEN held * sign(shares) >= 0
                THEN (abs(held) * cost + abs(shares) * price) / abs(held + shares)
                WHEN abs(shares) > abs(held) THEN price ELSE cost END,
           invested + price * if(held * sign(shares) >= 0, abs(shares), greatest(abs(shares) - abs(held), 0)),
           realized + if(held * sign(shares) >= 0, 0, least(abs(shares), abs(held)) * (price - cost) * sign(held))
    FROM walk w JOIN steps s ON s.account_id = w.account_id AND s.ticker = w.ticker AND s.n = w.n + 1)
SELECT account_id, ticker, held AS net_quantity, if(held = 0, NULL, cost) AS avg_cost, invested,
       realized AS realized_gross, realized - fees AS realized_net,
       if(held = 0, 0, held * (last_close - cost)) AS unrealized,
       100 * (realized_net + unrealized) / nullif(invested, 0) AS return_pct
FROM walk
JOIN (SELECT account_id, ticker, max(n) AS n, sum(commission)::DOUBLE AS fees FROM steps GROUP BY ALL)
    USING (account_id, ticker, n)
LEFT JOIN last_closes USING (ticker)"""

DAILY_MARK_TO_MARKET = f"""
WITH {_CLEAN_CTES},
daily AS (
    SELECT account_id, ticker, mark_date, sum(shares)::DECIMAL(20,0) AS held, sum(cash) AS cash
    FROM trades JOIN (SELECT DISTINCT price_date AS mark_date FROM closes) ON trade_date <= mark_date
    GROUP BY ALL),
marks AS (
    SELECT account_id, mark_date,
           coalesce(sum(held * TRY_CAST(close_price::VARCHAR AS DECIMAL(18,4))), 0)::DECIMAL(38,4) AS market_value,
           sum(cash)::DECIMAL(38,2) AS net_cashflow
    FROM daily d ASOF LEFT JOIN closes c ON c.ticker = d.ticker AND c.price_date <= d.mark_date GROUP BY ALL)
SELECT *, (max(pnl) OVER (PARTITION BY account_id ORDER BY mark_date) - pnl)::DECIMAL(38,4) AS drawdown
FROM (SELECT *, market_value + net_cashflow::DECIMAL(38,4) AS pnl FROM marks)"""

PORTFOLIO_VALUE_AT_RISK = f"""
WITH {_CLEAN_CTES},
open AS (SELECT * FROM positions WHERE held <> 0 AND worth IS NOT NULL),
profits AS (
    SELECT account_id, s.price_date, sum(worth * coalesce(r, 0)) AS profit
    FROM open o CROSS JOIN (SELECT DISTINCT price_date FROM returns WHERE r IS NOT NULL) s
    LEFT JOIN returns ON returns.ticker = o.ticker AND returns.price_date = s.price_date GROUP BY ALL)
SELECT * FROM (SELECT account_id, count(*) AS positions, sum(worth) AS market_value FROM open GROUP BY 1)
LEFT JOIN (SELECT account_id, -quantile_cont(profit, 0.05) AS var_95 FROM profits GROUP BY 1) USING (account_id)"""

DIVIDEND_ENTITLEMENTS = f"""
WITH {_CLEAN_CTES},
dividends AS (
    SELECT ticker, ex_date, sum(amount)::DECIMAL(18,4) AS per_share FROM (
        SELECT DISTINCT ticker, a.ex_date, a.amount
        FROM (SELECT ticker, unnest(corporate_actions) AS a FROM security_ref)
        WHERE a.action_type = 'DIVIDEND' AND a.amount > 0 AND a.ex_date IS NOT NULL)
    GROUP BY ALL),
holders AS (
    SELECT account_id, ticker, ex_date, sum(shares)::BIGINT AS shares, per_share
    FROM dividends JOIN trades USING (ticker) WHERE trade_date < ex_date GROUP BY ALL HAVING sum(shares) > 0)
SELECT h.*, (shares::DECIMAL(20,0) * per_share)::DECIMAL(38,4) AS payout,
       100 * per_share::DOUBLE / close_price AS yield_pct
FROM holders h ASOF LEFT JOIN closes c ON c.ticker = h.ticker AND c.price_date < h.ex_date"""

SETTLEMENT_NETTING = f"""
WITH {_CLEAN_CTES}
SELECT account_id, settles AS settlement_date, count(*) AS trades,
       sum(if(buys, -cash, 0) + commission) AS owed_by_account, sum(if(buys, 0, cash)) AS owed_to_account,
       abs(owed_by_account - owed_to_account) AS net_payment,
       CASE sign(owed_by_account - owed_to_account) WHEN 1 THEN 'ACCOUNT' WHEN -1 THEN 'BROKER' ELSE 'NONE' END
           AS payer
FROM trades GROUP BY 1, 2"""

TRADES_IN_BASE_CURRENCY = f"""
WITH {_CLEAN_CTES},
priced AS (
    SELECT trade_id, trade_date, notional, coalesce(currency, 'USD') AS currency,
           nullif(currency, 'USD') || 'USD' AS pair
    FROM trades LEFT JOIN security_ref USING (ticker))
SELECT trade_id, currency, c.price_date AS rate_date, if(currency = 'USD', 1, close_price) AS rate,
       notional::DOUBLE * rate AS notional_usd, if(currency = 'USD', 0, 10000 * (last_close - rate)) AS pips_since
FROM priced p ASOF LEFT JOIN closes c ON c.ticker = p.pair AND c.price_date <= p.trade_date
LEFT JOIN last_closes l ON l.ticker = p.pair"""

FUND_NAV_AND_FEES = f"""
WITH {_CLEAN_CTES}
SELECT account_id, opening_balance::DOUBLE / 100 AS units,
       (opening_balance + coalesce(sum(net_cash), 0))::DOUBLE + coalesce(sum(worth), 0) AS fund_value,
       fund_value / units AS nav_per_unit, greatest(0.02 * fund_value, 0) AS management_fee,
       greatest(0.2 * (fund_value - opening_balance), 0) AS performance_fee
FROM accounts LEFT JOIN positions USING (account_id) WHERE account_type = 'fund' AND opening_balance > 0
GROUP BY account_id, opening_balance"""

MARGIN_EXPOSURE = f"""
WITH {_CLEAN_CTES}
SELECT account_id, count(*) FILTER (held > 0) AS long_positions, count(*) FILTER (held < 0) AS short_positions,
       count(*) FILTER (held = 0) AS flat_positions, coalesce(sum(abs(worth)), 0) AS gross_exposure,
       (coalesce(opening_balance, 0) + coalesce(sum(net_cash), 0))::DOUBLE + coalesce(sum(worth), 0) AS equity,
       if(equity > 0, gross_exposure / equity, NULL) AS leverage, equity < 0.25 * gross_exposure AS margin_call
FROM accounts LEFT JOIN positions USING (account_id) WHERE account_type = 'margin'
GROUP BY account_id, opening_balance"""

BACK_OFFICE_REPORTS = f"""
WITH {_CLEAN_CTES},
book AS (
    SELECT account_id, ticker, sum(shares)::DECIMAL(20,0) AS held,
           sum(if(settles <= DATE '2026-06-30', cash - commission, 0)) AS settled,
           sum(if(settles > DATE '2026-06-30', cash - commission, 0)) AS pending,
           count(*) FILTER (trade_date = DATE '2026-06-30') AS today,
           count(*) FILTER (coalesce(abs(notional - quantity::DECIMAL(19,0) * price) > 0.01, true)) AS broken
    FROM trades WHERE trade_date <= DATE '2026-06-30' GROUP BY ALL),
marks AS (
    SELECT ticker, TRY_CAST(arg_max(close_price, price_date)::VARCHAR AS DECIMAL(18,4)) AS mark
    FROM closes WHERE price_date <= DATE '2026-06-30' GROUP BY 1)
SELECT account_id, count(*) FILTER (held <> 0) AS open_positions,
       coalesce(sum(held * mark), 0)::DECIMAL(38,4) AS market_value, sum(settled) AS settled_cash,
       sum(pending) AS pending_cash, market_value + (settled_cash + pending_cash)::DECIMAL(38,4) AS net_pnl,
       sum(today)::BIGINT AS trades_today, sum(broken)::BIGINT AS breaks
FROM book LEFT JOIN marks USING (ticker) GROUP BY 1"""

TOP_SECURITIES_PER_COUNTRY = f"""
WITH {_CLEAN_CTES},
customers AS (
    SELECT * FROM raw_users WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _seq DESC) = 1)
SELECT country, ticker, count(*) AS trades, sum(notional) AS traded_notional,
       (rank() OVER w)::INT AS trade_rank, (dense_rank() OVER w)::INT AS dense_trade_rank
FROM trades JOIN accounts USING (account_id) JOIN customers USING (user_id)
WHERE segment IN ('premium', 'institution') GROUP BY 1, 2
WINDOW w AS (PARTITION BY country ORDER BY count(*) DESC) QUALIFY trade_rank <= 5"""

TRADING_STREAKS = f"""
WITH {_CLEAN_CTES},
days AS (
    SELECT account_id, trade_date, count(*) AS n,
           lag(trade_date) OVER (PARTITION BY account_id ORDER BY trade_date) AS before
    FROM trades WHERE isodow(trade_date) <= 5 GROUP BY 1, 2),
gaps AS (
    SELECT *, len([d FOR d IN range(before + 1, trade_date, INTERVAL 1 DAY) IF isodow(d) <= 5]) AS gap FROM days),
runs AS (
    SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY account_id ORDER BY trade_date) AS run FROM gaps)
SELECT account_id, min(trade_date) AS first_day, max(trade_date) AS last_day, count(*)::INT AS active_days,
       sum(n)::BIGINT AS trades, nullif(max(gap), 0)::INT AS gap_before
FROM runs GROUP BY account_id, run"""

BOND_COUPON_SCHEDULE = """
WITH trades AS (
    SELECT * FROM raw_bond_trades WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY _seq DESC) = 1),
paydays AS (
    SELECT bond_id, p.pay_date, coalesce(min(p.ex_date), p.pay_date) AS ex_date
    FROM (SELECT bond_id, unnest(payments) AS p FROM bond_ref) WHERE p.pay_date IS NOT NULL GROUP BY 1, 2),
holders AS (
    SELECT account_id, bond_id, pay_date, ex_date, sum(if(upper(side) = 'BUY', quantity, -quantity)) AS held
    FROM paydays JOIN trades USING (bond_id) WHERE trade_date < ex_date AND account_id IS NOT NULL GROUP BY ALL)
SELECT account_id, bond_id, pay_date, ex_date, currency, held::BIGINT AS units,
       ((held * (face_value::DECIMAL(24,2) * 100)::HUGEINT * (coupon_pct::DECIMAL(24,4) * 10000)::HUGEINT
         + 500000::HUGEINT * payments_per_year) // (1000000::HUGEINT * payments_per_year))::DECIMAL(38,0) * 0.01
           AS coupon_due,
       if(pay_date = maturity_date, held::DECIMAL(20,0) * face_value, 0)::DECIMAL(38,2) AS principal_due
FROM holders JOIN bond_ref USING (bond_id)
WHERE held > 0 AND face_value > 0 AND payments_per_year > 0 AND coupon_pct >= 0"""

FCT_CORPORATE_ACTIONS_LOAD = f"""
WITH {_CLEAN_CTES},
actions AS (
    SELECT ticker, ex_date, coalesce(product(amount) FILTER (action_type = 'SPLIT'), 1) AS split_ratio,
           coalesce(sum(amount) FILTER (action_type = 'DIVIDEND'), 0)::DECIMAL(38,4) AS per_share
    FROM (SELECT DISTINCT ticker, unnest(corporate_actions, recursive := true) FROM security_ref)
    WHERE action_type IN ('SPLIT', 'DIVIDEND') AND amount > 0 AND ex_date <= DATE '2026-07-01' GROUP BY ALL),
restated AS (
    SELECT account_id, a.*, shares * (
        SELECT coalesce(product(split_ratio), 1) FROM actions earlier
        WHERE earlier.ticker = a.ticker AND earlier.ex_date > trade_date AND earlier.ex_date < a.ex_date) AS carried
    FROM trades t JOIN actions a ON a.ticker = t.ticker AND trade_date < a.ex_date)
SELECT account_id, ticker, ex_date, split_ratio, per_share, sum(carried) AS shares_before,
       shares_before * split_ratio AS shares_after, shares_before * per_share AS dividend_cash
FROM restated GROUP BY 1, 2, 3, 4, 5 HAVING abs(shares_before) > 0.000001"""
