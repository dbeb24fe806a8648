"""DuckDB reference SQL for the models that have a unique solution."""

from coinstrata.queries.market_sql import MARKET_INDEX
from coinstrata.queries.shared_sql import CLOSES_CTES

LEADER_CORRELATIONS = f"""
WITH {CLOSES_CTES},
top AS (
    SELECT coin_id FROM daily
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM daily) AND market_cap_usd IS NOT NULL
    ORDER BY market_cap_usd DESC, coin_id LIMIT 100
),
top_returns AS (SELECT * FROM returns SEMI JOIN top USING (coin_id))
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*)::INT AS shared_dates,
       CASE WHEN count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM top_returns a JOIN top_returns b ON a.snapshot_date = b.snapshot_date AND a.coin_id < b.coin_id
GROUP BY 1, 2 HAVING count(*) >= 20"""

COIN_MARKET_BETA = f"""
WITH {CLOSES_CTES},
market AS (SELECT snapshot_date, greatest(-0.2, least(0.2, ln(growth))) AS market_return FROM ({MARKET_INDEX}))
SELECT coin_id, count(*)::INT AS return_count, regr_slope(clipped, market_return) AS beta,
       regr_intercept(clipped, market_return) AS alpha
FROM returns JOIN market USING (snapshot_date) GROUP BY coin_id HAVING count(*) >= 20"""

COIN_TREND_FORECAST = f"""
WITH {CLOSES_CTES},
points AS (
    SELECT coin_id, (SELECT max(snapshot_date) + 1 FROM history) AS forecast_date, snapshot_date,
           ln(close_usd) AS y
    FROM closes
)
SELECT coin_id, forecast_date, count(*)::INT AS close_count,
       exp(regr_slope(y, snapshot_date - forecast_date)) AS daily_growth,
       exp(regr_intercept(y, snapshot_date - forecast_date)) AS forecast_price
FROM points GROUP BY coin_id, forecast_date HAVING count(*) >= 5"""

FORECAST_BACKTEST = f"""
WITH {CLOSES_CTES},
examples AS (
    SELECT c.snapshot_date AS target_date, p.clipped AS x, c.clipped AS y
    FROM returns c JOIN returns p ON p.coin_id = c.coin_id AND p.snapshot_date = c.snapshot_date - 1
),
fits AS (
    SELECT d.target_date, count(*) AS train_count, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM (SELECT DISTINCT target_date FROM examples) d JOIN examples e ON e.target_date < d.target_date
    GROUP BY d.target_date HAVING count(*) >= 30 AND min(x) < max(x)
)
SELECT target_date, train_count, intercept, slope, count(*) AS test_count,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS model_rmse, sqrt(avg(y * y)) AS naive_rmse
FROM fits JOIN examples USING (target_date) GROUP BY ALL"""
