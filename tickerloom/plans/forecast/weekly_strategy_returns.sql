-- Each week's mean return of following the calls and of holding, and both compounded.
-- uses: weekly_call_backtest
WITH weeks AS (
    SELECT run_date,
           count(*) FILTER (predicted_weekly_direction = 1) AS n_long,
           count(*) FILTER (predicted_weekly_direction = -1) AS n_short,
           avg(hit::INTEGER) AS hit_rate,
           avg((end_close / base_close - 1) * predicted_weekly_direction) AS strategy_return,
           avg(end_close / base_close - 1) AS market_return
    FROM weekly_call_backtest
    WHERE base_close > 0 AND end_close > 0
    GROUP BY run_date
), compounded AS (
    SELECT *,
           product(greatest(0, 1 + strategy_return)) OVER (ORDER BY run_date) AS strategy_equity,
           product(greatest(0, 1 + market_return)) OVER (ORDER BY run_date) AS market_equity
    FROM weeks
)
SELECT *,
       1 - strategy_equity / greatest(1, max(strategy_equity) OVER (ORDER BY run_date)) AS drawdown
FROM compounded
