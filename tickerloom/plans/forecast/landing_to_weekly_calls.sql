-- The calls of the run on 2025-04-06, from the merged stores.
-- uses: merged_trading_days AS trading_days, latest_week_scores
WITH votes AS (
    SELECT symbol, 2 * count(*) FILTER (prob_up >= 0.5) > count(*) AS rises, max(date) AS last_date
    FROM latest_week_scores
    GROUP BY symbol
)
SELECT symbol, if(rises, 1, -1) AS predicted_weekly_direction,
       if(rises, 'up', 'down') AS direction_label,
       DATE '2025-04-07' AS start_date, DATE '2025-04-11' AS end_date, last_date
FROM votes
