-- The calls of the run on 2025-03-30.
-- uses: latest_week_scores
WITH votes AS (
    SELECT symbol, 2 * count(*) FILTER (prob_up >= 0.5) > count(*) AS rises
    FROM latest_week_scores
    GROUP BY symbol
)
SELECT symbol, if(rises, 1, -1) AS predicted_weekly_direction,
       if(rises, 'up', 'down') AS direction_label,
       DATE '2025-03-31' AS start_date, DATE '2025-04-04' AS end_date
FROM votes
