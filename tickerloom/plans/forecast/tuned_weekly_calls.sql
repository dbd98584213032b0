-- The calls of 2025-03-30 at the thresholds that suit each latest model's hold-out days.
-- uses: latest_model_scores, latest_week_scores
WITH holdout AS (
    SELECT * FROM latest_model_scores WHERE date BETWEEN DATE '2025-01-31' AND DATE '2025-02-28'
), tried AS (
    SELECT symbol, candidate,
           count(*) FILTER (prob_up >= candidate AND price_direction = 1) AS tp,
           count(*) FILTER (prob_up >= candidate AND price_direction = -1) AS fp,
           count(*) FILTER (price_direction = 1) AS ups,
           count(*) FILTER (price_direction = -1) AS downs
    FROM (SELECT DISTINCT symbol, prob_up AS candidate FROM holdout) JOIN holdout USING (symbol)
    GROUP BY symbol, candidate
), tuned AS (
    SELECT symbol, arg_max(candidate, (tp * downs - fp * ups, candidate)) AS best
    FROM tried
    WHERE ups > 0 AND downs > 0
    GROUP BY symbol
), votes AS (
    SELECT symbol, coalesce(best, 0.5) AS threshold,
           2 * count(*) FILTER (prob_up >= coalesce(best, 0.5)) > count(*) AS rises
    FROM latest_week_scores LEFT JOIN tuned USING (symbol)
    GROUP BY symbol, best
)
SELECT symbol, if(rises, 1, -1) AS predicted_weekly_direction,
       if(rises, 'up', 'down') AS direction_label,
       DATE '2025-03-31' AS start_date, DATE '2025-04-04' AS end_date, threshold
FROM votes
