-- The prediction for each symbol's latest day.
-- uses: latest_week_scores
SELECT * FROM latest_week_scores QUALIFY date = max(date) OVER (PARTITION BY symbol)
