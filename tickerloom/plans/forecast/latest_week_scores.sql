-- Each symbol's last seven days scored by its latest model.
-- uses: latest_model_scores
SELECT * EXCLUDE (price_direction)
FROM latest_model_scores
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 7
