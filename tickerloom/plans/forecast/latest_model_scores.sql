-- Every day scored by its symbol's latest model.
-- uses: model_input_values, model_terms
WITH models AS (
    SELECT * FROM direction_models QUALIFY version_id = max(version_id) OVER (PARTITION BY symbol)
), summed AS (
    SELECT symbol, date, version_id, price_direction, intercept,
           sum(weight * (value - mean) / scale ORDER BY position) FILTER (isfinite(value)) AS effect
    FROM model_input_values
    JOIN models USING (symbol)
    LEFT JOIN model_terms USING (version_id, feature)
    GROUP BY ALL
)
SELECT symbol, date, version_id,
       1 / (1 + exp(-if(isfinite(intercept), intercept, 0) - coalesce(effect, 0))) AS prob_up,
       if(prob_up >= 0.5, 1, -1) AS predicted_price_direction, price_direction
FROM summed
