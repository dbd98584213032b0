-- Every day scored by the highest model version trained before it.
-- uses: build_model_features, model_input_values, model_terms
WITH in_force AS (
    SELECT symbol, date, max(version_id) AS version_id, arg_max(intercept, version_id) AS intercept
    FROM build_model_features JOIN direction_models USING (symbol)
    WHERE make_timestamp(epoch_us(trained_at))::DATE < date
    GROUP BY symbol, date
), summed AS (
    SELECT symbol, date, version_id, price_direction, intercept,
           sum(weight * (value - mean) / scale ORDER BY position) FILTER (isfinite(value)) AS effect
    FROM model_input_values
    JOIN in_force USING (symbol, date)
    LEFT JOIN model_terms USING (version_id, feature)
    GROUP BY ALL
)
SELECT symbol, date, version_id,
       1 / (1 + exp(-if(isfinite(intercept), intercept, 0) - coalesce(effect, 0))) AS prob_up,
       if(prob_up >= 0.5, 1, -1) AS predicted_price_direction, price_direction
FROM summed
