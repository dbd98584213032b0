-- The call of each Sunday after a traded week, by the model of that day, against the next week.
-- uses: build_model_features, model_input_values, model_terms
WITH runs AS (
    SELECT symbol, run_date, max(version_id) AS version_id,
           arg_max(if(isfinite(intercept), intercept, 0), version_id) AS intercept
    FROM (
        SELECT DISTINCT symbol, date_trunc('week', date)::DATE + 6 AS run_date
        FROM build_model_features
    ) JOIN direction_models USING (symbol)
    WHERE make_timestamp(epoch_us(trained_at))::DATE <= run_date
    GROUP BY symbol, run_date
), days AS (
    SELECT runs.*, date
    FROM runs JOIN build_model_features USING (symbol)
    WHERE date <= run_date
    QUALIFY row_number() OVER (PARTITION BY symbol, run_date ORDER BY date DESC) <= 7
), summed AS (
    SELECT symbol, run_date, date, intercept,
           sum(weight * (value - mean) / scale ORDER BY position) FILTER (isfinite(value)) AS effect
    FROM days
    JOIN model_input_values USING (symbol, date)
    LEFT JOIN model_terms USING (version_id, feature)
    GROUP BY ALL
), votes AS (
    SELECT symbol, run_date,
           sum(if(1 / (1 + exp(-intercept - coalesce(effect, 0))) >= 0.5, 1, -1)) > 0 AS rises
    FROM summed
    GROUP BY ALL
), closes AS (
    SELECT symbol, run_date, version_id,
           arg_max(close, date) FILTER (date <= run_date AND close IS NOT NULL) AS base_close,
           arg_max(close, date) FILTER (date - run_date BETWEEN 1 AND 5 AND close IS NOT NULL)
               AS end_close
    FROM runs JOIN build_model_features USING (symbol)
    GROUP BY ALL
)
SELECT symbol, run_date, run_date + 1 AS start_date, run_date + 5 AS end_date, version_id,
       if(rises, 1, -1) AS predicted_weekly_direction, base_close, end_close,
       2 * (end_close >= base_close)::INTEGER - 1 AS actual_weekly_direction,
       (end_close >= base_close) = rises AS hit
FROM votes JOIN closes USING (symbol, run_date)
