-- Each input's mean part of the log-odds on the voting days, and the vote of all other parts.
-- uses: latest_week_scores, combine_weekly_calls, model_input_values, model_terms
WITH parts AS (
    SELECT symbol, date, version_id, feature,
           coalesce(sum(weight * (value - mean) / scale) FILTER (isfinite(value)), 0) AS part
    FROM latest_week_scores
    JOIN model_input_values USING (symbol, date)
    LEFT JOIN model_terms USING (version_id, feature)
    GROUP BY ALL
    UNION ALL
    SELECT symbol, date, version_id, 'intercept', if(isfinite(intercept), intercept, 0)
    FROM latest_week_scores JOIN direction_models USING (symbol, version_id)
), rests AS (
    SELECT *,
           sum(part) OVER (
               PARTITION BY symbol, date
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS rest
    FROM parts
)
SELECT symbol, feature, version_id, predicted_weekly_direction, avg(part) AS contribution,
       if(sum(if(rest >= 0, 1, -1)) > 0, 1, -1) AS direction_without
FROM rests JOIN combine_weekly_calls USING (symbol)
GROUP BY ALL
