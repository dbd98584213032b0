-- The terms of every stored model that can add to its log-odds.
SELECT *
FROM (
    SELECT version_id, generate_subscripts(terms, 1) AS position, unnest(terms, recursive := true)
    FROM direction_models
)
WHERE isfinite(mean) AND isfinite(scale) AND isfinite(weight) AND scale != 0
