-- The split by date, with weights that balance each symbol's training classes.
-- uses: build_model_features
SELECT symbol, date, price_direction, true AS is_training_data,
       count(*) OVER (PARTITION BY symbol)
           / (2 * count(*) OVER (PARTITION BY symbol, price_direction)) AS class_weight
FROM build_model_features
WHERE date <= DATE '2025-01-30'
UNION ALL
SELECT symbol, date, price_direction, false, NULL
FROM build_model_features
WHERE date BETWEEN DATE '2025-01-31' AND DATE '2025-02-28'
