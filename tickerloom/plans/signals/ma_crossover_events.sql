-- The rows on which the two averages cross.
-- uses: build_model_features
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS number
    FROM build_model_features
)
SELECT symbol, date, ma_crossover, close,
       number - lag(number) OVER (PARTITION BY symbol ORDER BY date) AS rows_since_previous
FROM numbered
WHERE ma_crossover != 0
