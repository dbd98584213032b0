-- The latest price row of each symbol and day.
-- uses: finite_prices
SELECT * EXCLUDE (row_id)
FROM finite_prices
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY row_id DESC) = 1
