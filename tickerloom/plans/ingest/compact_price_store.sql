-- The latest row of each symbol and day, with the number of rows that it replaces.
-- uses: finite_prices
SELECT * EXCLUDE (row_id), row_id, count(*) OVER (PARTITION BY symbol, date) - 1 AS rows_removed
FROM finite_prices
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY row_id DESC) = 1
