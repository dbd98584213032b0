-- The latest bar of each symbol and day.
SELECT *
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY row_id DESC) = 1
