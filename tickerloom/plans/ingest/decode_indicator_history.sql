-- Each indicator value from the latest feed that lists it.
-- uses: price_cells
SELECT symbol, date, name AS indicator, value
FROM price_cells
WHERE feed != 'price'
QUALIFY row_number() OVER (PARTITION BY symbol, date, name ORDER BY fetch_id DESC) = 1
