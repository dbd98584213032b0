-- Each bar from the latest price feed that lists its day.
-- uses: price_cells
SELECT symbol, date,
       max(value) FILTER (name = 'open') AS open,
       max(value) FILTER (name = 'high') AS high,
       max(value) FILTER (name = 'low') AS low,
       max(value) FILTER (name = 'close') AS close,
       try_cast(trunc(max(value) FILTER (name = 'volume')) AS BIGINT) AS volume,
       fetch_id
FROM price_cells
WHERE feed = 'price'
GROUP BY symbol, date, fetch_id
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetch_id DESC) = 1
