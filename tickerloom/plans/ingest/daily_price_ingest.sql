-- The price store after every daily run: the day before each fetch.
-- uses: complete_days
SELECT * EXCLUDE (fetch_id, run_date)
FROM complete_days
WHERE date = run_date - 1
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetch_id DESC) = 1
