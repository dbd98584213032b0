-- Each symbol and day from the latest payload that has it in full.
-- uses: complete_days
SELECT * EXCLUDE (run_date)
FROM complete_days
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetch_id DESC) = 1
