-- Each trading day with the macro values fetched by then.
-- uses: current_prices, macro_entries
WITH known AS (
    SELECT d.date, indicator, arg_max(value, (m.date, fetch_id, -position)) AS value
    FROM (SELECT DISTINCT date FROM daily_prices) d JOIN macro_entries m ON m.run_date <= d.date
    WHERE m.value IS NOT NULL
    GROUP BY d.date, indicator
)
SELECT symbol, date,
       max(value) FILTER (indicator = 'CPI') AS consumer_price_index,
       max(value) FILTER (indicator = 'UNEMPLOYMENT') AS unemployment_rate,
       max(value) FILTER (indicator = 'FEDERAL_FUNDS_RATE') AS federal_funds_rate
FROM current_prices LEFT JOIN known USING (date)
GROUP BY symbol, date
